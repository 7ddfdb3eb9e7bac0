"""Decontamination, mixing, scores, counts, licences and page text."""

from __future__ import annotations

import itertools
import math
import os
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm import quality
from marketpanel.llm.decontamination import drop_contaminated, find_passages
from marketpanel.llm.html_text import extract_text, page_text
from marketpanel.llm.language_model import score_texts
from marketpanel.llm.licence_texts import TEXTS, known_texts
from marketpanel.llm.licences import find_licences
from marketpanel.llm.mixing import mix, mixed_documents, source_targets
from marketpanel.llm.piece_lattice import WORD_START, Lattice, PieceTrie
from marketpanel.llm.quality import fit_quality, keep_good, quality_score
from marketpanel.llm.token_counts import TokenTotals
from marketpanel.session import scratch_folder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("block_items", [20_000, 3])
def test_passages_match_brute_force(spark, docs, documents, no_docs, block_items):
    texts = [t for _, t, *_ in documents if t]
    items = [(k, " ".join(t.split()[2:17]).upper() if k % 2 else t[:40]) for k, t in enumerate(texts[::9])]
    items += [(90, None), (91, "..."), (92, "ka"), (92, "ka"), (93, "ka, ka!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want, unspoiled = {}, set()
    for doc, text, *_ in documents:
        words, hits, found, full = words_of(text), set(), set(), False
        for item, wanted in items:
            wanted = words_of(wanted)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else ()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hits |= set(range(i, i + size))
                    found.add(str(item))
                    full |= size == 10
        want[doc] = (len(words), sorted(hits), sorted(found))
        if not full and (not hits or 2 * len(hits) < len(words)):
            unspoiled.add(doc)
    got = find_passages(docs, benchmark, block_items=block_items).collect()
    assert {r.doc_id: (r.n_words, sorted(r.hits), sorted(r["items"])) for r in got} == want
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == unspoiled
    assert {d for d, w in want.items() if not w[1]} < unspoiled < set(want)
    assert find_passages(no_docs, benchmark).count() == 0
    assert find_passages(docs, benchmark.limit(0)).where("n_words > 0 and size(hits) > 0").count() == 0


def test_blocks_of_items_keep_rows_apart(spark):
    """Rows without an id or with the same one have results of their own, for any number of blocks."""
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b x"), (None, "c d"), (None, None), (7, "a b"), (7, "c d"), (7, "c d")], schema)
    items = spark.createDataFrame([("p", "a b"), ("q", "c d"), ("r", "b x"), ("s", "x y")], "item_id string, text string")
    rows = lambda size: sorted(str((r.doc_id, r.n_words, sorted(r.hits), sorted(r["items"]))) for r in find_passages(docs, items, block_items=size).collect())
    assert rows(1) == rows(2) == rows(100) and len(rows(1)) == 6


def test_targets_fill_up_to_their_limits(spark):
    sizes = {"a": 10, "b": 400, "c": 1000, "d": 3, "e": 0, None: 70}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    weights = dict(zip(["a", "b", "c", "d", "e", None], itertools.cycle((5, 2, 1))))
    want, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    want |= share
    assert {r.source: pytest.approx(r.target) for r in got} == want


def test_mix_takes_what_the_targets_say(spark, docs, no_docs):
    rows = [(k, "w " * (k % 9), f"s{k % 3}" if k % 4 else None) for k in range(20_000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix(many)
    assert mixed.where("size != doc_id % 9 or copies > 2").count() == 0
    for row in mixed.groupBy("source", "target").agg(F.sum(F.expr("size * copies")).alias("taken")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.05)
    assert mixed_documents(many).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs).exceptAll(docs.union(docs)).count() == 0  # own columns are left as they are
    assert mix(docs).where("rate != 'r' or lines != 'z'").count() == 0
    assert mixed_documents(no_docs).count() == 0


def test_quality_on_rows_not_fitted(spark, no_docs):
    # made-up texts: plain ones are good, those full of signs or repeats are poor
    rng = np.random.default_rng(3)
    rows = []
    for k in range(600):
        words = ["".join(rng.choice(["ka", "lo", "mi", "ne"], 3)) for _ in range(30)]
        poor = k % 3 == 0
        rows.append((k, (" ".join(w + "$$$" for w in words) if k % 2 else " ".join(words[:1] * 30)) if poor else " ".join(words), int(not poor)))
    rows += [(1000, None, 1), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = table.select("doc_id", "text")
    labels = table.select("doc_id", "quality").where("doc_id % 5 != 0")
    scored = docs.select("doc_id", quality_score(spark, fit_quality(docs, labels)).alias("score")).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held_out = [(r.score >= 0.7) == (r.doc_id % 3 != 0) for r in scored if r.doc_id % 5 == 0 and r.doc_id < 600]
    assert np.mean(held_out) > 0.95
    assert keep_good(docs, labels.limit(0)).count() == len(rows)
    assert keep_good(docs, labels.where("quality = 0")).count() == 0
    assert keep_good(docs, labels.where("quality = 1")).count() == len(rows)
    assert keep_good(no_docs, labels).count() == 0


def test_labels_without_documents_take_no_place(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(quality, "log_count_ratios", lambda rows, good: taken.append(len(rows)) or np.zeros(quality.SIZE))
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40_000)], "doc_id long, quality int")
    fit_quality(docs, labels, sample_rows=200)
    assert 140 <= taken[0] / 0.8 <= 200
    for found in (np.arange(4095), np.arange(0, quality.SIZE, 3), np.arange(0)):
        assert quality.unpacked(quality.packed(found)).tolist() == found.tolist()


def test_lattice_sums_all_segmentations():
    pieces = [WORD_START, WORD_START + "a", "a", "b", "ab", "ba", "bab", WORD_START + "ab"]
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces) + 4)))
    words = ["abab", "b", "ba", "xé", "a" * 30]

    def cuts(text):
        if not text:
            return 1.0, {}
        total, uses = 0.0, {}
        for k, piece in enumerate(pieces):
            if text.startswith(piece):
                rest, more = cuts(text[len(piece) :])
                p = math.exp(weights[k])
                total += p * rest
                for key, v in [*more.items(), (k, rest)]:
                    uses[key] = uses.get(key, 0) + p * v
        if text[0] not in pieces:
            k = len(pieces) + len(text[0].encode()) - 1
            rest, more = cuts(text[1:])
            total += math.exp(weights[k]) * rest
            for key, v in [*more.items(), (k, rest)]:
                uses[key] = uses.get(key, 0) + math.exp(weights[k]) * v
        return total, uses

    lattice = Lattice(words, PieceTrie.build(pieces))
    brute = [cuts(WORD_START + w) for w in words]
    assert np.exp(lattice.forward(weights)[0]) == pytest.approx([t for t, _ in brute])
    expected = np.zeros(len(weights))
    for total, uses in brute:
        for k, v in uses.items():
            expected[k] += v / total
    assert lattice.expected_counts(weights) == pytest.approx(expected)


def test_text_scores(docs, documents, no_docs, monkeypatch):
    monkeypatch.setattr("marketpanel.llm.language_model.FREQUENT", 12)
    held_out = docs.withColumn("held_out", F.col("doc_id") % 4 == 1)
    rows = score_texts(held_out, PIECES, rounds=1).collect()
    apart = {r.doc_id: r.n_known for r in rows}
    copies = held_out.unionByName(held_out.where("held_out")).withColumn("doc_id", F.when(F.col("doc_id") != 2, F.col("doc_id")))
    again = score_texts(copies, PIECES, rounds=1).collect()
    assert len(again) == copies.count() and all(r.n_known == apart[2 if r.doc_id is None else r.doc_id] for r in again)
    tokens = {d: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [0] for d, t, *_ in documents}
    seen = [w for d, ws in tokens.items() if d % 4 != 1 for w in ws]
    counts = {w: seen.count(w) for w in set(itertools.chain(*tokens.values()))}
    divisor = len(seen) + 0.5 * (len(set(seen)) + 1)
    assert len(rows) == len(documents)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), len(seen))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / divisor) for w in own))
        assert r.score < 0
    assert score_texts(no_docs.withColumn("held_out", F.lit(False)), PIECES, rounds=1).count() == 0


def test_token_totals_follow_signed_batches(spark, docs, no_docs):
    totals = TokenTotals(spark, scratch_folder(spark, "test"))
    as_dict = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in totals.totals().where("documents != 0 or tokens != 0").collect()}
    totals.commit("first", docs, RANKS)
    first = as_dict()
    assert sum(n for _, n in first.values()) == docs.count()
    totals.commit("first", docs, RANKS)
    assert as_dict() == first
    revised = docs.where("doc_id < 20").withColumn("change", F.lit(-1))
    new = docs.where("doc_id < 20").withColumns({"change": F.lit(1), "text": F.lit("two words")})
    totals.commit("revision", revised.union(new), RANKS)
    assert sum(n for _, n in as_dict().values()) == docs.count()
    totals.commit("undo", revised.union(new).withColumn("change", -F.col("change")), RANKS)
    totals.commit("nothing", no_docs, RANKS)
    assert as_dict() == first


def test_an_empty_batch_clears_totals_under_any_name(spark, docs, no_docs):
    totals = TokenTotals(spark, scratch_folder(spark, "test"))
    for name in ("2024-01-01 10:00", "a/b=c%25 d", "é"):
        totals.commit(name, docs, RANKS)
        assert totals.totals().count() > 0
        totals.commit(name, no_docs, RANKS)
        assert totals.totals().count() == 0


def test_licences(spark, no_docs):
    mit = TEXTS["MIT"]
    rows = [
        (1, "Copyright (c) 2019 Some Body\n\n" + mit.upper().replace(", ", " , ")),
        (2, "Some words.\nReleased under the MIT Licence."),
        (3, mit + " And more."),
        (4, "MIT"),
        (5, None),
        (6, ""),
        (7, "x\n\n" + TEXTS["BSD-3-Clause"] + "\n\ny"),
    ]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, "MIT", True), (2, "MIT", False), (7, "BSD-3-Clause", False)}
    assert find_licences(no_docs).count() == 0


def test_long_licences_headers_and_texts_inside_documents(spark):
    full = {k: text for k, text in known_texts() if k in ("Apache-2.0", "GPL-2.0-only", "MPL-2.0", "CC0-1.0") and len(text) > 5000}
    clauses = re.sub(r"\n(?=\d\.|THIS SOFTWARE IS)", "\n\n", TEXTS["BSD-2-Clause"])
    apache = """/*
 * Copyright 2020 Some Body
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */
package some.body;"""
    gnu = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# More words."""
    mit = TEXTS["MIT"]
    rows = {
        "apache header": (apache, {("Apache-2.0", False)}),
        "gnu header": (gnu, {("GPL-2.0-or-later", False)}),
        "titled": ("The MIT License (MIT)\n\nCopyright (c) 2015 Some Body\n\n" + mit, {("MIT", True)}),
        "inside": ("Read me.\n\n" + mit + "\n\nMore words.", {("MIT", False)}),
        "inside, by line": ("Read me.\n" + "\n".join(p.replace("\n", " ") for p in mit.split("\n\n")) + "\nMore.", {("MIT", False)}),
        "clauses apart": ("Read me.\n\n" + clauses + "\n\nMore words.", {("BSD-2-Clause", False)}),
        "a paragraph short": ("Read me.\n\n" + mit[: mit.rindex("\n\n")] + "\n\nMore words.", set()),
        "a paragraph between": ("Read me.\n\n" + mit.replace("\n\n", "\n\nBut not today.\n\n"), set()),
    } | {k: (text, {(k, True)}) for k, text in full.items()}
    halves = [(None, part) for part in ("a\n\n" + mit[: mit.rindex("\n\n")], "b\n\n" + mit[mit.rindex("\n\n") :])]
    docs = [(name, text) for name, (text, _) in rows.items()] + halves
    found = find_licences(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert len(full) == 4
    assert {name: {(r.licence, r.whole) for r in found if r.doc_id == name} for name in [*rows, None]} == {
        name: want for name, (_, want) in rows.items()
    } | {None: set()}


def test_long_licences_are_whole_at_any_width(spark):
    full = {k: text for k, text in known_texts() if len(text) > 5000}
    wrap = lambda text, width: "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in re.split(r"\n\s*\n", text))
    docs = [(f"{k} {width}", wrap(text, width)) for k, text in full.items() for width in (60, 100, 1_000_000)]
    found = find_licences(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert len(full) >= 7
    assert sorted((r.doc_id, r.licence, r.whole) for r in found) == sorted((name, name.split()[0], True) for name, _ in docs)


PAGE = """<!DOCTYPE html><head><title>t</title><style>p{}</style><body>Top <b>bold</b>  text<p>One<p>Two<br>three
<ul><li>a<li>b<ol><li>x<li>y</ol></ul><div hidden>no</div><span style="display: none">no</span><script>no()</script>
<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b<td>22</table>&amp; end"""


def test_page_text(spark):
    assert page_text(PAGE).split("\n") == [
        "Top bold text", "", "One", "", "Two", "three", "", "- a", "- b", "", "  1. x", "  2. y", "",
        "name       n", "long name  1", "b          22", "", "& end",
    ]
    assert page_text(None) == page_text("") == ""
    assert page_text("<pre>a\n  b</pre>") == "a\n  b"
    assert "deep" in page_text("<div><b><li>" * 3000 + "deep")
    assert page_text('<p style="color: red; Backface-Visibility: hidden">seen') == "seen"
    assert page_text('a<b style="display:none!important;display:block">b</b><i style="x:y; VISIBILITY : Hidden ">c</i>') == "a"
    formula = "<math><semantics><mfrac><mi>a</mi><mi>b</mi></mfrac><mo>=</mo><mn>2</mn><annotation>no</annotation></semantics></math>"
    drawing = "<svg><title>no</title><defs><text>no</text></defs><path d='M0'/><text>North</text><text>South</text></svg>"
    assert page_text(f"<p>So {formula} holds<p>{drawing}<desc>end</desc>") == "So a b=2 holds\n\nNorth Southend"
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y")], "page_id long, html string, text string")
    assert [r.text[:3] for r in extract_text(pages).orderBy("page_id").collect()] == ["Top", ""]


def test_page_layout_of_spans_numbers_and_breaks():
    table = "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f<tr><td>g</table>"
    assert page_text(table).split("\n") == ["a  b  c", "   d  e", "wide cell  f", "g"]
    assert page_text("<ol start=4><li>x<li value=9>y<li>z</ol>").split("\n") == ["4. x", "9. y", "10. z"]
    assert page_text("a<br>b<br><br>c") == "a\nb\n\nc"
    assert page_text('<div style="visibility:hidden">no<b style="visibility: visible">yes<i>too</i></b>no</div>') == "yestoo"
    assert page_text('<div style="display:none">no<b style="visibility: visible">no</b></div>') == ""


def test_any_markup_is_read():
    """Sections unknown to HTML are comments, and no random mix of markup raises an error."""
    for section in ("<![foo[bar]]>", "<![ foo]>", "<![*]>", "<![if IE]>", "<![endif]-->", "<![CDATA[no]]>", "<!>", "<!ELEMENT x>"):
        assert page_text(f"<p>a {section}b").replace("-->", "") == "a b", section
    assert page_text("<svg><text><![CDATA[a <b]]></text></svg>") == "a <b"
    parts = ["<", ">", "<!", "<![", "[", "]]>", "--", "<!--", "&", "&#", "&#x110000;", "&amp", "/", "</", "=", '"', "'", "td", "table", "tr", "li", "ol",
             "<td rowspan=0 colspan=-1>", "<td colspan=99999>", "<table>", "<tr>", "</table>", "<pre>", "<br>", "<p>", "script", "<script>", "CDATA[", "?", " ", "\n", "\0", "é", "x"]
    rng = np.random.default_rng(6)
    for _ in range(4000):
        assert isinstance(page_text("".join(rng.choice(parts, rng.integers(1, 30)))), str)
