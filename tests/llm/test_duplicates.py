"""Exact, near and line duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm.components import connected_components
from marketpanel.llm.exact_duplicates import exact_duplicates
from marketpanel.llm.near_duplicates import drop_near_duplicates, near_duplicates, spanning_pairs
from marketpanel.llm.repeated_lines import LineIndex, drop_repeated_lines
from marketpanel.session import scratch_folder

BLANKS = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_duplicates(docs, documents, no_docs):
    groups = defaultdict(list)
    for doc, text, *_ in documents:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    want = {
        d: (min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for d in ids
    }
    got = {r[0]: tuple(r[1:5]) for r in exact_duplicates(docs).collect()}
    assert got == want
    assert exact_duplicates(no_docs).count() == 0


def components(sets, threshold):
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                near = common and 100 * common >= threshold * len(sets[a] | sets[b])
                if near and label[b] < label[a]:
                    label[a] = label[b]
                    changed = True
    return label


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, documents, no_docs, size):
    sets = {}
    for doc, text, *_ in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    want = {d: (len(sets[d]), c, c == d) for d, c in components(sets, 80).items()}
    got = {r[0]: tuple(r[1:4]) for r in near_duplicates(docs, size).collect()}
    assert got == want
    kept = drop_near_duplicates(docs, size)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, w in want.items() if w[2]}
    assert near_duplicates(no_docs, size).count() == 0


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates(docs, 2).collect()}
    monkeypatch.setattr("marketpanel.llm.near_duplicates.BLOCK_SHINGLES", 60)
    monkeypatch.setattr("marketpanel.llm.near_duplicates.BLOCK_SIGNATURES", 2)
    assert {tuple(r) for r in near_duplicates(docs, 2).collect()} == whole


def test_near_copies_take_about_one_link_each(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    for doc in range(400):  # copies of one text, made up for the test, with three words changed in each
        words = [f"w{k}" for k in range(300)]
        for k in rng.sample(range(300), 3):
            words[k] = f"x{rng.random()}"
        rows.append((doc, " ".join(words)))
    counts = []

    def counted(links, folder):
        counts.append(links.count())
        return connected_components(links, folder)

    monkeypatch.setattr("marketpanel.llm.near_duplicates.connected_components", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert {r.component_id for r in found.collect()} == {0}
    assert len(counts) == 2 and max(counts) < 2 * len(rows)


def test_connected_documents_are_not_compared_again():
    tried = []

    def near(linked):
        def run(i, others):
            tried.append(len(others))
            return np.array([linked(i, j) for j in others], bool)

        return run

    copies = list(spanning_pairs(500, near(lambda i, j: True)))
    assert copies == [(0, j) for j in range(1, 500)] and sum(tried) == 499
    assert not list(spanning_pairs(50, near(lambda i, j: False)))
    rng = random.Random(3)
    links = {frozenset(rng.sample(range(80), 2)) for _ in range(60)}
    found = list(spanning_pairs(80, near(lambda i, j: frozenset((i, j)) in links)))
    assert all(frozenset(pair) in links for pair in found)
    sets = lambda pairs: components({k: {frozenset(p) for p in pairs if k in p} or {k} for k in range(80)}, 0)
    assert sets(found) == sets(links)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {tuple(r) for r in connected_components(links, scratch_folder(spark, "test")).collect()}
    assert got == {(k, 0) for k in range(61)} | {(100, 100), (101, 100)}


def test_repeated_lines(docs, documents, no_docs):
    where = defaultdict(set)
    for doc, text, *_ in documents:
        for line in (text or "").split("\n"):
            where[lower(line.strip(BLANKS))].add(doc)
    want = {}
    for doc, text, *_ in documents:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(BLANKS)) for line in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 20 or len(where[k]) < 3 or doc == max(where[k])]
        want[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in drop_repeated_lines(docs).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 10
    assert drop_repeated_lines(docs).where("kept = 'x' and size = 'y' and lines = 'z'").count() == len(documents)
    assert drop_repeated_lines(no_docs).count() == 0


def test_line_index_gives_the_same_in_any_number_of_batches(spark):
    rows = [(k % 9, 0, doc) for doc in range(40) for k in range(doc % 13)]
    lines = spark.createDataFrame(rows, "key_a long, key_b long, doc_id long")
    found = []
    for batches in (1, 6):
        index = LineIndex(scratch_folder(spark, "test"), 3)
        for batch in range(batches):
            index.add(lines.where(F.col("doc_id") % batches == batch))
        found.append(sorted(map(tuple, index.repeated().collect())))
    assert found[0] == found[1] and found[0]
