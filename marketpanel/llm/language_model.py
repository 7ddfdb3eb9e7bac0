"""Log probability of documents under a unigram model of subword pieces and whole words.

The pieces and their first weights come from an existing vocabulary file. The weights are then
fitted to the distinct words of the training documents by expectation maximisation, and a word's
subword probability is the sum over all its segmentations (see ``piece_lattice``). Words of the
training documents are one more piece each, which spans the word whole, with their share among
the documents of a language; the subword pieces get the share of words seen once, an estimate of
how much text is new. A text's score is the log of its probability over all segmentations and
languages, with an end after the last word. Its own language isn't looked at. Beside it stands a
plain word model with half a count added to each word.

Words are counted over all documents. Tasks get the pieces' weights and at most ``FREQUENT`` of the most
frequent words, both of bounded size; the other words reach their counts through a join.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. Null and empty
texts consist of the end alone. Without training documents the pieces keep their first weights.
Rows with the same id, or without one, have scores of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.piece_lattice import WORD_START, Lattice, PieceTrie
from marketpanel.llm.quality import is_held_out
from marketpanel.llm.text import BLANK, ascii_lower
from marketpanel.session import keep_table, scratch_folder

FREQUENT = 100_000
LANGUAGES = 8  # the rarer ones count as one
CHARS = 200_000  # of the words in one lattice
LOG10 = np.log(10)


def read_vocabulary(path: str) -> tuple[list[str], np.ndarray]:
    """Pieces within one word, and first log weights: a piece of rank r weighs 1 / (r + 1)."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    numbers = [
        i
        for i in range(model.get_piece_size())
        if not any(kind(i) for kind in special) and WORD_START not in model.id_to_piece(i)[1:]
    ]
    ranks = np.clip([-model.get_score(i) for i in numbers], 0, len(numbers))
    return [model.id_to_piece(i) for i in numbers], -np.log(ranks + 1)


def with_spelling(log_weights: np.ndarray, spelled: float) -> np.ndarray:
    """Normalised log weights of the pieces and of runs of 1 to 4 bytes."""
    everything = np.logaddexp.reduce([*log_weights, np.log(spelled)])
    byte = np.log(spelled) - everything - np.log(256)
    return np.concatenate([log_weights - everything, byte * np.arange(1, 5)])


def _lattices(words: list[str], trie: PieceTrie) -> Iterator[tuple[slice, Lattice]]:
    start, size = 0, 0
    for k, word in enumerate(words):
        size += len(word) + 1
        if size >= CHARS or k == len(words) - 1:
            yield slice(start, k + 1), Lattice(words[start : k + 1], trie)
            start, size = k + 1, 0


def fit_pieces(words: DataFrame, pieces: list[str], first: np.ndarray, rounds: int) -> np.ndarray:
    """Log weights fitted to the column ``word`` by ``rounds`` of expectation maximisation."""
    context = words.sparkSession.sparkContext
    trie = context.broadcast(PieceTrie.build(pieces))
    weights = with_spelling(first, 0.01)

    for _ in range(rounds):
        shared = context.broadcast(weights)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            used = np.zeros(len(shared.value))
            for batch in batches:
                for _, lattice in _lattices(batch["word"].tolist(), trie.value):
                    used += lattice.expected_counts(shared.value)
            found = np.flatnonzero(used)
            yield pd.DataFrame({"piece": found, "used": used[found]})

        # one row per piece of the vocabulary
        sums = words.select("word").mapInPandas(expect, "piece long, used double")
        rows = sums.groupBy("piece").agg(F.sum("used").alias("used")).toPandas()
        used = np.zeros(len(weights))
        used[rows["piece"].to_numpy(int)] = rows["used"]
        if not used.any():
            break
        spelled = used[len(pieces) :] @ np.arange(1, 5)
        weights = with_spelling(np.log(used[: len(pieces)] + 0.01), spelled + 1)
    return weights


def frequent_from(words: DataFrame, most: int) -> int:
    """The count from which on there are at most ``most`` words, by counts of words per eighth of a doubling."""
    step = F.floor(F.log2("times") * 8).alias("step")
    steps = sorted(words.groupBy(step).agg(F.count("*"), F.min("times"), F.max("times")).collect(), reverse=True)
    least, taken = 1, 0
    for _, count, low, high in steps:
        taken += count
        if taken > most:
            return high + 1
        least = low
    return least


def score_texts(docs: DataFrame, vocabulary: str, rounds: int = 3) -> DataFrame:
    """Scores of ``docs(doc_id, text, lang, held_out)``, learning from the rows that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "language-model")
    learned = docs.where(~F.col("held_out")).groupBy("lang").count().orderBy(F.desc("count"), "lang")
    named = [row["lang"] for row in learned.where("lang is not null").limit(LANGUAGES - 1).collect()]
    language = F.coalesce(F.array_position(F.array(*map(F.lit, named)), F.col("lang")), F.lit(0)) if named else F.lit(0)
    docs = docs.select("doc_id", "text", "held_out", language.cast("int").alias("language"))
    seen = [f"seen_{k}" for k in range(len(named) + 1)]
    texts = np.zeros(len(seen))
    for k, n in docs.where(~F.col("held_out")).groupBy("language").count().collect():
        texts[k] = n

    tokens = docs.select("held_out", "language", F.explode(F.split("text", BLANK)).alias("word")).where("word != ''")
    counts = keep_table(
        tokens.groupBy(ascii_lower(F.col("word")).alias("word")).agg(
            F.count("*").alias("times"),
            *[F.count_if(~F.col("held_out") & (F.col("language") == k)).alias(c) for k, c in enumerate(seen)],
        ),
        f"{folder}/counts",
    )
    all_seen = sum(map(F.col, seen))
    sums = counts.agg(F.count_if(all_seen > 0), *map(F.sum, seen), *[F.count_if(F.col(c) == 1) for c in seen]).first()
    sums = np.array([x or 0 for x in sums], float)
    totals, once = sums[1 : len(seen) + 1] + texts, sums[len(seen) + 1 :]
    total, divisor = totals.sum(), np.log10(totals.sum() + 0.5 * (sums[0] + (texts.sum() > 0) + 1))
    new = np.clip((once + 1) / (totals + 2), 0.001, 0.999)

    pieces, first = read_vocabulary(vocabulary)
    weights = fit_pieces(counts.where(all_seen > 0), pieces, first, rounds)
    trie, shared = spark.sparkContext.broadcast(PieceTrie.build(pieces)), spark.sparkContext.broadcast(weights)
    scores = [f"score_{k}" for k in range(len(seen))]

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, lattice in _lattices(batch["word"].tolist(), trie.value):
                rows = batch.iloc[part]
                cut = lattice.forward(shared.value)[0][:, None] + np.log(new)
                found = rows[seen].to_numpy(float)
                with np.errstate(divide="ignore"):
                    whole = np.log(found * (1 - new) / np.maximum(totals, 1))
                mixed = np.logaddexp(cut, whole) / LOG10
                fixed = {"seen": found.sum(axis=1).astype(int), "times": rows["times"].to_numpy()}
                yield pd.DataFrame({"word": rows["word"].to_numpy(), **fixed, **dict(zip(scores, mixed.T))})

    columns = "".join(f", {c} double" for c in scores)
    scored = keep_table(counts.mapInPandas(weigh, f"word string, seen long, times long{columns}"), f"{folder}/words")
    frequent = scored.where(F.col("times") >= frequent_from(scored, FREQUENT)).toPandas()
    known = spark.sparkContext.broadcast(
        (
            {w.encode(): k for k, w in enumerate(frequent["word"])},
            np.column_stack([frequent["seen"] > 0, np.log10(frequent["seen"] + 0.5), frequent[scores]]),
        )
    )

    def sum_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, values = known.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "replace").lower().split()
                found = np.array([places.get(w, -1) for w in words], np.int64)
                rare = [words[k].decode() for k in np.flatnonzero(found < 0)]
                rows.append((len(words) + 1, *values[found[found >= 0]].sum(axis=0), rare))
            sums = pd.DataFrame(rows, columns=["n_tokens", "known", "base", *scores, "rare"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), sums], axis=1)

    partial = keep_table(
        docs.select("doc_id", "held_out", "text").mapInPandas(
            sum_frequent,
            f"doc_id long, held_out boolean, n_tokens long, known double, base double{columns}, rare array<string>",
        ).withColumn("row", F.monotonically_increasing_id()),
        f"{folder}/documents",
    )
    rare = (
        partial.select("row", F.explode("rare").alias("word"))
        .join(scored, "word")
        .groupBy("row")
        .agg(
            F.count_if(F.col("seen") > 0).alias("rare_known"),
            F.sum(F.log10(F.col("seen") + 0.5)).alias("rare_base"),
            *[F.sum(c).alias(f"rare_{c}") for c in scores],
        )
    )
    with np.errstate(divide="ignore"):
        share = np.log10((texts + 1) / (texts + 1).sum())
        end = np.log10((1 - new) * (texts + 0.5) / (totals + 1))
    paths = F.array(
        *[F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0)) + float(share[k] + end[k]) for k, c in enumerate(scores)]
    )
    best = F.array_max("paths")
    rest = F.aggregate("paths", F.lit(0.0), lambda total, path: total + F.pow(F.lit(10.0), path - best))
    learned_base = float(np.log10(texts.sum() + 0.5))
    return (
        partial.join(rare, "row", "left")
        .withColumn("paths", paths)
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts.sum() > 0)).cast("long").alias("n_known"),
            F.lit(int(total)).cast("long").alias("train_tokens"),
            (
                F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + learned_base - F.col("n_tokens") * float(divisor)
            ).alias("base_score"),
            (best + F.log10(rest)).alias("score"),
        )
    )


def language_model_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of all documents; a fifth of them is held out of the fit."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", "lang", is_held_out(5, 1).alias("held_out")), path)
