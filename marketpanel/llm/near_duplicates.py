"""Near-duplicate documents by a multi-index Hamming join over minhash signatures.

A document's signature is 72 minhash values of its word shingles, each kept to 16 bits.
It is split into 12 chunks of 6 values. By the pigeonhole principle two signatures that
differ in at most 23 values have a chunk with at most one error, so each chunk is indexed
six times, once with each of its values left out, and such a pair always meets under one of
the 72 keys. At a similarity of 0.8 a pair shares no key with a probability under 3e-6.

Keys that the same documents share are searched once. Documents that share a key are compared by
signature, and those that differ in at most 34 values are candidates (a pair at a similarity of 0.8
differs in more with a probability under 2e-7). Candidates form families, and within a family
candidates are confirmed on their full shingle sets. Both steps look for enough pairs to connect a
group, not for all: a document that is connected already is not compared again, so a group of n
copies takes about n comparisons. A large group is cut into blocks and each pair of blocks is a
task of its own, so no task holds more than two blocks and no link is lost.

Tables that grow with the documents are joined by sort and merge at every size, never broadcast.

Results: documents with equal shingle sets are one class; null, empty or blank texts have no
shingles and are linked with nothing; extra columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.llm.bit_filters import passing
from marketpanel.llm.components import connected_components
from marketpanel.session import keep_table, scratch_folder

CHUNKS, CHUNK = 12, 6
DISTANCE = 34
BLOCK_SHINGLES, BLOCK_SIGNATURES = 150_000, 8192
_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIXERS = _random.integers(0, 2**63, (CHUNKS, CHUNK), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _random.integers(0, 2**63, (CHUNKS, CHUNK), dtype=np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``words`` words (A-Z lower-cased)."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)
    count = max(1, len(hashes) - words + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(min(words, len(hashes))):
        mixed = (mixed ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """72 minhash values, 16 bits each."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048, None] * _FACTORS
        least = np.minimum(least, part.min(axis=0))
    return least >> np.uint64(8) & np.uint64(0xFFFF)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Per signature one key for each chunk and each left-out value."""
    terms = signatures.reshape(-1, CHUNKS, CHUNK) * _MIXERS
    keys = terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms + _SALTS
    return keys.reshape(len(signatures), -1)


def _sign(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                sets = [shingle_set(t, words) for t in part["text"]]
                signed = np.array([signature(s) if len(s) else np.zeros(CHUNKS * CHUNK, np.uint64) for s in sets])
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                        "signature": [row.tobytes() for row in signed.astype(np.uint16)],
                        "keys": list(index_keys(signed).view(np.int64)),
                    }
                )

    return run


def spanning_pairs(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs that connect all of ``count`` items that links connect; ``near(i, others)`` tells i's links."""
    left = np.arange(count)
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            i = waiting.pop()
            found = near(i, left)
            waiting.extend(left[found])
            yield from ((i, j) for j in left[found])
            left = left[~found]


def _signatures(stored: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(stored), np.uint16).reshape(-1, CHUNKS * CHUNK)


def _close(signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.count_nonzero(signatures != others, axis=1) <= DISTANCE


def _candidates(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of close signatures that connect all close documents of each key."""
    group = group.sort_values(["group", "id"])
    keys, ids, signatures = group["group"].to_numpy(), group["id"].to_numpy(), _signatures(group["signature"])
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    first = np.repeat(starts, sizes)
    close = _close(signatures, signatures[first])
    found = [np.stack([ids[first], ids], axis=1)[close & (first != np.arange(len(ids)))]]
    # where the first document isn't close to all, others may still be close to each other
    for k in np.flatnonzero((np.add.reduceat(close, starts, dtype=np.int64) < sizes) & (sizes > 2)):
        own, own_ids = (x[starts[k] : starts[k] + sizes[k]] for x in (signatures, ids))
        pairs = list(spanning_pairs(len(own), lambda i, others: _close(own[others], own[i])))
        found.append(own_ids[np.array(pairs, np.int64).reshape(-1, 2)])
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def confirmed_pairs(sets: list[np.ndarray], signatures: np.ndarray, threshold: int) -> Iterator[tuple[int, int]]:
    """Pairs with 100 * common >= threshold * union that connect all such documents with close signatures."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    spans = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(flat.max() + 1, np.int32)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        found = _close(signatures[others], signatures[i])
        close = others[found]
        if len(close):
            marked[spans[i]] = 1
            cuts = np.cumsum(sizes[close]) - sizes[close]
            common = np.add.reduceat(marked[np.concatenate([spans[j] for j in close])], cuts)
            marked[spans[i]] = 0
            found[found] = 100 * common >= threshold * (sizes[i] + sizes[close] - common)
        return found

    return spanning_pairs(len(sets), near)


def _compare(words: int, threshold: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in group.groupby("group", sort=False):
            ids = family["id"].to_numpy()
            sets = [shingle_set(t, words) for t in family["text"]]
            found += [(ids[i], ids[j]) for i, j in confirmed_pairs(sets, _signatures(family["signature"]), threshold)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _in_blocks(members: DataFrame, total: int, block: int) -> DataFrame:
    """Tasks for ``members(id, group, size, ...)``: small groups share a task, large ones have one for each two blocks.

    ``size`` is the size of the whole group, ``total`` that of all groups, ``block`` that of a block.
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    shared_task = F.pmod(F.xxhash64("group"), F.lit(total // block + 1))
    return (
        members.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")
        .withColumn("task", F.when(F.col("blocks") > 1, F.xxhash64("group")).otherwise(shared_task))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("size", "blocks", "own", "other")
    )


def near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """Each document's component of links with a similarity of ``threshold`` percent or more.

    Takes ``doc_id`` and ``text``; returns ``doc_id, n_shingles, component_id, kept``.
    """
    spark: SparkSession = docs.sparkSession
    folder = scratch_folder(spark, "near-duplicates")
    signed = keep_table(
        docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            _sign(words), "doc_id long, n_shingles long, set_digest binary, signature binary, keys array<long>"
        ),
        f"{folder}/signatures",
    )
    worded = signed.where("n_shingles > 0")
    classes = keep_table(
        worded.groupBy("set_digest").agg(F.min("doc_id").alias("class_id")), f"{folder}/classes"
    )
    # one row of each class carries the class into the index
    leaders = worded.join(classes.hint("merge"), (signed.doc_id == classes.class_id), "left_semi")
    families = connected_components(_close_pairs(leaders, folder), f"{folder}/families")
    links = _links(docs, signed, families, words, threshold, folder)
    merged = connected_components(links, f"{folder}/links")
    labelled = classes.join(merged.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "set_digest", F.coalesce("component", "class_id").alias("component_id")
    )
    labels = keep_table(labelled, f"{folder}/labels")
    return (
        signed.drop("keys", "signature")
        .withColumn("set_digest", F.when(F.col("n_shingles") > 0, F.col("set_digest")))
        .join(labels, "set_digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _close_pairs(leaders: DataFrame, folder: str) -> DataFrame:
    """Pairs that share a key and have close signatures, enough of them to connect each family."""
    indexed = leaders.select(F.col("doc_id").alias("id"), "signature", F.explode("keys").alias("group"))
    shared = (
        indexed.groupBy("group")
        .agg(F.count("*").alias("size"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("members"))
        .where("size > 1")
    )
    # keys with the same members lead to the same pairs
    keys = keep_table(shared.groupBy("size", "least", "members").agg(F.min("group").alias("group")).select("group", "size"), f"{folder}/keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    meeting = passing(indexed, "group", keys.select("group"), f"{folder}/key_filter").join(keys.hint("merge"), "group")
    pairs = _in_blocks(meeting, total, BLOCK_SIGNATURES).groupBy("task", "low", "high").applyInPandas(_candidates, "a long, b long")
    # a document found by several others is linked with the least one, and those with each other: about one link each
    found = pairs.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    before = F.lag("low").over(Window.partitionBy("high").orderBy("low"))
    return found.select(F.coalesce(before, "high").alias("a"), F.col("low").alias("b")).distinct()


def _links(docs, signed, families, words, threshold, folder) -> DataFrame:
    """Links confirmed on full shingle sets, enough of them to connect each component."""
    members = keep_table(
        families.withColumnRenamed("component", "group")
        .join(signed.select(F.col("doc_id").alias("id"), "n_shingles", "signature"), "id"),
        f"{folder}/members",
    )
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("size"))
    total = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    texts = passing(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id", members.select("id"), f"{folder}/member_filter"
    )
    return (
        _in_blocks(members.join(sizes, "group"), total, BLOCK_SHINGLES).hint("merge").join(texts, "id")
        .groupBy("task", "low", "high")
        .applyInPandas(_compare(words, threshold), "a long, b long")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the smallest doc_id stays."""
    found = near_duplicates(docs, words, threshold)
    return docs.join(found.where("not kept").select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents, on pairs of words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)
