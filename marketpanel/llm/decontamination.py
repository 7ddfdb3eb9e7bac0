"""Benchmark passages in documents, found by Wu-Manber search over words.

Test items are cut into windows of ten words; an item of fewer words is one window. The
search moves along a document by the shift of its last two words: a pair that no window holds
lets it skip a whole window. Where the shift is zero, the pair's bucket holds the windows that
end in it, parted by their first words, and a direct comparison confirms an occurrence.

Words are runs of digits, ASCII letters (A-Z lower-cased) and all non-ASCII characters.
The benchmark is sent to the tasks in blocks of at most ``block_items`` items and each block
searches all documents, so its size has no limit. Results are put together by row, whatever the
number of blocks: rows of equal id stay apart, and so do rows without one. Null texts have no words;
repeated items count once; items without words never occur.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class WuManber:
    """Search for windows of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, dict[tuple, set]]] = {}

    def add(self, window: tuple, item) -> None:
        for end in range(self.block, self.length + 1):
            piece = window[end - self.block : end]
            self.shifts[piece] = min(self.shifts.get(piece, self.length), self.length - end)
        starts = self.buckets.setdefault(window[-self.block :], {})
        starts.setdefault(window[: self.block], {}).setdefault(window, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start positions of windows in ``words`` with the items they belong to."""
        end, length, block, skip = self.length, self.length, self.block, self.length - self.block + 1
        while end <= len(words):
            last = tuple(words[end - block : end])
            shift = self.shifts.get(last, skip)
            if shift:
                end += shift
                continue
            start = end - length
            candidates = self.buckets[last].get(tuple(words[start : start + block]))
            items = candidates and candidates.get(tuple(words[start:end]))
            if items:
                yield start, items
            end += 1


def build_searches(items: list[tuple], window: int) -> list[WuManber]:
    by_length: dict[int, WuManber] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        if length:
            search = by_length.setdefault(length, WuManber(length))
            for start in range(len(words) - length + 1):
                search.add(words[start : start + length], item)
    return list(by_length.values())


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_items: int = 20_000) -> DataFrame:
    """``doc_id, n_words, hits, items``: word positions inside occurrences, and the items that occur.

    ``full`` says whether a window of whole length occurs, and not only items that are shorter. Items without an id are searched for too and listed as an empty string.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.where("text is not null").select(name.alias("item"), "text").distinct()
    blocks = items.count() // block_items + 1
    found = None
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number)
        searches = spark.sparkContext.broadcast(build_searches([tuple(r) for r in block.toLocalIterator()], window))
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            _search(searches, window), "doc_id long, n_words long, hits array<int>, items array<string>, full boolean, row binary"
        ).withColumn("block", F.lit(number))
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        # Copies of a row have the same results, so the copies of each block can be matched in any order.
        copy = F.row_number().over(Window.partitionBy("doc_id", "row", "block").orderBy("n_words"))
        merged = {c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items")}
        found = found.withColumn("copy", copy).groupBy("doc_id", "row", "copy").agg(
            F.max("n_words").alias("n_words"), *merged.values(), F.bool_or("full").alias("full")
        )
    return found.select("doc_id", "n_words", "hits", "items", "full")


def _search(searches, window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words, hits, items, full = words_of(text), set(), set(), False
                for search in searches.value:
                    for start, named in search.search(words):
                        hits.update(range(start, start + search.length))
                        items |= named
                        full = full or search.length == window
                row = hashlib.blake2b((text or "").encode("utf-8", "replace"), digest_size=16).digest()
                rows.append((doc, len(words), sorted(hits), sorted(items), full, row))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "hits", "items", "full", "row"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return run


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie in benchmark passages, and a digest of the items found."""
    found = find_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, short_share: float = 0.5) -> DataFrame:
    """The documents without benchmark passages, with their columns.

    An item of fewer words than a window says little by itself: such items count only where they make up
    at least ``short_share`` of a document's words. Of rows with the same id all go if one holds a passage;
    rows without an id stay.
    """
    found = find_passages(docs, benchmark, window)
    hit = found.where(F.col("full") | ((F.size("hits") > 0) & (F.size("hits") >= short_share * F.col("n_words"))))
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
