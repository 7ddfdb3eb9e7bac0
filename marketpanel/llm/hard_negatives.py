"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are a stated set of rows, searched against all rows in blocks: a block of anchors is sent to the
tasks, which score it against their rows tile by tile. Of each anchor a task passes on only rows that can
still be among the first, so what is shuffled grows with the anchors and not with the pairs. First come
the positives, then the negatives within reach of each positive's score.

What is left is sorted by keys of anchor, kind of row, descending score and id. An iterator reads each
anchor's rows in that order: positives open windows of scores, and negatives are given out to the windows
that they fall into, so no anchor's rows are held in memory.

Components are counted in steps of 1/256, rounded down, so scores are whole numbers and ties are exact.
Ties go to the smaller id. Rows with a null id or label, without a vector, or with a null or non-finite
component take no part. Shorter vectors count as filled with zeros. Of anchors that share an id the one
with the smallest label and vector counts, and no row with the anchor's own id is scored. Without rows,
anchors or positives there is no result. Further columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.joins import broadcast_if_small
from marketpanel.session import keep_table, scratch_folder

STEPS = 256
ANCHORS, TILE_ANCHORS, TILE_ROWS = 32_768, 512, 4096
PAIRS = "anchor_id long, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
NEVER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has and negatives a positive, and their scores in percent of the positive's."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95

    def window(self, score: int) -> tuple[int, int]:
        """The lowest and highest score of a negative for a positive of ``score``."""
        return -(-self.least * score // 100), self.most * score // 100


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with whole components."""
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    return rows.where(usable & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), steps.alias("vector")
    )


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """The vectors as rows, cut or filled with zeros to ``width``."""
    width = max(map(len, vectors), default=0) if width is None else width
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype("float64") if len(vectors) else np.zeros((0, width))
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector[:width]
    return out


def largest_score(anchors: np.ndarray, rows: np.ndarray) -> int:
    """A bound of all inner products."""
    return int(np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1])


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whole inner products; by floating point where that is exact."""
    kind = "float64" if largest_score(anchors, rows) < 2**53 else "int64"
    return (anchors.astype(kind) @ rows.astype(kind).T).astype("int64")


def tiles(frames: Iterator[pd.DataFrame], anchors: pd.DataFrame, vectors: np.ndarray, same_label: bool) -> Iterator[tuple]:
    """Tiles of scores: first anchor, ids of the rows, and per anchor the places of rows by score and id.

    A place is minus the score times the number of rows, plus the row's rank by id, so places are
    distinct, and rows that don't count come last.
    """
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    for frame in frames:
        frame = frame.sort_values("vec_id")
        whole = matrix(frame["vector"], vectors.shape[1])
        size = max(1, min(TILE_ROWS, 2**62 // (largest_score(vectors, whole) + 1)))  # places must fit 63 bits
        for at in range(0, len(frame), size):
            part, rows = frame[at : at + size], whole[at : at + size]
            row_ids, row_labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            for first in range(0, len(anchors), TILE_ANCHORS):
                some = slice(first, first + TILE_ANCHORS)
                places = np.arange(len(part)) - scores(vectors[some], rows) * len(part)
                counts = (labels[some, None] == row_labels) == same_label
                places[~counts | (ids[some, None] == row_ids)] = NEVER
                yield first, row_ids, places


def _best(found: list[pd.DataFrame], groups: list[str], count: int) -> pd.DataFrame:
    """The first ``count`` rows of each group by score and id."""
    rows = pd.concat(found, ignore_index=True).sort_values([*groups, "score", "id"], ascending=[*[True] * len(groups), False, True])
    return rows[rows.groupby(groups).cumcount() < count]


def _positives(frames: Iterator[pd.DataFrame], anchors: pd.DataFrame, count: int) -> Iterator[pd.DataFrame]:
    vectors, found = matrix(anchors["vector"]), []
    for first, ids, places in tiles(frames, anchors, vectors, True):
        top = np.sort(np.partition(places, min(count, len(ids)) - 1, axis=1)[:, :count], axis=1)
        anchor, column = np.nonzero(top != NEVER)
        place = top[anchor, column]
        rank = place % len(ids)
        pairs = {"anchor_id": anchors["vec_id"].to_numpy()[first + anchor], "id": ids[rank], "score": (rank - place) // len(ids)}
        found.append(pd.DataFrame(pairs))
        if len(found) > 64:
            found = [_best(found, ["anchor_id"], count)]
    if found:
        yield _best(found, ["anchor_id"], count)


def _negatives(frames: Iterator[pd.DataFrame], anchors: pd.DataFrame, mining: Mining) -> Iterator[pd.DataFrame]:
    """Rows that are among the first in the window of one of the anchor's positives."""
    vectors, found = matrix(anchors["vector"]), []
    windows = [[mining.window(int(score)) for score in held] for held in anchors["scores"]]
    for first, ids, places in tiles(frames, anchors, vectors, False):
        places.sort(axis=1)
        n, kept = len(ids), []
        for anchor, row in enumerate(places, first):
            for number, (low, high) in enumerate(windows[anchor]):
                start = np.searchsorted(row, -high * n)
                place = row[start : start + mining.negatives]
                place = place[place < (1 - low) * n]
                kept += [(anchor, number, int(p)) for p in place]
        if kept:
            anchor, number, place = np.array(kept, "int64").T
            rank = place % n
            found.append(pd.DataFrame({
                "anchor_id": anchors["vec_id"].to_numpy()[anchor], "window": number, "id": ids[rank], "score": (rank - place) // n,
            }))
        if len(found) > 64:
            found = [_best(found, ["anchor_id", "window"], mining.negatives)]
    if found:
        best = _best(found, ["anchor_id", "window"], mining.negatives)
        yield best[["anchor_id", "id", "score"]].drop_duplicates()


def _open_windows(rows: Iterator[tuple[tuple, None]], mining: Mining) -> Iterator[tuple]:
    """Give out sorted negatives to the positives before them, anchor by anchor."""
    anchor, held = None, []
    for (anchor_id, is_negative, minus_score, row_id), _ in rows:
        if anchor_id != anchor:
            anchor, held = anchor_id, []
        score = -minus_score
        if not is_negative:
            if len(held) < mining.positives:
                held.append([row_id, score, *mining.window(score), 0])
            continue
        for positive in held:
            positive_id, positive_score, low, high, given = positive
            if low <= score <= high and given < mining.negatives:
                positive[4] += 1
                yield anchor_id, positive_id, given + 1, row_id, positive_score, score


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Negatives of each positive of each anchor; both inputs are ``(vec_id, label, embedding)``."""
    spark, folder = rows.sparkSession, scratch_folder(rows.sparkSession, "hard-negatives")
    vectors = keep_table(whole_vectors(rows), f"{folder}/rows")
    chosen = whole_vectors(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = keep_table(chosen.select("vec_id", "row.*"), f"{folder}/anchors")
    blocks = -(-chosen.count() // ANCHORS)
    pairs = None
    for block in range(blocks):
        # about ANCHORS vectors at a time pass through the driver, however many there are
        some = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(some.toPandas())
        near = vectors.mapInPandas(lambda frames, s=sent: _positives(frames, s.value, mining.positives), PAIRS)
        ordered = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))).alias("best"))
        first = ordered.select("anchor_id", F.slice("best", 1, mining.positives).alias("best"))
        positives = keep_table(first, f"{folder}/positives{block}")
        held = some.join(broadcast_if_small(positives), F.col("vec_id") == F.col("anchor_id"))
        reach = held.select("vec_id", "label", "vector", F.transform("best", lambda p: -p["minus"]).alias("scores"))
        sent = spark.sparkContext.broadcast(reach.toPandas())
        far = vectors.mapInPandas(lambda frames, s=sent: _negatives(frames, s.value, mining), PAIRS)
        both = positives.select("anchor_id", F.lit(0).alias("kind"), F.explode("best").alias("p")).select("anchor_id", "kind", "p.minus", "p.id")
        both = both.unionByName(far.select("anchor_id", F.lit(1).alias("kind"), (-F.col("score")).alias("minus"), "id"))
        pairs = both if pairs is None else pairs.unionByName(both)
    if pairs is None:
        return spark.createDataFrame([], RESULT)
    keys = pairs.rdd.map(lambda r: ((r.anchor_id, r.kind, r.minus, r.id), None))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = keys.repartitionAndSortWithinPartitions(count, lambda key: portable_hash(key[0]))
    return spark.createDataFrame(dealt.mapPartitions(lambda part: _open_windows(part, mining)), RESULT)
