"""Correlation of every pair of series over a shared calendar, for thousands of series.

Series are dealt into blocks by a hash of their key. Each block is aligned once and stored as one
matrix, and every pair of blocks is multiplied where both are read, so series are shuffled once,
however many blocks there are. A series is bounded by the calendar, some 250 dates a year.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.session import keep_table, scratch_folder

BLOCK = 256


def aligned_units(frame: pd.DataFrame, dates: int) -> np.ndarray:
    """Series as rows over all dates, gaps filled from the next later value, then from the last one.

    Each has mean 0 and length 1, so that products are correlations; constant ones are NaN.
    """
    rows = np.empty((len(frame), dates))
    for row, days, values in zip(rows, frame["days"], frame["values"]):
        row[:] = np.asarray(values, "float64")[np.minimum(np.searchsorted(days, np.arange(dates)), len(days) - 1)]
    constant = rows.min(axis=1) == rows.max(axis=1)
    rows -= rows.mean(axis=1, keepdims=True)
    rows[constant] = np.nan
    with np.errstate(invalid="ignore"):
        return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def correlation_pairs(df: DataFrame, key: str, order: str, value: str, block: int = BLOCK) -> DataFrame:
    """``(a, b, r)`` for all pairs of series with ``a`` before ``b`` by code point.

    ``df`` holds one row per ``(key, order)``; a missing row or NULL ``value`` is a gap, and dates are
    those of any row. ``r`` is NULL where a series is constant or has no value.
    """
    calendar = df.agg(F.array_sort(F.collect_set(order)).alias("dates"))
    days = F.broadcast(calendar.select(F.posexplode("dates").alias("day", order)))
    point = F.when(F.col(value).isNotNull(), F.struct("day", F.col(value).cast("double").alias("value")))
    series = df.join(days, order).groupBy(key).agg(F.array_sort(F.collect_list(point)).alias("points"))
    count = df.select(F.count_distinct(key)).scalar()
    blocks = F.greatest(F.ceil(count / block), F.lit(1)).cast("int")
    dealt = series.select(
        F.col(key).alias("name"),
        F.col("points.day").alias("days"),
        F.col("points.value").alias("values"),
        F.size(calendar.scalar()).alias("dates"),
        F.pmod(F.xxhash64(key), blocks).cast("int").alias("block"),
    )

    def align(frame: pd.DataFrame) -> pd.DataFrame:
        filled = frame["days"].map(len).to_numpy() > 0
        units = np.full((len(frame), int(frame["dates"].iloc[0])), np.nan)
        if filled.any():
            units[filled] = aligned_units(frame[filled], units.shape[1])
        return pd.DataFrame({"block": frame["block"].iloc[:1], "names": [frame["name"].to_numpy()], "units": [units.tobytes()]})

    def multiply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                left, right = (np.frombuffer(u).reshape(len(n), -1) for u, n in ((pair.units, pair.names), (pair.units_b, pair.names_b)))
                r = np.clip(left @ right.T, -1, 1)
                a, b = np.triu_indices(len(left), 1) if pair.block == pair.block_b else map(np.ravel, np.indices(r.shape))
                names, others = pair.names[a], pair.names_b[b]
                first = names < others
                yield pd.DataFrame({"a": np.where(first, names, others), "b": np.where(first, others, names), "r": r[a, b]})

    packed = dealt.groupBy("block").applyInPandas(align, "block int, names array<string>, units binary")
    stored = keep_table(packed, f"{scratch_folder(df.sparkSession, 'correlation')}/blocks")
    others = stored.select(*[F.col(c).alias(f"{c}_b") for c in stored.columns])
    # pairs read their blocks from storage; any other join would send blocks through a shuffle or the driver
    both = stored.join(others.hint("shuffle_replicate_nl"), F.col("block") <= F.col("block_b"))
    pairs = both.mapInPandas(multiply, "a string, b string, r double")
    return pairs.select("a", "b", F.when(~F.isnan("r"), F.col("r")).alias("r"))


def correlation_matrix(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """``(a, b, r)`` for all ordered pairs, each series with itself included."""
    pairs = correlation_pairs(df, key, order, value)
    spread = df.groupBy(key).agg(F.min(value).alias("least"), F.max(value).alias("most"))
    same = spread.select(F.col(key).alias("a"), F.col(key).alias("b"), F.when(F.col("least") < F.col("most"), 1.0).alias("r"))
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "r")).unionByName(same)
