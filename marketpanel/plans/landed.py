"""Keyed tables kept up to date from landed files, whatever the order of loads, streams and base dates.

A load takes the files that no load has taken yet, whole, and from all others only the rows dated
from the table's ``resume`` mark on. The mark is the last date up to which every row of the files
taken so far is stored: the latest date after a full load, the base date after a load for an earlier
day, which removes what is dated later. Those rows come back with the next load, because it reads
from the mark on. Nothing else moves the mark, so rows that reach the table by a stream or by hand
can't hide a gap. Streams keep their own progress by file; ``stream_resume`` tells them from which
date on a base date has removed rows that they had stored.

Merging is by key and delivery order, so a file or row that is loaded twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import loads
from marketpanel.plans.common import Inputs
from marketpanel.sources.store import TableStore, added, last_per_key
from marketpanel.sources.tables import SCHEMAS, table_path
from marketpanel.sources.vendor import union_batches

FILES = "path string, modified timestamp"
# A month of more rows is shared by several tasks, each with its own file.
TASK_ROWS = 2_000_000


@dataclass(frozen=True)
class KeyedLoad:
    """How rows of the landed table ``landed`` become those of the stored table ``stored``."""

    landed: str
    stored: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    date: str
    conform: Callable[[DataFrame], DataFrame]


PRICES = KeyedLoad(
    "price_feed", "daily_price", ("code", "date"),
    ("received_at", "run_id", "volume", "traded_value", "open", "high", "low", "close", "chg"),
    "date", loads.delivered_bars,
)
FLOWS = KeyedLoad(
    "investor_flows", "daily_flows", ("code", "trade_date", "investor"),
    ("received_at", "net_buy", "buy_value", "sell_value"), "trade_date", loads.delivered_flows,
)


def merge_rows(
    store: TableStore, load: KeyedLoad, rows: DataFrame, base_date: dt.date | None = None, marks: dict | None = None
) -> list[str]:
    """Merge all landed ``rows`` into the stored table; returns the months that changed.

    With ``base_date`` the table ends there: later rows are neither taken nor kept. Rows are dealt by
    month and sorted once, which serves the grouping and the write alike.
    """
    if base_date:
        rows = rows.where(F.col("trade_date") <= F.lit(base_date))
    month = F.substring(F.col(load.date).cast("string"), 1, 7)
    batch = load.conform(rows).withColumn("month", month)
    days = batch.groupBy(load.date).count()
    months, last, size = days.agg(F.collect_set(month), F.max(load.date), F.sum("count")).first()
    marks = dict(marks or {})
    if "resume" in marks and not base_date:
        marks["resume"] = max(filter(None, [marks["resume"], last and str(last)]), default=None)
    if base_date:
        months = sorted({*months, *(m for m in store.partitions(load.stored) if m >= f"{base_date:%Y-%m}")})

    def merged(stored: DataFrame | None) -> DataFrame:
        total = (size or 0) + (stored.count() if stored else 0)
        shares = 1 + total // (TASK_ROWS * max(len(months), 1))
        dealt = added(stored, batch).withColumn("share", F.pmod(F.hash("code"), F.lit(shares))).repartition("month", "share")
        both = last_per_key(dealt, ["month", *load.keys, "share"], list(load.order)).drop("share")
        return both.where(F.col(load.date) <= F.lit(base_date)) if base_date else both

    store.merge(load.stored, merged, ["month"], months, marks, sort_by=["code", load.date], dealt=True)
    return months


def file_list(spark: SparkSession, path: str) -> list[tuple[str, dt.datetime]]:
    """Path and modification time of a landed table's files; their content isn't read.

    Spark's own scan keeps the same list on the driver.
    """
    found = spark.read.format("binaryFile").load(path).select("path", "modificationTime")
    return sorted(map(tuple, found.collect()))


def rows_to_load(store: TableStore, load: KeyedLoad, src: Inputs, files: list[tuple[str, dt.datetime]]) -> DataFrame:
    """New files whole, and from the others the rows dated from the ``resume`` mark on."""
    landed, resume = src.table(load.landed), store.marks(load.stored).get("resume")
    if not resume:
        return landed
    taken = set(map(tuple, store.read(f"{load.stored}_files", FILES).collect()))
    recent = landed.where(F.col("trade_date") >= F.lit(resume).cast("date"))
    new = [path for path, modified in files if (path, modified) not in taken]
    return union_batches(recent, src.spark.read.schema(SCHEMAS[load.landed]).parquet(*new)) if new else recent


def load_landed(store: TableStore, load: KeyedLoad, src: Inputs, base_date: dt.date | None = None) -> list[str]:
    """Bring the stored table up to date with the landed files; returns the months that changed."""
    files = file_list(src.spark, table_path(src.data_dir, load.landed))
    marks = store.marks(load.stored)
    noted = {"resume": str(base_date) if base_date else marks.get("resume")}
    if base_date:
        noted["stream_resume"] = min(filter(None, [marks.get("stream_resume"), str(base_date)]))
    months = merge_rows(store, load, rows_to_load(store, load, src, files), base_date, noted)
    # noted last: a load that fails before takes the same files again
    store.overwrite(f"{load.stored}_files", src.spark.createDataFrame(files, FILES))
    return months


def restore_for_stream(store: TableStore, load: KeyedLoad, source: str) -> list[str]:
    """Merge what loads for earlier base dates have removed since the stream stored it."""
    since = store.marks(load.stored).get("stream_resume")
    if not since:
        return []
    rows = store.spark.read.schema(SCHEMAS[load.landed]).parquet(source)
    return merge_rows(store, load, rows.where(F.col("trade_date") > F.lit(since).cast("date")), marks={"stream_resume": None})
