"""Structured Streaming loads: vendor bars and investor flows upserted as files land.

Each micro-batch is merged into the stored tables with the same keyed upsert
as the batch loads (``foreachBatch``), and the stored rows keep their delivery
order columns, so a late or repeated delivery, a replay or a restart leaves the
table exactly as one full batch load would. Progress lives in a checkpoint
under the store root, so a restarted query resumes with the files it has not
yet processed. Rows that a load for an earlier base date has removed are read
again first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.plans.landed import FLOWS, PRICES, merge_rows, restore_for_stream
from marketpanel.plans.loads import AGENT_COLUMNS, BAR_COLUMNS, rebuild_agent
from marketpanel.plans.stores import store_for
from marketpanel.sources.store import TableStore
from marketpanel.sources.tables import SCHEMAS


def landed_files(data_dir: str, name: str) -> str:
    """Glob of a table's landed files in a landing folder: ``<name>*.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def landed_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the landed files of one table, read with its declared schema.

    A micro-batch takes all files that have landed since the last one, or up to ``files_per_batch``.
    Each merge writes the months it touches anew, and most files touch many, so a backlog taken
    file by file would write the table once per file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_price_feed(spark: SparkSession, source: str, store: TableStore, files_per_batch: int | None = None) -> None:
    def upsert(batch: DataFrame, _epoch: int) -> None:
        merge_rows(store, PRICES, batch)

    restore_for_stream(store, PRICES, source)
    stream = landed_stream(spark, source, "price_feed", files_per_batch)
    run_until_caught_up(stream, upsert, f"{store.root}/_streams/price_feed", "price_feed_upsert")


def stream_investor_flows(spark: SparkSession, source: str, store: TableStore, files_per_batch: int | None = None) -> None:
    def upsert(batch: DataFrame, _epoch: int) -> None:
        rebuild_agent(store, merge_rows(store, FLOWS, batch))

    restored = restore_for_stream(store, FLOWS, source)
    if restored:
        rebuild_agent(store, restored)
    stream = landed_stream(spark, source, "investor_flows", files_per_batch)
    run_until_caught_up(stream, upsert, f"{store.root}/_streams/investor_flows", "investor_flow_pivot")


def price_feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed vendor bars into the stored daily price table; returns the stored table."""
    store = store_for(spark, data_dir)
    stream_price_feed(spark, landed_files(data_dir, "price_feed"), store)
    return store.read("daily_price").select(*BAR_COLUMNS)


def investor_flow_stream_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed investor flows into the stored daily_agent pivot; returns the stored table."""
    store = store_for(spark, data_dir)
    stream_investor_flows(spark, landed_files(data_dir, "investor_flows"), store)
    return store.read("daily_agent").select(*AGENT_COLUMNS)
