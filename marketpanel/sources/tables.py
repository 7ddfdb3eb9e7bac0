"""Declared schemas of the landed tables and readers that never infer types.

Codes are strings with leading zeros, money is whole won (``long``), dates are
``date`` and landing times are zone-less ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_SNAPSHOTS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("listing_date", T.DateType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

PRICE_FEED = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("code", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.LongType()),
        T.StructField("high", T.LongType()),
        T.StructField("low", T.LongType()),
        T.StructField("close", T.LongType()),
        T.StructField("volume", T.LongType()),
        T.StructField("traded_value", T.LongType()),
        T.StructField("chg", T.DoubleType()),
    ]
)

INVESTOR_FLOWS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("investor", T.StringType()),
        T.StructField("sell_value", T.LongType()),
        T.StructField("buy_value", T.LongType()),
        T.StructField("net_buy", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

MARKET_CAP = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.LongType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("volume", T.LongType()),
        T.StructField("traded_value", T.LongType()),
        T.StructField("listed_shares", T.LongType()),
    ]
)

INDEX_PRICE = T.StructType(
    [
        T.StructField("index_code", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

PRICE_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("base_date", T.DateType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("tasks", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "listing_snapshots": LISTING_SNAPSHOTS,
    "price_feed": PRICE_FEED,
    "investor_flows": INVESTOR_FLOWS,
    "market_cap": MARKET_CAP,
    "index_price": INDEX_PRICE,
    "price_pages": PRICE_PAGES,
    "load_runs": LOAD_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: list[str] | None = None,
    codes: list[str] | None = None,
    date_range: tuple | None = None,
    date_col: str = "trade_date",
) -> DataFrame:
    """A landed table restricted to some columns, codes and an inclusive date range.

    The restrictions are plain column predicates, so they reach the Parquet scan
    as pushed filters and the read schema holds only the requested columns.
    """
    from pyspark.sql import functions as F

    df = read_table(spark, data_dir, name)
    key = "index_code" if name == "index_price" else "code"
    if codes is not None:
        df = df.where(F.col(key).isin(list(codes)))
    if date_range is not None:
        lo, hi = date_range
        if lo is not None:
            df = df.where(F.col(date_col) >= F.lit(lo))
        if hi is not None:
            df = df.where(F.col(date_col) <= F.lit(hi))
    return df.select(*columns) if columns else df
