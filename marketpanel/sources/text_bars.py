"""Daily bars delivered as lines of text: every field is checked against its declared type.

Prices are stated in thousands of won with up to three decimals and changes as a fraction. They are
read as decimals, so no digit is lost on the way to whole won and percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRICES = ["Open", "High", "Low", "Close"]
FIELDS = {
    "ReceivedAt": "timestamp_ntz", "RunId": "bigint", "Code": "string", "Date": "date",
    **dict.fromkeys(PRICES, "decimal(38,12)"), "Volume": "bigint", "Change": "decimal(38,12)",
}
# Order in which lines of one code and day are applied; the last one wins.
LINE_ORDER = ["received_at", "run_id", "volume", "open", "high", "low", "close", "chg"]


def read_bar_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, good`` and the fields, NULL where a value is not of its type.

    A line is good if it has exactly the declared fields, none empty, and whole prices in won.
    """
    parts = F.split("value", ",", -1)
    typed = [F.trim(F.get(parts, F.lit(n))).try_cast(kind).alias(name) for n, (name, kind) in enumerate(FIELDS.items())]
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.size(parts).alias("fields"), *typed)
    good = (F.col("fields") == len(FIELDS)) & (F.col("Code") != "")
    for name in FIELDS:
        good &= F.col(name).isNotNull()
    for name in PRICES:
        good &= F.col(name) * 1000 == F.floor(F.col(name) * 1000)
    return lines.select("line", F.coalesce(good, F.lit(False)).alias("good"), *FIELDS)


def bars_of_lines(lines: DataFrame) -> DataFrame:
    """Good lines as bars: prices in won, change in percent, with the columns that order them."""
    return lines.where("good").select(
        F.col("Code").alias("code"), F.col("Date").alias("date"),
        *[(F.col(name) * 1000).cast("bigint").alias(name.lower()) for name in PRICES],
        F.col("Volume").alias("volume"), (F.col("Change") * 100).cast("decimal(20,5)").alias("chg"),
        F.col("ReceivedAt").alias("received_at"), F.col("RunId").alias("run_id"),
    )
