"""Mixing of sources to target weights by repeating and sampling documents.

A source's repetition rate is its target size over its own size. Every document is taken
floor(rate) times, and once more with a probability equal to the rest: a Bernoulli draw whose
number comes from a hash of the document, so reruns agree. Sizes are counted in words and are
summed per source before they are shuffled. Null sources are a source of their own; documents
without words have size 0 and are taken like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketpanel.session import keep_table, scratch_folder

WEIGHTS = (5, 2, 1)


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space."""
    marked = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.regexp_replace(marked, r"[\x20\x09-\x0D]+", "")).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: sources share ``share`` of all sizes by weight.

    A target stops at ``most`` times its source's size and the excess goes to the others by
    weight. In ascending order of limit per weight the sources at their limit come first, so one
    running sum over the sources (a row each) finds the common level of the rest.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    everyone = Window.partitionBy(F.lit(0))
    ordered = everyone.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("all", share * F.sum("source_size").over(everyone))
        .withColumn("level", level)
        .withColumn("capped", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("common", F.max(F.when(~F.col("capped"), F.col("level"))).over(everyone))
        .select(
            "source",
            "source_size",
            F.when(F.col("capped"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).alias("target"),
        )
    )


RESULTS = ("size", "source_size", "target", "copies")


def _taken(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, which keeps its names apart from ``RESULTS``."""
    sized = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", word_count().alias("size"))
    targets = source_targets(sized.select("source", "size"), **shares).withColumnRenamed("source", "target_source")
    # Stored, so that Spark knows its size before it joins and need not shuffle texts by source.
    targets = keep_table(targets, f"{scratch_folder(docs.sparkSession, 'mixing')}/targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")), "left")
        .withColumn("rate", rate)
        .withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
        .select("document", *RESULTS)
    )


def mix(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """All columns of ``docs`` with ``size, source_size, target`` and the number of ``copies`` to take.

    Columns of ``docs`` with one of these four names are replaced.
    """
    others = [F.col("document")[c].alias(c) for c in docs.columns if c not in RESULTS]
    return _taken(docs, seed, **shares).select(*others, *RESULTS)


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns unchanged."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")
    return _taken(docs, **shares).select("document", times).select("document.*")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its size, its source's target and the words that the mix takes from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
