"""Exact duplicates by two-pass Bloom filtering.

The first pass sets two bits for each text digest and keeps the bits that were set more than
once. In the second pass a digest with a bit outside that filter is unique: its row passes
straight through. Only the others are grouped and joined, and grouping settles false alarms.

Texts are equal when they are identical after each run of ASCII white space is replaced by one
space; null texts count as empty. The filter's size is bounded (see ``bit_filters``); where it is
too small for a table more unique rows are grouped, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.bit_filters import bit_of, bitmaps, bits_for, mark_set_bit
from marketpanel.llm.text import BLANK
from marketpanel.session import keep_table, scratch_folder


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, keep_id, group_size, kept, text_sha256``; the smallest doc_id of equal texts stays."""
    folder = scratch_folder(docs.sparkSession, "exact-duplicates")
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), BLANK, " ")
    digests = keep_table(docs.select("doc_id", F.sha2(plain, 256).alias("text_sha256")), f"{folder}/digests")
    bits = bits_for(digests.count())
    first = bit_of(F.col("text_sha256"), bits)
    second = bit_of(F.reverse("text_sha256"), bits)
    repeated = digests.select(F.explode(F.array(first, second)).alias("bit")).groupBy("bit").count().where("count > 1")
    stored = bitmaps(repeated, f"{folder}/bitmaps")
    marked = mark_set_bit(mark_set_bit(digests, first, stored, "first"), second, stored, "second")
    marked = keep_table(
        marked.select("doc_id", "text_sha256", (F.col("first") & F.col("second")).alias("repeated")), f"{folder}/marked"
    )
    suspects = marked.where("repeated").drop("repeated")
    groups = keep_table(
        suspects.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        f"{folder}/groups",
    )
    unique = marked.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    return (
        suspects.join(groups, "text_sha256")
        .select(unique.columns)
        .union(unique)
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
