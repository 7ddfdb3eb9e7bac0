"""Corpus preparation as a sequence of stages over the table ``documents``.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the stage before it
kept, and returns them with the columns of ``documents``; ``run`` writes every stage's result as
a Parquet table and reads it back, so lost executors never cost the work of finished stages. Each
call takes a new folder and starts from ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.decontamination import drop_contaminated
from marketpanel.llm.mixing import mixed_documents
from marketpanel.llm.near_duplicates import drop_near_duplicates
from marketpanel.llm.quality import keep_good
from marketpanel.llm.repeated_lines import drop_repeated_lines
from marketpanel.session import keep_table, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents repeat; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = keep_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
