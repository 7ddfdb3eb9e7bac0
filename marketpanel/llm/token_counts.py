"""Token totals by source, language and tokenizer, maintained from signed changes.

A batch of changes holds documents with ``change`` 1 for an insert and -1 for a delete; a revised
document is a delete of its old text and an insert of the new one. Only the batch is tokenized: its
additive totals are committed under the batch's name, and committing a name again replaces that
batch, so repeated or interrupted commits count once. Totals are sums over batches.

Null texts have no tokens; null sources and languages are groups of their own; ``change`` null
counts as 1. A new tokenizer version starts totals of its own.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.session import scratch_folder
from marketpanel.sources.store import TableStore

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def token_count(spark: SparkSession, rank_file: str, text: str = "text") -> Column:
    """Number of tokens by a byte-pair rank file, which is read here and sent to the tasks."""
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return count(F.col(text))


class TokenTotals:
    """Committed batches of signed totals in the stored table ``name`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "token_changes"):
        self.store, self.name = TableStore(spark, root), name

    def commit(self, batch: str, changes: DataFrame, rank_file: str, tokenizer: str | None = None) -> None:
        """Commit ``changes(text, source, lang[, change])`` as ``batch``."""
        sign = F.coalesce("change", F.lit(1)) if "change" in changes.columns else F.lit(1)
        counted = changes.select(
            "source", "lang", sign.cast("long").alias("sign"), token_count(changes.sparkSession, rank_file).alias("tokens")
        )
        totals = counted.groupBy("source", "lang").agg(
            F.sum(F.col("sign") * F.col("tokens")).alias("tokens"), F.sum("sign").alias("documents")
        )
        version = tokenizer or os.path.basename(rank_file)
        rows = totals.select("source", "lang", F.lit(version).alias("tokenizer"), "tokens", "documents", F.lit(batch).alias("batch"))
        self.store.replace_partitions(self.name, rows, ["batch"], touched=[batch])

    def totals(self) -> DataFrame:
        return (
            self.store.read(self.name)
            .groupBy("source", "lang", "tokenizer")
            .agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
        )


def token_count_report(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token totals of all documents, committed as one batch of inserts."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    totals = TokenTotals(spark, scratch_folder(spark, "token-totals"))
    totals.commit("documents", spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "source", "lang"), path)
    return totals.totals()
