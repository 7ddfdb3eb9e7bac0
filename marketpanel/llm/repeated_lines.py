"""Removal of lines that many documents repeat, with a levelled index of line hashes.

The index holds sorted runs of ``key, documents, last_doc``. A batch of lines is reduced to one
row per key, anti-joined with the runs to leave out what they settle already, and written as a
new run. When a level has ``FANOUT`` runs they are merged into one run of the next level, so the
number of runs stays logarithmic and each key is rewritten a few times only.

A key is the line without white space at its ends and with A-Z lower-cased. Keys of at least
``min_length`` characters in at least ``min_docs`` documents lose all their lines but those of
the largest doc_id. Null and empty texts have one empty line. Everything runs as DataFrame
operations; a line that a third of all documents share is counted before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.text import ascii_lower
from marketpanel.session import keep_table, scratch_folder

FANOUT = 4
BLANKS = " \t\n\x0b\x0c\r"


class LineIndex:
    """Levelled sorted runs of line keys in ``folder``; a later process can go on with ``levels``."""

    def __init__(self, folder: str, min_docs: int):
        self.folder, self.min_docs = folder, min_docs
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch ``key_a, key_b, doc_id``; a document's lines all come in one batch."""
        own = (
            lines.distinct()
            .groupBy("key_a", "key_b")
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        )
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("documents") >= self.min_docs).withColumnRenamed("last_doc", "settled_doc")
            own = own.join(
                settled.drop("documents").hint("merge"),
                [own.key_a == settled.key_a, own.key_b == settled.key_b, own.last_doc <= settled.settled_doc],
                "left_anti",
            )
        self._append(0, own)

    def _append(self, level: int, rows: DataFrame) -> None:
        self.written += 1
        run = keep_table(rows.sortWithinPartitions("key_a", "key_b"), f"{self.folder}/run-{self.written}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            merged = self._merge(self.levels[level])
            self.levels[level] = []
            self._append(level + 1, merged)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("key_a", "key_b").agg(
            F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc")
        )

    def repeated(self) -> DataFrame:
        """Keys of at least ``min_docs`` documents with the document that keeps its lines."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs).where(F.col("documents") >= self.min_docs).select("key_a", "key_b", "last_doc")


def line_key(line: Column) -> Column:
    """The line stripped of white space and with A-Z in lower case."""
    return ascii_lower(F.trim(line, F.lit(BLANKS)))


def split_lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_length: int = 20, batches: int = 4
) -> DataFrame:
    """All columns of ``docs``, ``text`` without its repeated lines, and ``n_lines, n_dropped``.

    Columns of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced; other names may be any.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "repeated-lines")
    key = line_key(F.col("line"))
    lines = keep_table(
        docs.select("doc_id", F.posexplode(split_lines()).alias("position", "line"))
        .select("doc_id", "position", key.alias("key"))
        .where(F.length("key") >= min_length)
        .select(
            F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch"),
            "doc_id",
            "position",
            F.xxhash64("key").alias("key_a"),
            F.xxhash64(F.lit(1), "key").alias("key_b"),
        ),
        f"{folder}/lines",
    )
    index = LineIndex(f"{folder}/index", min_docs)
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch).select("key_a", "key_b", "doc_id"))
    repeated = keep_table(index.repeated(), f"{folder}/repeated")
    dropped = keep_table(
        lines.join(repeated, ["key_a", "key_b"])
        .where("doc_id != last_doc")
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("dropped")),
        f"{folder}/dropped",
    )
    dropped = dropped.withColumnRenamed("doc_id", "dropped_doc").hint("merge")  # it grows with the documents
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    columns = [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns if c in ("text", *others)]
    return (
        docs.select("doc_id", "text", F.struct(*others).alias("others"))
        .join(dropped, F.col("doc_id") == F.col("dropped_doc"), "left")
        .withColumn("lines", split_lines())
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("long"))
        .withColumn(
            "text",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
            ),
        )
        .select(*columns, "n_lines", "n_dropped")
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of lines, how many were dropped, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
