"""Licence scan by canonical digests.

A text is made canonical: its letters and digits alone, in lower case, without copyright lines and with
one spelling for words that licences write in several ways. Its digest is then looked up among those of
known licence texts and notices. Looked up are the whole document, with and without its copyright lines, each
paragraph and each line, always as entire texts, so a word more or less is another text. A known text of several paragraphs is also found
inside a longer document, where all its paragraphs follow each other as paragraphs or as lines. Each
paragraph is digested once, whatever the number of known texts. Lines without letters and digits, such as
the empty lines of a comment block, end a paragraph.

A document that is one known text as a whole states that licence only, not those of the notices that the
text quotes. Null and empty texts have no licence. Known texts can be given as ``licence, wording`` rows of
any number. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.licence_texts import known_texts

COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?=.*(?:\d{4}|yyyy|\(c\)|©))|\(c\)|©|all rights reserved).*$\n?"
BLANK_LINES = r"\n[^\p{L}\p{N}]*\n"
SPELLINGS = {
    "licenc": "licens",
    "organis": "organiz",
    "favour": "favor",
    "merchantib": "merchantab",
    "owner": "holder",
    "https": "http",
}
PARAGRAPH = "\x1e"


def canonical(text: Column) -> Column:
    """The canonical text, with a newline between lines and ``PARAGRAPH`` between paragraphs."""
    return spelled(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""))


def complete(text: Column) -> Column:
    """The canonical text with its copyright lines, in one piece, so that it doesn't depend on where lines end.

    Long licences have their publisher's copyright within, which differs between no two copies.
    """
    marks = [F.contains(F.lower(text), F.lit(mark)) for mark in ("copyright", "(c)", "©", "all rights reserved")]
    return F.when(marks[0] | marks[1] | marks[2] | marks[3], joined(spelled(F.lower(text)))).otherwise("")


def spelled(plain: Column) -> Column:
    plain = F.replace(F.regexp_replace(plain, BLANK_LINES, PARAGRAPH), F.lit(" "), F.lit(""))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n\x1e]+", "")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return plain


def joined(plain: Column) -> Column:
    """A canonical text without its line and paragraph marks."""
    return F.replace(F.replace(plain, F.lit("\n"), F.lit("")), F.lit(PARAGRAPH), F.lit(""))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in texts and notices as ``licence, wording``."""
    rows = F.array(*[F.struct(F.lit(k).alias("licence"), F.lit(text).alias("wording")) for k, text in known_texts()])
    return spark.range(1).select(F.inline(rows))


def parts(plain: Column, between: str, within: str) -> Column:
    """What stands between the marks ``between`` of a canonical text, without empty parts and other marks."""
    return F.array_remove(F.split(F.replace(plain, F.lit(within), F.lit("")), between), "")


def known_digests(known: DataFrame) -> DataFrame:
    """``licence, wording, n_parts, part, digest``: each wording as one part and by paragraph."""
    plain = F.col("plain")
    both = F.array_distinct(F.array(F.array(joined(plain)), parts(plain, PARAGRAPH, "\n"), F.array("complete")))
    return (
        known.select("licence", canonical(F.col("wording")).alias("plain"), complete(F.col("wording")).alias("complete"))
        .select("licence", F.sha2("plain", 256).alias("wording"), F.explode(both).alias("units"))
        .select("licence", "wording", F.size("units").alias("n_parts"), F.posexplode("units").alias("part", "unit"))
        .where("unit != ''")
        .select("licence", "wording", "n_parts", "part", F.sha2("unit", 256).alias("digest"))
        .distinct()
    )


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id, licence, whole`` for each licence found; ``whole`` where the document is nothing else."""
    known = known_licences(docs.sparkSession) if known is None else known
    plain = F.col("plain")
    digest = F.coalesce(F.sha2("unit", 256), F.lit(""))  # never null, so the join adds no filter that digests again
    lines = parts(F.replace(plain, F.lit(PARAGRAPH), F.lit("\n")), "\n", PARAGRAPH)
    apart = F.array(F.lit(""))  # so that no run of parts goes on from the document to paragraphs to lines
    units = F.concat(F.array(joined(plain)), apart, F.array("complete"), apart, parts(plain, PARAGRAPH, "\n"), apart, lines)
    found = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), canonical(F.col("text")).alias("plain"), complete(F.col("text")).alias("complete"))
        .select("doc_id", "row", F.posexplode(units).alias("place", "unit"))
        .where("unit != ''")
        .select("doc_id", "row", "place", digest.alias("digest"))
        .join(known_digests(known), "digest")
        .groupBy("doc_id", "row", "licence", "wording", "n_parts", (F.col("place") - F.col("part")).alias("start"))
        .agg(F.count("*").alias("n_found"))
        .where("n_found = n_parts")
    )
    whole = F.when(F.col("start").isin(0, 2) & (F.col("n_parts") == 1), F.col("licence"))
    return (
        found.groupBy("doc_id", "row")
        .agg(F.collect_set(whole).alias("wholly"), F.collect_set("licence").alias("stated"))
        .withColumn("whole", F.size("wholly") > 0)
        .select("doc_id", "whole", F.explode(F.when(F.col("whole"), F.col("wholly")).otherwise(F.col("stated"))).alias("licence"))
        .groupBy("doc_id", "licence")
        .agg(F.bool_or("whole").alias("whole"))
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that the documents state or consist of."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
