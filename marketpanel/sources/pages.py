"""Scraped daily-price pages as a table source.

Pages are parsed with Spark's regular-expression functions, row by row in the
JVM: the first ``<table>`` of a page is split into ``<tr>`` rows, its header
row names the columns, cell text is the markup with tags removed (image alt
text lives inside a tag and disappears with it), spacer rows without a date are
dropped and thousands separators are removed. The pager cell
``<td class="pgRR">`` links the last page of a code's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header labels of the price table and the columns they become.
PAGE_COLUMNS = {
    "날짜": "date",
    "종가": "close",
    "전일비": "change",
    "시가": "open",
    "고가": "high",
    "저가": "low",
    "거래량": "volume",
}
PAGE_URL = "https://quotes.example.test/item/daily?code="


def latest_fetch(pages: DataFrame) -> DataFrame:
    """One row per url: its latest fetch."""
    best = F.max_by(F.struct("code", "page_no", "html", "fetched_at"), F.col("fetched_at")).alias("w")
    return pages.groupBy("url").agg(best).select("url", "w.code", "w.page_no", "w.html", "w.fetched_at")


def _cells(row: Column, tag: str) -> Column:
    """Texts of a table row's cells, markup removed."""
    found = F.regexp_extract_all(row, F.lit(rf"(?s)<{tag}[^>]*>(.*?)</{tag}>"), 1)
    return F.transform(found, lambda cell: F.trim(F.regexp_replace(cell, r"<[^>]*>", "")))


def parse_price_rows(pages: DataFrame) -> DataFrame:
    """``(code, page_no, date, open, high, low, close, volume)`` for every dated row of every page."""
    table = F.regexp_extract(F.col("html"), r"(?s)<table[^>]*>(.*?)</table>", 1)
    rows = pages.select("code", "page_no", F.regexp_extract_all(table, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1).alias("rows"))
    body = F.slice("rows", F.lit(2), F.greatest(F.size("rows") - 1, F.lit(0)))
    cells = rows.select("code", "page_no", _cells(F.get("rows", F.lit(0)), "t[hd]").alias("hdr"), F.explode(body).alias("row"))
    cells = cells.select("code", "page_no", "hdr", _cells(F.col("row"), "td").alias("cells"))

    def field(label: str) -> Column:
        pos = F.array_position(F.col("hdr"), label).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))

    def number(label: str) -> Column:
        return F.regexp_replace(field(label), ",", "").try_cast("bigint")

    parsed = cells.select(
        "code", "page_no",
        F.try_to_date(field("날짜"), "yyyy.MM.dd").alias("date"),
        number("시가").alias("open"),
        number("고가").alias("high"),
        number("저가").alias("low"),
        number("종가").alias("close"),
        number("거래량").alias("volume"),
    )
    return parsed.where(F.col("date").isNotNull())


def scrape_bars(pages: DataFrame) -> DataFrame:
    """Bars from pages: one row per ``(code, date)``, the lowest page number winning."""
    rows = parse_price_rows(latest_fetch(pages))
    best = F.min_by(F.struct("open", "high", "low", "close", "volume"), F.col("page_no")).alias("w")
    return rows.groupBy("code", "date").agg(best).select(
        "code", "date", "w.open", "w.high", "w.low", "w.close", "w.volume"
    )


def last_page(html: Column) -> Column:
    """Last page number: the integer after the last '=' of the ``pgRR`` link, else the largest pager link."""
    href = F.regexp_extract(html, r'(?s)<td[^>]*class="pgRR"[^>]*>\s*<a[^>]*href="([^"]*)"', 1)
    from_rr = F.regexp_extract(href, r"=([^=]*)$", 1).try_cast("int")
    after_table = F.regexp_extract(html, r"(?s)</table>(.*)$", 1)
    linked = F.transform(F.regexp_extract_all(after_table, F.lit(r"page=([0-9]+)"), 1), lambda s: s.try_cast("int"))
    return F.when(href != "", from_rr).otherwise(F.array_max(linked))


def page_plan(pages: DataFrame, base_url: str = PAGE_URL) -> DataFrame:
    """Per code with a first page: every page URL from 1 to the last page, and whether it was fetched."""
    first = (
        pages.where(F.col("page_no") == 1)
        .groupBy("code")
        .agg(F.max_by("html", "fetched_at").alias("html"))
        .select("code", last_page(F.col("html")).alias("last_page"))
        .where(F.col("last_page").isNotNull())
    )
    plan = first.select("code", F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page_no"))
    plan = plan.withColumn("url", F.concat(F.lit(base_url), F.col("code"), F.lit("&page="), F.col("page_no").cast("string")))
    fetched = pages.select("url").distinct().withColumn("fetched", F.lit(True))
    return plan.join(fetched, "url", "left").select(
        "code", F.col("page_no").cast("int").alias("page_no"), "url", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )
