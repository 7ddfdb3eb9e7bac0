"""Jobs over scraped price pages: parsed bars, the page plan and short chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.series import by_key, head_tail, sma
from marketpanel.plans.common import Inputs
from marketpanel.sources import pages


def price_page_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars parsed from scraped pages: first table, header row, spacer rows dropped, pages concatenated."""
    return pages.scrape_bars(Inputs(spark, data_dir).table("price_pages"))


_SCRAPE_CTE = r"""
latest AS (
  SELECT url, arg_max(code, fetched_at) AS code, arg_max(page_no, fetched_at) AS page_no,
         arg_max(html, fetched_at) AS html
  FROM price_pages GROUP BY url
),
tbl AS (SELECT code, page_no, regexp_extract(html, '(?s)<table[^>]*>(.*?)</table>', 1) AS t FROM latest),
trs AS (
  SELECT code, page_no, regexp_extract_all(t, '(?s)<tr[^>]*>(.*?)</tr>', 1) AS rows FROM tbl
),
hdr AS (
  SELECT code, page_no,
    list_transform(regexp_extract_all(rows[1], '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1),
                   lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))) AS h,
    rows
  FROM trs
),
cells AS (
  SELECT code, page_no, h,
    list_transform(regexp_extract_all(r, '(?s)<td[^>]*>(.*?)</td>', 1),
                   lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))) AS c
  FROM hdr, unnest(rows[2:]) AS u(r)
),
parsed AS (
  SELECT code, page_no,
    try_strptime(c[list_position(h, '날짜')], '%Y.%m.%d')::DATE AS date,
    TRY_CAST(replace(c[list_position(h, '시가')], ',', '') AS BIGINT) AS open,
    TRY_CAST(replace(c[list_position(h, '고가')], ',', '') AS BIGINT) AS high,
    TRY_CAST(replace(c[list_position(h, '저가')], ',', '') AS BIGINT) AS low,
    TRY_CAST(replace(c[list_position(h, '종가')], ',', '') AS BIGINT) AS close,
    TRY_CAST(replace(c[list_position(h, '거래량')], ',', '') AS BIGINT) AS volume
  FROM cells
),
scraped AS (
  SELECT code, date, arg_min(open, page_no) AS open, arg_min(high, page_no) AS high, arg_min(low, page_no) AS low,
         arg_min(close, page_no) AS close, arg_min(volume, page_no) AS volume
  FROM parsed WHERE date IS NOT NULL GROUP BY code, date
)"""

PRICE_PAGE_SCRAPE_SQL = f"""
WITH {_SCRAPE_CTE}
SELECT * FROM scraped
"""


def price_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page URLs per code from the last-page link of its first page, and whether each was fetched."""
    return pages.page_plan(Inputs(spark, data_dir).table("price_pages"))


PRICE_PAGE_PLAN_SQL = r"""
WITH first AS (
  SELECT code, arg_max(html, fetched_at) AS html FROM price_pages WHERE page_no = 1 GROUP BY code
),
lp AS (
  SELECT code,
    regexp_extract(html, '(?s)<td[^>]*class="pgRR"[^>]*>\s*<a[^>]*href="([^"]*)"', 1) AS href,
    list_max(list_transform(regexp_extract_all(regexp_extract(html, '(?s)</table>(.*)$', 1), 'page=([0-9]+)', 1),
                            lambda x: TRY_CAST(x AS INTEGER))) AS max_link
  FROM first
),
last_page AS (
  SELECT code, CASE WHEN href <> '' THEN TRY_CAST(regexp_extract(href, '=([^=]*)$', 1) AS INTEGER) ELSE max_link END AS n
  FROM lp
),
plan AS (
  SELECT code, CAST(p AS INTEGER) AS page_no,
         'https://quotes.example.test/item/daily?code=' || code || '&page=' || CAST(p AS VARCHAR) AS url
  FROM last_page, range(1, n + 1) AS r(p) WHERE n IS NOT NULL
)
SELECT p.code, p.page_no, p.url, EXISTS (SELECT 1 FROM price_pages pp WHERE pp.url = p.url) AS fetched FROM plan p
"""


def page_chart_series(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The latest ``n`` scraped bars per code in date order, with 20- and 60-bar means taken after the cut."""
    bars = price_page_scrape(spark, data_dir)
    kept = head_tail(bars, n, last=True)
    w = by_key("code")
    return kept.select(
        "code", "date", "open", "high", "low", "close", "volume",
        sma("close", 20, w).alias("ma20"), sma("close", 60, w).alias("ma60"),
    )


PAGE_CHART_SERIES_SQL = f"""
WITH {_SCRAPE_CTE},
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rk FROM scraped) WHERE rk <= 30
)
SELECT code, date, open, high, low, close, volume,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
  CASE WHEN count(close) OVER w60 = 60 THEN avg(close) OVER w60 END AS ma60
FROM kept
WINDOW w20 AS (PARTITION BY code ORDER BY date ROWS 19 PRECEDING), w60 AS (PARTITION BY code ORDER BY date ROWS 59 PRECEDING)
"""
