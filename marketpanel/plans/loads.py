"""Load jobs: listings, daily prices and investor flows into the stored tables.

* ``company_info``  keyed by code, replayed from listing snapshots
* ``daily_price``   keyed by (code, date), partitioned by month, upserted from the feed
* ``daily_flows``   latest delivery per (code, date, investor), partitioned by month
* ``daily_agent``   the pivot of ``daily_flows``, rebuilt for the touched months

Loads are incremental (see :mod:`marketpanel.plans.landed`): late, repeated and restarted
deliveries, and files loaded in any order, give the same table as one full load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import is_digits
from marketpanel.functions.joins import broadcast_if_small
from marketpanel.operators import loads
from marketpanel.plans.common import (
    AGENT_SQL,
    BARS_SQL,
    DEFAULT_DAY,
    Inputs,
    as_date,
    bars_sql,
    company_info_sql,
)
from marketpanel.plans.landed import FLOWS, PRICES, load_landed, merge_rows
from marketpanel.plans.pages import PRICE_PAGE_SCRAPE_SQL
from marketpanel.plans.stores import store_for
from marketpanel.session import keep_table, scratch_folder
from marketpanel.sources import pages, text_bars
from marketpanel.sources.store import TableStore, added, last_per_key
from marketpanel.sources.vendor import READER_LAYOUT, conform_bars

BAR_COLUMNS = ["code", "date", "open", "high", "low", "close", "volume", "chg"]
AGENT_COLUMNS = ["code", "date"] + [name for name, _ in loads.INVESTOR_COLUMNS]


# ---------------------------------------------------------------- listings
def load_company_info(store: TableStore, snapshots: DataFrame, base_date: dt.date) -> DataFrame:
    """Store the listing replay at ``base_date`` as ``company_info``; returns the replay."""
    info = loads.company_info(snapshots, base_date)
    store.overwrite("company_info", info)
    return info


def company_info_load(spark: SparkSession, data_dir: str, base_date: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Company table replayed from listing snapshots up to ``base_date`` (KOSPI and KOSDAQ)."""
    src = Inputs(spark, data_dir)
    return load_company_info(store_for(spark, data_dir), src.table("listing_snapshots"), as_date(base_date))


COMPANY_INFO_LOAD_SQL = company_info_sql()


def listing_full_refresh(spark: SparkSession, data_dir: str, load_date: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Extended company table wholly replaced by the latest snapshot, warrants dropped."""
    src = Inputs(spark, data_dir)
    latest = loads.latest_snapshot(src.table("listing_snapshots"))
    out = latest.where(~F.col("name").contains("WR")).select(
        F.col("code").alias("symbol"),
        "market",
        "name",
        "sector",
        F.replace(F.col("industry"), F.lit("'"), F.lit(" ")).alias("industry"),
        F.lit(as_date(load_date)).alias("last_update"),
    )
    store = store_for(spark, data_dir)
    store.overwrite("company_info_ext", out)
    return store.read("company_info_ext")


LISTING_FULL_REFRESH_SQL = """
SELECT DISTINCT ON (code) code AS symbol, market, name, sector, replace(industry, '''', ' ') AS industry,
       DATE '2026-12-30' AS last_update
FROM listing_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots) AND name NOT LIKE '%WR%'
"""


# ------------------------------------------------------------------ prices
def load_daily_price(store: TableStore, feed: DataFrame) -> None:
    """Merge all rows of ``feed`` into ``daily_price``; per code and day the last delivery wins."""
    merge_rows(store, PRICES, feed)


def daily_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily price table after loading what has been delivered since the last load."""
    store = store_for(spark, data_dir)
    load_landed(store, PRICES, Inputs(spark, data_dir))
    return store.read("daily_price").select(*BAR_COLUMNS)


DAILY_PRICE_LOAD_SQL = BARS_SQL


def reload_prices_from(
    store: TableStore, name: str, delivery: DataFrame, snapshots: DataFrame, start_date: dt.date | None = None
) -> DataFrame:
    """Rebuild the stored prices ``name`` from ``start_date`` on with another vendor's delivery.

    Without ``start_date`` the latest stored day is the first to be rebuilt.

    Every stored bar from then on goes, whatever its code; the delivered bars of codes in the
    latest listing snapshot that are made of digits only take their place. The table is
    partitioned by month, and a repeated reload changes nothing.
    """
    start_date = start_date or loads.load_start_date(store.read(name)).first()[0]
    listed = loads.latest_snapshot(snapshots).where(is_digits("code")).select("code")
    bars = conform_bars(delivery, READER_LAYOUT, from_date=start_date).join(listed, "code", "left_semi")
    batch = bars.withColumn("chg", F.col("chg").cast("decimal(20,5)")).withColumn("month", F.date_format("date", "yyyy-MM"))
    first = f"{start_date:%Y-%m}"

    def reloaded(stored: DataFrame) -> DataFrame:
        return stored.where(F.col("date") < F.lit(start_date)).unionByName(batch.select(*stored.columns))

    store.merge(name, reloaded, ["month"], [m for m in store.partitions(name) if m >= first])
    return store.read(name).select(*BAR_COLUMNS)


def price_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges that each listed code still lacks in the daily prices, from its listing on."""
    src = Inputs(spark, data_dir)
    listed = loads.backfilled_listings(src.table("listing_snapshots"))
    return loads.missing_ranges(src.bars().select("code", "date"), listed)


PRICE_BACKFILL_PLAN_SQL = f"""
WITH bars AS ({BARS_SQL}),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM bars)),
listed AS (
  SELECT DISTINCT code, listing_date FROM listing_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots)
    AND market IN ('KOSPI', 'KOSDAQ') AND name NOT LIKE '%WR%'
),
missing AS (
  SELECT l.code, d.date, d.n - row_number() OVER (PARTITION BY l.code ORDER BY d.n) AS series
  FROM listed l JOIN days d ON d.date >= l.listing_date ANTI JOIN bars b ON b.code = l.code AND b.date = d.date
)
SELECT code, min(date) AS from_date, max(date) AS to_date, count(*) AS missing_days FROM missing GROUP BY code, series
"""


def fill_price_gaps(store: TableStore, name: str, src: Inputs) -> DataFrame:
    """Load the delivered bars that listed codes lack in the stored prices ``name``.

    Returns one row per gap found before: how many of its days were delivered and are now stored, and
    how many never came. Rows outside the gaps stay as they are, and a second run loads nothing.
    Only landed rows of days that a code lacks are reduced and written.
    """
    spark, folder = src.spark, scratch_folder(src.spark, "price-gaps")
    feed = loads.complete_bars(src.table("price_feed"))
    stored = store.read(name).select("code", "date")
    listed = loads.backfilled_listings(src.table("listing_snapshots"))
    traded = feed.select(F.col("trade_date").alias("date"))
    gaps = keep_table(loads.missing_ranges(stored, listed, traded), f"{folder}/gaps")
    wanted = feed.join(listed, "code").where("trade_date >= listing_date").drop("listing_date")
    lacking = wanted.join(stored.withColumnRenamed("date", "trade_date"), ["code", "trade_date"], "left_anti")
    found = keep_table(lacking.select(*src.table("price_feed").columns), f"{folder}/bars")
    merge_rows(store, replace(PRICES, stored=name), found)
    return loads.days_gained(gaps, found.select("code", F.col("trade_date").alias("date")).distinct())


def price_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run, how many of its rows the price load inserted, replaced, left unchanged or dropped.

    The feed is read once: its rows are kept with their outcomes, those that stay go into the stored
    prices, and the runs are counted.
    """
    store, src = store_for(spark, data_dir), Inputs(spark, data_dir)
    written = keep_table(loads.write_outcomes(src.table("price_feed")), f"{scratch_folder(spark, 'price-load')}/rows")
    merge_rows(store, PRICES, written.where("stays").drop("outcome", "stays"))
    kinds = [F.count_if(F.col("outcome") == k).alias(k) for k in ("inserted", "replaced", "unchanged", "dropped")]
    return written.groupBy("run_id").agg(F.count(F.lit(1)).alias("delivered"), *kinds)


PRICE_LOAD_COUNTS_SQL = """
WITH rows AS (
  SELECT *, open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
      AND chg IS NOT NULL AS complete,
    row_number() OVER (PARTITION BY code, trade_date ORDER BY received_at NULLS FIRST, run_id NULLS FIRST,
      volume NULLS FIRST, traded_value NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
      close NULLS FIRST, chg NULLS FIRST) AS n
  FROM price_feed
),
changes AS (
  SELECT code, trade_date, n,
    lag((open, high, low, close, volume, CAST(chg AS DECIMAL(20,5)))) OVER w AS before,
    (open, high, low, close, volume, CAST(chg AS DECIMAL(20,5))) AS bar
  FROM rows WHERE complete WINDOW w AS (PARTITION BY code, trade_date ORDER BY n)
)
SELECT run_id, count(*) AS delivered,
  count(*) FILTER (WHERE complete AND before IS NULL) AS inserted,
  count(*) FILTER (WHERE complete AND before IS NOT NULL AND before <> bar) AS replaced,
  count(*) FILTER (WHERE complete AND before = bar) AS unchanged,
  count(*) FILTER (WHERE NOT complete) AS dropped
FROM rows LEFT JOIN changes USING (code, trade_date, n) GROUP BY run_id
"""


def load_price_lines(store: TableStore, name: str, path: str, delivery: str) -> DataFrame:
    """Load a delivery of text lines into the stored prices ``name``; returns the stored bars.

    Lines that fail their check go to ``<name>_quarantine`` as they came. Loading a delivery again
    replaces its quarantined lines and changes no price.
    """
    lines = text_bars.read_bar_lines(store.spark, path)
    bad = lines.where("not good").select("line", F.lit(delivery).alias("delivery"))
    store.replace_partitions(f"{name}_quarantine", bad, ["delivery"], [delivery])
    batch = text_bars.bars_of_lines(lines).withColumn("month", F.date_format("date", "yyyy-MM"))
    months = batch.agg(F.collect_set("month")).first()[0]
    store.merge(
        name, lambda stored: last_per_key(added(stored, batch), ["code", "date"], text_bars.LINE_ORDER),
        ["month"], months, sort_by=["code", "date"],
    )
    return store.read(name).select(*BAR_COLUMNS)


def vendor_price_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily table of the feed's bars and, for days that it lacks, the scraped pages' bars."""
    src = Inputs(spark, data_dir)
    return loads.merge_vendor_bars(src.bars(), pages.scrape_bars(src.table("price_pages")))


VENDOR_PRICE_MERGE_SQL = f"""
WITH feed AS ({BARS_SQL}), pages AS ({PRICE_PAGE_SCRAPE_SQL}),
merged AS (
  SELECT code, date, open, high, low, close, volume, CAST(chg AS DOUBLE) AS chg, 'feed' AS source FROM feed
  UNION ALL
  SELECT code, date, open, high, low, close, volume, NULL, 'page' FROM pages ANTI JOIN feed USING (code, date)
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
dated AS (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY date) AS previous FROM merged)
SELECT code, date, open, high, low, close, volume,
  CASE WHEN source = 'feed' THEN chg WHEN previous IS NULL THEN 0 ELSE (close / nullif(previous, 0) - 1) * 100 END AS chg,
  source
FROM dated
"""


# ------------------------------------------------------------------- flows
def rebuild_agent(store: TableStore, months: list[str]) -> DataFrame:
    """Pivot the given months of ``daily_flows`` anew; returns ``daily_agent``."""
    flows = store.partitions("daily_flows")
    months = sorted({*months, *(m for m in store.partitions("daily_agent") if m not in flows)})
    agent = loads.pivot_investors(store.read("daily_flows", partitions=months))
    store.replace_partitions("daily_agent", agent.withColumn("month", F.date_format("date", "yyyy-MM")), ["month"], months)
    return store.read("daily_agent")


def load_investor_flows(store: TableStore, src: Inputs, base_date: dt.date | None = None) -> DataFrame:
    """``daily_agent`` after loading what has been delivered since; with ``base_date`` it ends there."""
    return rebuild_agent(store, load_landed(store, FLOWS, src, base_date))


def investor_flow_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """daily_agent: one net-purchase row per code-day with twelve investor columns."""
    return load_investor_flows(store_for(spark, data_dir), Inputs(spark, data_dir)).select(*AGENT_COLUMNS)


INVESTOR_FLOW_LOAD_SQL = AGENT_SQL


# ---------------------------------------------------------------- daily run
def daily_load_run(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date | str = DEFAULT_DAY,
    company: bool = True,
    price: bool = True,
    investor: bool = True,
    all_tasks: bool = False,
) -> DataFrame:
    """Refresh the selected stored tables for ``base_date`` and report their sizes."""
    base = as_date(base_date)
    if all_tasks:
        company = price = investor = True
    src = Inputs(spark, data_dir)
    store = store_for(spark, data_dir)
    reports = []
    if company:
        load_company_info(store, src.table("listing_snapshots"), base)
        reports.append(("company", "company_info", store.read("company_info")))
    if price:
        load_landed(store, PRICES, src, base)
        reports.append(("price", "daily_price", store.read("daily_price")))
    if investor:
        load_investor_flows(store, src, base)
        reports.append(("investor", "daily_agent", store.read("daily_agent")))
    out = None
    for task, table, rows in reports:
        size = rows.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("code").alias("code_count"))
        size = size.select(F.lit(task).alias("task"), F.lit(table).alias("table_name"), "row_count", "code_count")
        out = size if out is None else out.unionByName(size)
    if out is None:
        out = spark.createDataFrame([], "task string, table_name string, row_count bigint, code_count bigint")
    return out


DAILY_LOAD_RUN_SQL = f"""
SELECT 'company' AS task, 'company_info' AS table_name, count(*) AS row_count, count(DISTINCT code) AS code_count
FROM ({company_info_sql()})
UNION ALL
SELECT 'price', 'daily_price', count(*), count(DISTINCT code) FROM ({BARS_SQL})
UNION ALL
SELECT 'investor', 'daily_agent', count(*), count(DISTINCT code) FROM ({AGENT_SQL})
"""


# ------------------------------------------------------------ watch reload
def watch_history_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload watched codes' stored history: per watch run, delete from its first date, insert its bars.

    Watch runs are applied in (started_at, run_id) order, each as one delete-then-insert on the
    stored table. A run reloads one code's history, and the table holds the watched codes only.
    All runs of a code at once would delete the same rows: a bar of a run survives if no run applied
    later starts at or before its date. So the runs are folded into one batch first, with a window
    over the runs, and the stored table is changed once.
    """
    src = Inputs(spark, data_dir)
    is_watch = (F.size("tasks") == 1) & (F.element_at("tasks", 1) == "watch")
    watch = broadcast_if_small(src.table("load_runs").where(is_watch).select("run_id", "started_at"))
    feed = src.table("price_feed")
    reloaded = feed.join(watch, "run_id")
    starts = reloaded.groupBy("code", "run_id", "started_at").agg(F.min("trade_date").alias("run_from"))
    watched = starts.select("code").distinct()
    others = feed.join(watched, "code", "left_semi").join(watch.select("run_id"), "run_id", "left_anti")
    base = loads.latest_bar_per_key(others).withColumn("chg", F.col("chg").cast("double"))

    later = Window.partitionBy("code").orderBy(F.col("started_at").desc(), F.col("run_id").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cut = starts.select("code", "run_id", F.min("run_from").over(later).alias("later_from"))
    bars = loads.complete_bars(reloaded).withColumnRenamed("trade_date", "date").join(cut, ["code", "run_id"])
    # Within one run, copies with differing values resolve by delivery order.
    batch = bars.where(F.col("later_from").isNull() | (F.col("date") < F.col("later_from"))).groupBy("code", "date").agg(
        F.max_by(F.struct("open", "high", "low", "close", "volume", F.col("chg").cast("double").alias("chg")),
                 F.struct("started_at", "run_id", "received_at", "volume", "traded_value")).alias("w")
    ).select("code", "date", "w.*")

    store = store_for(spark, data_dir)
    store.overwrite("watched_price", base.select(*BAR_COLUMNS))
    store.replace_from(
        "watched_price", batch.select(*BAR_COLUMNS), "code", "date", starts.groupBy("code").agg(F.min("run_from").alias("from_date"))
    )
    return store.read("watched_price")


WATCH_HISTORY_RELOAD_SQL = f"""
WITH watch AS (SELECT run_id, started_at FROM load_runs WHERE tasks = ['watch']),
base AS ({bars_sql("(SELECT * FROM price_feed WHERE run_id NOT IN (SELECT run_id FROM watch))")}),
starts AS (
  SELECT p.code, p.run_id, w.started_at, min(p.trade_date) AS from_date
  FROM price_feed p JOIN watch w ON w.run_id = p.run_id GROUP BY ALL
),
wb AS (
  SELECT DISTINCT p.code, p.run_id, w.started_at, p.trade_date AS date, open, high, low, close, volume, chg
  FROM price_feed p JOIN watch w ON w.run_id = p.run_id
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND chg IS NOT NULL
),
kept_base AS (
  SELECT b.* FROM base b JOIN (SELECT code, min(from_date) AS mf FROM starts GROUP BY code) s ON s.code = b.code
  WHERE b.date < s.mf
),
kept_watch AS (
  SELECT * FROM wb WHERE NOT EXISTS (
    SELECT 1 FROM starts l WHERE l.code = wb.code
      AND (l.started_at > wb.started_at OR (l.started_at = wb.started_at AND l.run_id > wb.run_id))
      AND l.from_date <= wb.date)
)
SELECT code, date, open, high, low, close, volume, CAST(chg AS DOUBLE) AS chg FROM kept_base
UNION ALL
SELECT code, date, open, high, low, close, volume, chg FROM kept_watch
"""
