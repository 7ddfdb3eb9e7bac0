"""Investor-screen jobs: the leader report, the buy-power screen and their history.

The report stage stores the current report (replacing the previous one) and a
dated copy partitioned by ``as_of``; the screen stage reads the dated report
back and stores its own dated result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import safe_div
from marketpanel.operators import screens
from marketpanel.plans.common import AGENT_SQL, BARS_SQL, DEFAULT_DAY, LATEST_FLOWS_SQL, Inputs, as_date, company_info_sql
from marketpanel.plans.stores import store_for
from marketpanel.sources.store import TableStore

SCREEN_COLUMNS = ["code", "name", "buy_power", "corr_inst", "corr_foreign", "leader"]


def compute_leader_report(src: Inputs, as_of: dt.date) -> DataFrame:
    return screens.leader_report(src.bars(), src.company_info(as_of), src.agent(), src.table("market_cap"), as_of)


def store_report(store: TableStore, report: DataFrame, as_of: dt.date) -> DataFrame:
    """Write the dated copy, replace the current report from it, and return the dated rows."""
    dated = report.withColumn("as_of", F.lit(as_of))
    store.replace_partitions("leader_report_dated", dated, ["as_of"], [str(as_of)])
    stored = store.read("leader_report_dated", partitions=[str(as_of)]).drop("as_of")
    store.overwrite("leader_report_current", stored)
    return stored.select(*screens.REPORT_COLUMNS)


def leader_report(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Per code on ``as_of``: cumulative institutional/foreign flows, their price correlation, the leader."""
    day = as_date(as_of)
    src = Inputs(spark, data_dir)
    return store_report(store_for(spark, data_dir), compute_leader_report(src, day), day)


def leader_report_sql(as_of: str = "2026-12-30") -> str:
    return f"""
WITH bars AS ({BARS_SQL}), agent AS ({AGENT_SQL}), info AS ({company_info_sql(as_of)}),
panel AS (
  SELECT b.code, i.name, b.date, b.close, a.ts + a.sm + a.yk AS inst, a.fr AS foreign_flow
  FROM bars b JOIN info i ON b.code = i.code JOIN agent a ON a.code = b.code AND a.date = b.date
  WHERE b.date > DATE '{as_of}' - INTERVAL 4 MONTH AND b.date <= DATE '{as_of}'
),
cum AS (
  SELECT *, sum(inst) OVER w AS cum_inst, sum(foreign_flow) OVER w AS cum_foreign
  FROM panel WINDOW w AS (PARTITION BY code ORDER BY date ROWS UNBOUNDED PRECEDING)
),
ma AS (
  SELECT *,
    CASE WHEN count(*) OVER w5 = 5 THEN avg(cum_inst) OVER w5 END AS ma5_inst,
    CASE WHEN count(*) OVER w5 = 5 THEN avg(cum_foreign) OVER w5 END AS ma5_foreign,
    covar_samp(close, cum_inst) OVER p / nullif(stddev_samp(close) OVER p * stddev_samp(cum_inst) OVER p, 0) AS corr_inst,
    covar_samp(close, cum_foreign) OVER p / nullif(stddev_samp(close) OVER p * stddev_samp(cum_foreign) OVER p, 0) AS corr_foreign
  FROM cum WINDOW w5 AS (PARTITION BY code ORDER BY date ROWS 4 PRECEDING), p AS (PARTITION BY code)
),
caps AS (SELECT code, max(market_cap) AS market_cap FROM market_cap WHERE trade_date = DATE '{as_of}' GROUP BY code)
SELECT m.code, name, date, close, CAST(cum_inst AS BIGINT) AS cum_inst, CAST(cum_foreign AS BIGINT) AS cum_foreign,
  ma5_inst, ma5_foreign, corr_inst, corr_foreign,
  CASE WHEN corr_inst > corr_foreign AND corr_inst > 0.8 THEN 'institution'
       WHEN corr_foreign > corr_inst AND corr_foreign > 0.8 THEN 'foreign' END AS leader,
  c.market_cap
FROM ma m JOIN caps c ON m.code = c.code
WHERE date = DATE '{as_of}' AND ma5_inst IS NOT NULL AND ma5_foreign IS NOT NULL
  AND corr_inst IS NOT NULL AND corr_foreign IS NOT NULL AND name IS NOT NULL AND close IS NOT NULL
  AND c.market_cap IS NOT NULL
"""


LEADER_REPORT_SQL = leader_report_sql()


def screen_from_report(store: TableStore, src: Inputs, as_of: dt.date) -> DataFrame:
    """Buy-power screen over the stored report of ``as_of`` (computed and stored first if absent)."""
    if str(as_of) in store.partitions("leader_report_dated"):
        report = store.read("leader_report_dated", partitions=[str(as_of)]).drop("as_of")
    else:
        report = store_report(store, compute_leader_report(src, as_of), as_of)
    screen = screens.buy_power_screen(report, src.agent(), as_of).withColumn("as_of", F.lit(as_of))
    store.replace_partitions("buy_power_screen_dated", screen, ["as_of"], [str(as_of)])
    return store.read("buy_power_screen_dated", partitions=[str(as_of)]).select(*SCREEN_COLUMNS)


def buy_power_screen(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Led large caps whose major investors' net buying on ``as_of`` exceeds 0.2% of market cap."""
    day = as_date(as_of)
    return screen_from_report(store_for(spark, data_dir), Inputs(spark, data_dir), day)


def buy_power_screen_sql(as_of: str = "2026-12-30") -> str:
    return f"""
WITH report AS ({leader_report_sql(as_of)}), agent AS ({AGENT_SQL})
SELECT r.code, r.name, (a.ts + a.sm + a.yk + a.fr) / r.market_cap * 100 AS buy_power,
       r.corr_inst, r.corr_foreign, r.leader
FROM report r JOIN agent a ON a.code = r.code AND a.date = DATE '{as_of}'
WHERE r.leader IS NOT NULL AND r.market_cap > 100000000000
  AND (a.ts + a.sm + a.yk + a.fr) / r.market_cap * 100 > 0.2
"""


BUY_POWER_SCREEN_SQL = buy_power_screen_sql()


def market_buy_power(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Whole-market buy power on ``day``, keeping codes above 0.1 percent."""
    d = as_date(day)
    src = Inputs(spark, data_dir)
    flows = src.table("investor_flows").where(F.col("trade_date") == F.lit(d))
    caps = src.table("market_cap").where(F.col("trade_date") == F.lit(d))
    out = screens.daily_buy_power(flows, caps).where(F.col("buy_power") > screens.MARKET_CUT)
    return out.select("code", "trade_date", "major_net_buy", "market_cap", "buy_power")


def buy_power_sql() -> str:
    return f"""
WITH lf AS ({LATEST_FLOWS_SQL}),
major AS (
  SELECT code, trade_date,
    CAST(coalesce(sum(CASE WHEN investor IN ('투신', '사모', '연기금 등', '외국인') THEN net_buy END), 0) AS BIGINT)
      AS major_net_buy
  FROM lf GROUP BY code, trade_date
),
caps AS (SELECT code, trade_date, max(market_cap) AS market_cap FROM market_cap GROUP BY code, trade_date)
SELECT m.code, m.trade_date, major_net_buy, market_cap, major_net_buy / nullif(market_cap, 0) * 100 AS buy_power
FROM major m JOIN caps c ON m.code = c.code AND m.trade_date = c.trade_date
"""


MARKET_BUY_POWER_SQL = f"""
SELECT * FROM ({buy_power_sql()}) WHERE trade_date = DATE '2026-12-30' AND buy_power > 0.1
"""


def top_buy_power_daily(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """For every trading day, the ``top_n`` codes with the highest buy power (ties by code)."""
    src = Inputs(spark, data_dir)
    bp = screens.daily_buy_power(src.table("investor_flows"), src.table("market_cap")).where(F.col("buy_power").isNotNull())
    w = Window.partitionBy("trade_date").orderBy(F.col("buy_power").desc(), F.col("code"))
    ranked = bp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("trade_date", F.col("rank").cast("int").alias("rank"), "code", "buy_power")


TOP_BUY_POWER_DAILY_SQL = f"""
SELECT trade_date, CAST(rank AS INTEGER) AS rank, code, buy_power FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY buy_power DESC, code) AS rank
  FROM ({buy_power_sql()}) WHERE buy_power IS NOT NULL
) WHERE rank <= 10
"""


def leader_report_history(spark: SparkSession, data_dir: str, days: int = 20) -> DataFrame:
    """The leader report of each of the last ``days`` bar dates, one stored partition per as_of.

    All dates are computed in one plan: the panel rows are replicated once per
    as_of whose four-month window holds them (each bar belongs to at most
    about 85 windows), then the same per-code windows run partitioned by
    ``(as_of, code)``, so no later bar leaks into an earlier report.
    """
    src = Inputs(spark, data_dir)
    # The report dates are a parameter-sized list (``days`` values), and they bound what is scanned.
    found = src.bars().select("date").distinct().orderBy(F.col("date").desc()).limit(days).collect()
    last, first = (found[0][0], found[-1][0]) if found else (None, None)
    since = F.add_months(F.lit(first), -screens.MONTHS_BACK)
    in_range = (F.col("date") > since) & (F.col("date") <= F.lit(last))
    dates = spark.createDataFrame([(r[0],) for r in found], "as_of date")
    report = screens.leader_report_multi(
        src.bars().where(in_range), src.table("listing_snapshots"), src.agent().where(in_range), src.table("market_cap"), dates
    )
    touched = [str(r[0]) for r in found]
    store = store_for(spark, data_dir)
    store.replace_partitions("leader_report_dated", report, ["as_of"], touched)
    return store.read("leader_report_dated", partitions=touched).select("as_of", *screens.REPORT_COLUMNS)


def investor_screen_run(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date | str = DEFAULT_DAY,
    report: bool = True,
    screen: bool = False,
) -> DataFrame:
    """Entry point of the screen: the report stage, else the screen stage (report wins if both)."""
    day = as_date(base_date)
    src = Inputs(spark, data_dir)
    store = store_for(spark, data_dir)
    if report:
        rows = store_report(store, compute_leader_report(src, day), day)
        return rows.select(
            F.lit("report").alias("stage"), "code", "name", "leader", "corr_inst", "corr_foreign",
            "market_cap", F.lit(None).cast("double").alias("buy_power"),
        )
    if screen:
        rows = screen_from_report(store, src, day)
        return rows.select(
            F.lit("screen").alias("stage"), "code", "name", "leader", "corr_inst", "corr_foreign",
            F.lit(None).cast("long").alias("market_cap"), "buy_power",
        )
    return spark.createDataFrame(
        [], "stage string, code string, name string, leader string, corr_inst double, corr_foreign double, "
        "market_cap bigint, buy_power double",
    )


INVESTOR_SCREEN_RUN_SQL = f"""
SELECT 'report' AS stage, code, name, leader, corr_inst, corr_foreign, market_cap, CAST(NULL AS DOUBLE) AS buy_power
FROM ({LEADER_REPORT_SQL})
"""


def investor_buy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code-day: institutional and foreign net buying and how many days in a row each has bought.

    A streak counts consecutive stored code-days with net buying above zero and
    restarts at the first day without; it is the bar number minus the number of
    the last non-buying day, both running values over one window per code.
    """
    agent = screens.institutional_flow(Inputs(spark, data_dir).agent())
    w = Window.partitionBy("code").orderBy("date")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    i = F.row_number().over(w)
    out = agent.select("code", "date", F.col("inst").alias("inst_net"), F.col("foreign").alias("foreign_net"), i.alias("_i"))
    for side in ("inst", "foreign"):
        last_break = F.last(F.when(~(F.col(f"{side}_net") > 0), F.col("_i")), True).over(upto)
        out = out.withColumn(f"{side}_streak", (F.col("_i") - F.coalesce(last_break, F.lit(0))).cast("int"))
    return out.drop("_i")


INVESTOR_BUY_STREAKS_SQL = f"""
WITH a AS (
  SELECT code, date, ts + sm + yk AS inst_net, fr AS foreign_net,
         row_number() OVER (PARTITION BY code ORDER BY date) AS i
  FROM ({AGENT_SQL})
)
SELECT code, date, inst_net, foreign_net,
  CAST(i - coalesce(max(CASE WHEN NOT inst_net > 0 THEN i END) OVER w, 0) AS INTEGER) AS inst_streak,
  CAST(i - coalesce(max(CASE WHEN NOT foreign_net > 0 THEN i END) OVER w, 0) AS INTEGER) AS foreign_streak
FROM a WINDOW w AS (PARTITION BY code ORDER BY date ROWS UNBOUNDED PRECEDING)
"""


LEADER_REPORT_HISTORY_SQL = f"""
WITH bars AS ({BARS_SQL}), agent AS ({AGENT_SQL}),
dates AS (SELECT DISTINCT date AS as_of FROM bars ORDER BY as_of DESC LIMIT 20),
info AS (
  SELECT d.as_of, s.code, arg_max(s.name, s.snapshot_date) AS name
  FROM listing_snapshots s JOIN dates d ON s.snapshot_date <= d.as_of
  WHERE s.market IN ('KOSPI', 'KOSDAQ') GROUP BY d.as_of, s.code
),
panel AS (
  SELECT d.as_of, b.code, i.name, b.date, b.close, a.ts + a.sm + a.yk AS inst, a.fr AS foreign_flow
  FROM bars b
  JOIN agent a ON a.code = b.code AND a.date = b.date
  JOIN dates d ON b.date > d.as_of - INTERVAL 4 MONTH AND b.date <= d.as_of
  JOIN info i ON i.as_of = d.as_of AND i.code = b.code
),
cum AS (
  SELECT *, sum(inst) OVER w AS cum_inst, sum(foreign_flow) OVER w AS cum_foreign
  FROM panel WINDOW w AS (PARTITION BY as_of, code ORDER BY date ROWS UNBOUNDED PRECEDING)
),
ma AS (
  SELECT *,
    CASE WHEN count(*) OVER w5 = 5 THEN avg(cum_inst) OVER w5 END AS ma5_inst,
    CASE WHEN count(*) OVER w5 = 5 THEN avg(cum_foreign) OVER w5 END AS ma5_foreign,
    covar_samp(close, cum_inst) OVER p / nullif(stddev_samp(close) OVER p * stddev_samp(cum_inst) OVER p, 0) AS corr_inst,
    covar_samp(close, cum_foreign) OVER p / nullif(stddev_samp(close) OVER p * stddev_samp(cum_foreign) OVER p, 0) AS corr_foreign
  FROM cum WINDOW w5 AS (PARTITION BY as_of, code ORDER BY date ROWS 4 PRECEDING), p AS (PARTITION BY as_of, code)
),
caps AS (
  SELECT d.as_of, c.code, max(c.market_cap) AS market_cap
  FROM market_cap c JOIN dates d ON c.trade_date = d.as_of GROUP BY d.as_of, c.code
)
SELECT m.as_of, m.code, name, date, close, CAST(cum_inst AS BIGINT) AS cum_inst, CAST(cum_foreign AS BIGINT) AS cum_foreign,
  ma5_inst, ma5_foreign, corr_inst, corr_foreign,
  CASE WHEN corr_inst > corr_foreign AND corr_inst > 0.8 THEN 'institution'
       WHEN corr_foreign > corr_inst AND corr_foreign > 0.8 THEN 'foreign' END AS leader,
  c.market_cap
FROM ma m JOIN caps c ON m.code = c.code AND m.as_of = c.as_of
WHERE date = m.as_of AND ma5_inst IS NOT NULL AND ma5_foreign IS NOT NULL
  AND corr_inst IS NOT NULL AND corr_foreign IS NOT NULL AND name IS NOT NULL AND close IS NOT NULL
"""


def leader_outcome(spark: SparkSession, data_dir: str, horizon: int = 20) -> DataFrame:
    """What each stock named as led returned over the next ``horizon`` bars, beside its day's whole report."""
    src = Inputs(spark, data_dir)
    bars = src.bars().select("code", "date", "close")
    later = F.lead("close", horizon).over(Window.partitionBy("code").orderBy("date"))
    returns = bars.select("code", F.col("date").alias("as_of"), "close", ((safe_div(later, "close") - 1) * 100).alias("return_pct"))
    report = screens.daily_leaders(bars, src.table("listing_snapshots"), src.agent(), src.table("market_cap"))
    market = F.avg("return_pct").over(Window.partitionBy("as_of"))
    judged = report.join(returns, ["as_of", "code"]).withColumn("market_return_pct", market)
    return judged.where("leader is not null").select("as_of", "code", "leader", "close", "return_pct", "market_return_pct")


LEADER_OUTCOME_SQL = f"""
WITH report AS ({LEADER_REPORT_HISTORY_SQL.replace("ORDER BY as_of DESC LIMIT 20", "")}),
later AS (SELECT code, date, lead(close, 20) OVER (PARTITION BY code ORDER BY date) AS later FROM ({BARS_SQL})),
judged AS (
  SELECT r.as_of, r.code, r.leader, r.close, (l.later / nullif(r.close, 0) - 1) * 100 AS return_pct
  FROM report r JOIN later l ON l.code = r.code AND l.date = r.as_of
)
SELECT * FROM (SELECT *, avg(return_pct) OVER (PARTITION BY as_of) AS market_return_pct FROM judged) WHERE leader IS NOT NULL
"""


def leader_portfolio(spark: SparkSession, data_dir: str, index_code: str = "KRX_MAIN") -> DataFrame:
    """Value per day of an account that holds the stocks led on the day before, beside an index."""
    src = Inputs(spark, data_dir)
    leaders = screens.daily_leaders(src.bars(), src.table("listing_snapshots"), src.agent(), src.table("market_cap"))
    index = src.table("index_price").where(F.col("index_code") == index_code)
    levels = index.select(F.col("trade_date").alias("date"), "close")
    return screens.equal_parts(src.bars().select("code", "date", "close"), leaders, levels)
