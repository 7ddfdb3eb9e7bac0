"""Investor screens: who leads a stock's price, and how hard the major investors buy.

The leader report joins bars, listings and investor flows into a four-month
panel, then computes running flows, their 5-bar means and their correlation
with price. Windows and the per-code correlations share one partitioning by
``code``: the correlations are whole-partition window aggregates, not a second
grouped pass joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import full_window_mean, safe_corr, safe_div

LEADER_THRESHOLD = 0.8
MONTHS_BACK = 4
LARGE_CAP = 100_000_000_000
SCREEN_CUT = 0.2
MARKET_CUT = 0.1

REPORT_COLUMNS = [
    "code", "name", "date", "close", "cum_inst", "cum_foreign",
    "ma5_inst", "ma5_foreign", "corr_inst", "corr_foreign", "leader", "market_cap",
]


def trailing_months(df: DataFrame, as_of: dt.date, months: int = MONTHS_BACK, date_col: str = "date") -> DataFrame:
    """Rows with ``add_months(as_of, -months) < date <= as_of``."""
    d = F.col(date_col)
    return df.where((d > F.add_months(F.lit(as_of), -months)) & (d <= F.lit(as_of)))


def institutional_flow(df: DataFrame) -> DataFrame:
    """``inst = ts + sm + yk`` (trusts, private funds, pensions) and ``foreign = fr``."""
    return df.withColumn("inst", F.col("ts") + F.col("sm") + F.col("yk")).withColumn("foreign", F.col("fr"))


def leader_label(corr_inst: str = "corr_inst", corr_foreign: str = "corr_foreign") -> F.Column:
    """The side whose correlation is strictly larger and above 0.8; NULL otherwise."""
    ci, cf = F.col(corr_inst), F.col(corr_foreign)
    return (
        F.when((ci > cf) & (ci > LEADER_THRESHOLD), F.lit("institution"))
        .when((cf > ci) & (cf > LEADER_THRESHOLD), F.lit("foreign"))
    )


def cap_on(market_cap: DataFrame, day: dt.date) -> DataFrame:
    """``(code, market_cap, listed_shares, close)`` on ``day``; landed copies count once."""
    return (
        market_cap.where(F.col("trade_date") == F.lit(day))
        .groupBy("code")
        .agg(F.max("market_cap").alias("market_cap"), F.max("listed_shares").alias("listed_shares"), F.max("close").alias("close"))
    )


def flow_windows(panel: DataFrame, keys: list[str]) -> DataFrame:
    """Running flows, their 5-bar means and their whole-series price correlations per ``keys``."""
    w = Window.partitionBy(*keys).orderBy("date")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    panel = panel.withColumn("cum_inst", F.sum("inst").over(cum)).withColumn("cum_foreign", F.sum("foreign").over(cum))
    panel = panel.withColumn("ma5_inst", full_window_mean("cum_inst", w.rowsBetween(-4, 0), 5)).withColumn(
        "ma5_foreign", full_window_mean("cum_foreign", w.rowsBetween(-4, 0), 5)
    )
    return panel.withColumn("corr_inst", safe_corr("close", "cum_inst", whole)).withColumn(
        "corr_foreign", safe_corr("close", "cum_foreign", whole)
    )


def leader_panel(bars: DataFrame, info: DataFrame, agent: DataFrame, as_of: dt.date) -> DataFrame:
    """Per-bar panel of the leader report, with running flows, means and correlations."""
    panel = (
        trailing_months(bars.select("code", "date", "close"), as_of)
        .join(info.select("code", "name"), "code")
        .join(institutional_flow(trailing_months(agent, as_of)).select("code", "date", "inst", "foreign"), ["code", "date"])
    )
    return flow_windows(panel, ["code"])


def finish_report(panel: DataFrame, caps: DataFrame, keys: list[str]) -> DataFrame:
    out = panel.join(caps, keys).withColumn("leader", leader_label())
    extra = [k for k in keys if k != "code"]
    out = out.select(*extra, *REPORT_COLUMNS)
    return out.na.drop("any", subset=[c for c in REPORT_COLUMNS if c != "leader"])


def leader_report(bars: DataFrame, info: DataFrame, agent: DataFrame, market_cap: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per code with a panel bar on ``as_of``; rows with a NULL outside ``leader`` dropped."""
    panel = leader_panel(bars, info, agent, as_of).where(F.col("date") == F.lit(as_of))
    return finish_report(panel, cap_on(market_cap, as_of).select("code", "market_cap"), ["code"])


def leader_report_multi(
    bars: DataFrame, snapshots: DataFrame, agent: DataFrame, market_cap: DataFrame, dates: DataFrame
) -> DataFrame:
    """The leader report for every ``as_of`` in ``dates`` (a short, parameter-sized list) in one plan."""
    from marketpanel.operators.loads import LISTED_MARKETS

    dates = F.broadcast(dates.select("as_of"))
    in_window = (F.col("date") > F.add_months(F.col("as_of"), -MONTHS_BACK)) & (F.col("date") <= F.col("as_of"))
    flows = institutional_flow(agent).select("code", "date", "inst", "foreign")
    panel = bars.select("code", "date", "close").join(flows, ["code", "date"]).join(dates, in_window)
    listed = snapshots.where(F.col("market").isin(LISTED_MARKETS)).join(dates, F.col("snapshot_date") <= F.col("as_of"))
    info = listed.groupBy("as_of", "code").agg(F.max_by("name", "snapshot_date").alias("name"))
    panel = flow_windows(panel.join(info, ["as_of", "code"]), ["as_of", "code"]).where(F.col("date") == F.col("as_of"))
    caps = (
        market_cap.join(dates, F.col("trade_date") == F.col("as_of"))
        .groupBy("as_of", "code")
        .agg(F.max("market_cap").alias("market_cap"))
    )
    return finish_report(panel, caps, ["as_of", "code"])


def daily_leaders(bars: DataFrame, snapshots: DataFrame, agent: DataFrame, market_cap: DataFrame) -> DataFrame:
    """``as_of, code, leader`` of the leader report of every day, in one pass over the bars.

    A report correlates prices with flows summed since the start of its four months. Sums since
    the code's first bar differ from those by a constant, which no correlation sees. So every
    day's correlation follows from running totals at both ends of its four months, and no bar is
    copied for each report that it belongs to. The totals are whole numbers, hence exact.
    """
    from marketpanel.operators.loads import LISTED_MARKETS

    by_date = Window.partitionBy("code").orderBy("date")
    upto = by_date.rowsBetween(Window.unboundedPreceding, 0)
    flows = institutional_flow(agent).select("code", "date", "inst", "foreign")
    panel = bars.select("code", "date", "close").join(flows, ["code", "date"]).select(
        "code", "date",
        F.col("close").cast("decimal(20,0)").alias("p"),
        F.sum("inst").over(upto).cast("decimal(20,0)").alias("i"),
        F.sum("foreign").over(upto).cast("decimal(20,0)").alias("f"),
    )
    one = F.lit(1).cast("decimal(20,0)")
    terms = {"n": one} | {a: F.col(a) for a in "pif"} | {a + b: F.col(a) * F.col(b) for a, b in ("pp", "ii", "ff", "pi", "pf")}
    values = panel.select("code", "date", F.struct(*[v.alias(k) for k, v in terms.items()]).alias("v"))
    totals = values.select("*", F.struct(*[F.sum(f"v.{k}").over(upto).alias(k) for k in terms]).alias("t"))
    opening = F.expr(
        "first(struct(date, v, t)) OVER (PARTITION BY code ORDER BY date "
        f"RANGE BETWEEN INTERVAL '{MONTHS_BACK}' MONTH PRECEDING AND CURRENT ROW)"
    )
    # the day exactly four months back lies in the frame, but not in the report
    outside = F.col("o.date") == F.add_months("date", -MONTHS_BACK)
    ends = totals.withColumn("o", opening).select(
        "code", "date",
        *[(F.col(f"t.{k}") - F.col(f"o.t.{k}") + F.when(outside, 0).otherwise(F.col(f"o.v.{k}"))).alias(k) for k in terms],
    )

    def spread(a: str, b: str) -> F.Column:
        return (F.col("n") * F.col(a + b) - F.col(a) * F.col(b)).cast("double")

    def correlation(a: str) -> F.Column:
        return F.try_divide(spread("p", a), F.sqrt(spread("p", "p")) * F.sqrt(spread(a, a)))

    listed = snapshots.where(F.col("market").isin(LISTED_MARKETS)).groupBy("code").agg(F.min("snapshot_date").alias("since"))
    caps = market_cap.where("market_cap is not null").select("code", F.col("trade_date").alias("date")).distinct()
    return (
        ends.where("n >= 5")
        .select("code", "date", correlation("i").alias("corr_inst"), correlation("f").alias("corr_foreign"))
        .where("corr_inst is not null and corr_foreign is not null")
        .join(caps, ["code", "date"], "left_semi")
        .join(listed, "code")
        .where("date >= since")
        .select(F.col("date").alias("as_of"), "code", leader_label().alias("leader"))
    )


def equal_parts(bars: DataFrame, leaders: DataFrame, index: DataFrame) -> DataFrame:
    """An account that holds each day's led codes in equal parts until the next day's close, day by day.

    ``leaders`` has ``(as_of, code, leader)`` for every code of each day's report, ``index`` one series
    ``(date, close)``. Days are those of any bar, from the first report on. A code that doesn't trade on
    the next day, or closed at 0, earns nothing on it. What is ordered by date alone is one row a day.
    """
    days = bars.select("date").distinct().withColumn("next_date", F.lead("date").over(Window.orderBy("date")))
    following = F.lead(F.struct("date", "close")).over(Window.partitionBy("code").orderBy("date"))
    moves = bars.select("code", F.col("date").alias("as_of"), "close", following.alias("then"))
    held = leaders.where(F.col("leader").isNotNull()).join(moves, ["as_of", "code"]).join(
        F.broadcast(days.withColumnRenamed("date", "as_of")), "as_of"
    )
    earned = F.when(F.col("then.date") == F.col("next_date"), (safe_div("then.close", "close") - 1) * 100)
    returns = held.groupBy(F.col("next_date").alias("date")).agg(
        F.count(F.lit(1)).alias("holdings"), F.avg(F.coalesce(earned, F.lit(0.0))).alias("return_pct")
    )
    first = leaders.agg(F.min("as_of").alias("first"))
    levels = index.where(F.col("close").isNotNull()).select("date", "close")
    line = days.select("date").join(returns, "date", "left").join(levels, "date", "full")
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumn("level", F.last("close", True).over(upto)).join(F.broadcast(first), F.col("date") >= F.col("first"))
    line = line.join(F.broadcast(days.select("date")), "date", "left_semi")
    rate = F.coalesce("return_pct", F.lit(0.0))
    base = F.first("level").over(upto)
    return line.select(
        "date", F.coalesce("holdings", F.lit(0)).alias("holdings"), rate.alias("return_pct"),
        (F.product(1 + rate / 100).over(upto) * 100).alias("value"), (safe_div("level", base) * 100).alias("index_value"),
    )


def major_net_buy(agent: DataFrame) -> DataFrame:
    """daily_agent rows with ``major = ts + sm + yk + fr``."""
    return agent.withColumn("major", F.col("ts") + F.col("sm") + F.col("yk") + F.col("fr"))


def buy_power_screen(report: DataFrame, agent: DataFrame, as_of: dt.date) -> DataFrame:
    """Led large caps whose major net buying on ``as_of`` exceeds 0.2 percent of market cap."""
    led = report.where(F.col("leader").isNotNull() & (F.col("market_cap") > LARGE_CAP))
    today = major_net_buy(agent.where(F.col("date") == F.lit(as_of))).select("code", "major")
    out = led.join(today, "code").withColumn("buy_power", safe_div("major", "market_cap") * 100)
    return out.where(F.col("buy_power") > SCREEN_CUT).select(
        "code", "name", "buy_power", "corr_inst", "corr_foreign", "leader"
    )


def day_major_flows(flows: DataFrame) -> DataFrame:
    """Per ``(code, trade_date)`` with any flow row: the major net buying, missing or NULL as 0.

    One aggregate keyed by ``(code, trade_date)`` takes each major label's latest
    delivery as the maximum of ``(received_at, net_buy)``, so deduplication and the
    sum share a single shuffle.
    """
    from marketpanel.operators.loads import MAJOR_LABELS

    latest = [
        F.max(F.when(F.col("investor") == label, F.struct("received_at", "net_buy"))).alias(f"_m{i}")
        for i, label in enumerate(MAJOR_LABELS)
    ]
    wide = flows.groupBy("code", "trade_date").agg(*latest)
    total = None
    for i in range(len(MAJOR_LABELS)):
        term = F.coalesce(F.col(f"_m{i}.net_buy"), F.lit(0))
        total = term if total is None else total + term
    return wide.select("code", "trade_date", total.cast("long").alias("major_net_buy"))


def daily_buy_power(flows: DataFrame, market_cap: DataFrame) -> DataFrame:
    """Buy power for every code-day that has both a cap row and a flow row (raw flow deliveries in)."""
    caps = market_cap.groupBy("code", "trade_date").agg(F.max("market_cap").alias("market_cap"))
    out = day_major_flows(flows).join(caps, ["code", "trade_date"])
    return out.withColumn("buy_power", safe_div("major_net_buy", "market_cap") * 100)
