"""Turn landed deliveries into the keyed tables: Bars, company_info and daily_agent.

Every load is an upsert: per key, the delivery last in a fixed order wins, so the
result does not depend on the order in which files land, on restarts, or on a
file being loaded twice. Deduplication groups on the full key (for example
``(code, trade_date)``), never on ``code`` alone, so a code that is re-fetched
many times spreads over many tasks, and the aggregate combines map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import safe_div

PRICES = ["open", "high", "low", "close", "volume"]
BAR_VALUES = [*PRICES, "chg"]
# Order in which deliveries of one bar are applied; the last one wins.
DELIVERY_ORDER = ["received_at", "run_id", "volume", "traded_value"]

# The twelve stored investor columns and the vendor's labels for them, in order.
INVESTOR_COLUMNS = [
    ("kt", "금융투자"),
    ("bh", "보험"),
    ("ts", "투신"),
    ("sm", "사모"),
    ("bk", "은행"),
    ("ek", "기타금융"),
    ("yk", "연기금 등"),
    ("eb", "기타법인"),
    ("pe", "개인"),
    ("fr", "외국인"),
    ("ef", "기타외국인"),
    ("tot", "전체"),
]
# The institutional subtotal row, which daily_agent does not store.
SUBTOTAL_LABEL = "기관합계"
# Institutional types summed by the subtotal, in the vendor's order.
SUBTOTAL_PARTS = ["금융투자", "보험", "투신", "사모", "은행", "기타금융", "연기금 등"]
ALL_LABELS = [label for _, label in INVESTOR_COLUMNS[:7]] + [SUBTOTAL_LABEL] + [
    label for _, label in INVESTOR_COLUMNS[7:]
]
# Net buyers the screens call "major": investment trusts, private funds, pensions, foreigners.
MAJOR_LABELS = ["투신", "사모", "연기금 등", "외국인"]

LISTED_MARKETS = ["KOSPI", "KOSDAQ"]
DEFAULT_START = dt.date(2022, 1, 1)


def complete_bars(feed: DataFrame) -> DataFrame:
    """Feed rows with every price, volume and change value present."""
    cond = None
    for c in BAR_VALUES:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return feed.where(cond)


def delivery_key() -> Column:
    """Sort key of a delivery: later ``received_at`` wins, then run, volume, value."""
    return F.struct(*[F.col(c) for c in DELIVERY_ORDER], *[F.col(c) for c in ["open", "high", "low", "close", "chg"]])


def latest_bar_per_key(feed: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """One row per ``(code, trade_date)``: the last complete delivery.

    With ``keep_lineage`` the winning row's ordering columns are kept, which is what
    an incremental store needs to decide later merges.
    """
    winner = F.max(delivery_key()).alias("w")
    latest = complete_bars(feed).groupBy("code", "trade_date").agg(winner).select("code", "trade_date", "w.*")
    return _bar_columns(latest, keep_lineage)


def delivered_bars(feed: DataFrame) -> DataFrame:
    """Every complete delivery in the columns of the stored prices, ordering columns included."""
    return _bar_columns(complete_bars(feed), keep_lineage=True)


def _bar_columns(feed: DataFrame, keep_lineage: bool) -> DataFrame:
    lineage = ["received_at", "run_id", "traded_value"] if keep_lineage else []
    chg = F.col("chg").cast("decimal(20,5)").alias("chg")
    return feed.select("code", F.col("trade_date").alias("date"), *PRICES, chg, *lineage)


def bars_with_double_chg(bars: DataFrame) -> DataFrame:
    return bars.withColumn("chg", F.col("chg").cast("double"))


def company_info(snapshots: DataFrame, base_date: dt.date) -> DataFrame:
    """Listings replayed up to ``base_date``: each code keeps its latest KOSPI/KOSDAQ row.

    Snapshots act as upserts keyed by code (no deletes), so a code missing from later
    snapshots keeps its last row. Copies of a row count once.
    """
    rows = snapshots.where((F.col("snapshot_date") <= F.lit(base_date)) & F.col("market").isin(LISTED_MARKETS))
    best = F.max_by(F.struct("name", "market", "snapshot_date"), F.col("snapshot_date")).alias("w")
    return rows.groupBy("code").agg(best).select(
        "code",
        F.col("w.name").alias("name"),
        F.col("w.market").alias("market"),
        F.col("w.snapshot_date").alias("last_update"),
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the latest snapshot date, copies once."""
    last = snapshots.agg(F.max("snapshot_date").alias("last_snapshot"))
    return (
        snapshots.join(F.broadcast(last), F.col("snapshot_date") == F.col("last_snapshot"))
        .drop("last_snapshot")
        .dropDuplicates(["code"])
    )


def latest_flows(flows: DataFrame) -> DataFrame:
    """One row per ``(code, trade_date, investor)``: the latest ``received_at``."""
    best = F.max_by(F.struct("sell_value", "buy_value", "net_buy", "received_at"), F.col("received_at")).alias("w")
    return flows.groupBy("code", "trade_date", "investor").agg(best).select(
        "code", "trade_date", "investor", "w.sell_value", "w.buy_value", "w.net_buy", "w.received_at"
    )


def delivered_flows(flows: DataFrame) -> DataFrame:
    """Every delivery in the columns of the stored flows."""
    return flows.select("code", "trade_date", "investor", "sell_value", "buy_value", "net_buy", "received_at")


def pivot_investors(flows: DataFrame) -> DataFrame:
    """daily_agent: one row per code-day with the twelve net-purchase columns.

    A single aggregate keyed by ``(code, trade_date)`` takes, for each label, the
    latest delivery as the maximum of ``(received_at, net_buy)``. Code-days with a
    missing label or a NULL value are left out; the subtotal is not stored.
    """
    aggs = [
        F.max(F.when(F.col("investor") == label, F.struct("received_at", "net_buy"))).alias(name)
        for name, label in INVESTOR_COLUMNS
    ]
    wide = flows.groupBy("code", "trade_date").agg(*aggs)
    out = wide.select(
        "code", F.col("trade_date").alias("date"), *[F.col(f"{name}.net_buy").alias(name) for name, _ in INVESTOR_COLUMNS]
    )
    complete = None
    for name, _ in INVESTOR_COLUMNS:
        term = F.col(name).isNotNull()
        complete = term if complete is None else complete & term
    return out.where(complete)


def load_start_date(stored: DataFrame, date_col: str = "date", default: dt.date = DEFAULT_START) -> DataFrame:
    """One-row frame with the stored maximum date, or ``default`` when the table is empty."""
    return stored.agg(F.coalesce(F.max(date_col), F.lit(default)).alias("start_date"))


def missing_ranges(bars: DataFrame, listed: DataFrame, traded: DataFrame | None = None) -> DataFrame:
    """Unbroken series of trading days on which a listed code has no bar.

    ``listed`` holds ``(code, listing_date)``. Trading days are the dates of any bar, or of any row of
    ``traded``. They are numbered, so a series shows as a jump between the numbers of a code's successive bars, and
    no row is made for a missing day. Only the calendar, some 250 days a year, goes to all tasks.
    """
    calendar = (bars if traded is None else traded).agg(F.array_sort(F.collect_set("date")).alias("days"))
    days = calendar.scalar()
    with_listing = F.sort_array(F.array_append(days, F.col("listing_date")))
    first_day = (F.array_position(with_listing, F.col("listing_date")) - 1).cast("int")
    codes = listed.select("code", first_day.alias("first_day"), F.size(days).alias("day"))
    numbered = bars.join(F.broadcast(calendar.select(F.posexplode("days").alias("day", "date"))), "date")
    present = numbered.select("code", "day").join(codes.drop("day"), "code").where("day >= first_day")
    before = F.coalesce(F.lag("day").over(Window.partitionBy("code").orderBy("day")), F.col("first_day") - 1)
    # the day after the last one stands as a bar, so that a series at the end shows too
    jumps = present.select("code", "first_day", "day").unionByName(codes).withColumn("before", before)
    return jumps.where("day > before + 1").select(
        "code",
        F.get(days, F.col("before") + 1).alias("from_date"),
        F.get(days, F.col("day") - 1).alias("to_date"),
        (F.col("day") - F.col("before") - 1).cast("long").alias("missing_days"),
    )


def backfilled_listings(snapshots: DataFrame) -> DataFrame:
    """``(code, listing_date)`` of the codes that need a bar on every trading day: no warrants, no KONEX."""
    latest = latest_snapshot(snapshots).where(F.col("market").isin(LISTED_MARKETS) & ~F.col("name").contains("WR"))
    return latest.select("code", "listing_date")


def days_gained(gaps: DataFrame, loaded: DataFrame) -> DataFrame:
    """``gaps`` with the number of ``loaded`` bars ``(code, date)`` in each and of the days still missing.

    Both are put in date order per code, where a bar belongs to the gap that started last. So bars
    meet their gap in one pass, and no pairs of bars and gaps are made.
    """
    gap = F.struct("from_date", "to_date", "missing_days")
    events = gaps.select("code", F.col("from_date").alias("date"), gap.alias("gap"), F.lit(0).alias("bar")).unionByName(
        loaded.select("code", "date", F.lit(None).alias("gap"), F.lit(1).alias("bar"))
    )
    upto = Window.partitionBy("code").orderBy("date", "bar").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.select("code", F.last("gap", True).over(upto).alias("gap"), "bar").groupBy("code", "gap").agg(
        F.sum("bar").alias("loaded_days")
    )
    return counted.select("code", "gap.*", "loaded_days", (F.col("gap.missing_days") - F.col("loaded_days")).alias("left_days"))


def write_outcomes(feed: DataFrame) -> DataFrame:
    """Every delivered row with its ``outcome`` for the daily prices, and whether it is the one that stays.

    Rows of a code and day are written in delivery order: incomplete ones are ``dropped``, the first
    complete one is ``inserted``, and others are ``unchanged`` or ``replaced`` by whether they equal the
    complete row before them.
    """
    writes = Window.partitionBy("code", "trade_date").orderBy(*DELIVERY_ORDER, "open", "high", "low", "close", "chg")
    complete = F.forall(F.array(*[F.col(c).isNotNull() for c in BAR_VALUES]), lambda present: present)
    bar = F.when(complete, F.struct(*PRICES, F.col("chg").cast("decimal(20,5)")))
    before = F.last(bar, True).over(writes.rowsBetween(Window.unboundedPreceding, -1))
    outcome = F.when(bar.isNull(), "dropped").when(before.isNull(), "inserted").when(bar == before, "unchanged")
    numbered = feed.withColumn("outcome", outcome.otherwise("replaced")).withColumn("number", F.row_number().over(writes))
    last = F.max(F.when(F.col("outcome") != "dropped", F.col("number"))).over(Window.partitionBy("code", "trade_date"))
    return numbered.withColumn("stays", F.coalesce(F.col("number") == last, F.lit(False))).drop("number")


def merge_vendor_bars(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """The feed's bars, and the pages' complete bars for the days that the feed lacks.

    Both hold one row per ``(code, date)``; a bar is taken whole from one of them. A page bar's
    change is counted from the code's previous merged bar: 0 without one, NULL if that closed at 0.
    """
    def bar(chg: Column, source: str) -> Column:
        return F.struct(*[F.col(c).cast("long").alias(c) for c in PRICES], chg.cast("double").alias("chg"), F.lit(source).alias("source"))

    ours = feed.select("code", "date", bar(F.col("chg"), "feed").alias("ours"))
    theirs = pages.na.drop("any", subset=PRICES).select("code", "date", bar(F.lit(None), "page").alias("theirs"))
    merged = ours.join(theirs, ["code", "date"], "full").select("code", "date", F.coalesce("ours", "theirs").alias("bar"))
    merged = merged.select("code", "date", "bar.*")
    previous = F.lag("close").over(Window.partitionBy("code").orderBy("date"))
    change = F.when(F.col("previous").isNull(), 0.0).otherwise((safe_div("close", "previous") - 1) * 100)
    return merged.withColumn("previous", previous).select(
        "code", "date", *PRICES, F.when(F.col("source") == "feed", F.col("chg")).otherwise(change).alias("chg"), "source"
    )
