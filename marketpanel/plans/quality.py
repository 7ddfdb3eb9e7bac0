"""Data-quality and audit jobs over the landed deliveries.

Failing rows are quarantined in stored tables apart from the loaded ones, and
the load audit is written as a status table. Every check is one grouped pass
keyed by the natural key of what it checks (bar, code-day, run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.joins import broadcast_if_small
from marketpanel.operators import loads
from marketpanel.plans.common import LATEST_FLOWS_SQL, Inputs
from marketpanel.plans.stores import store_for
from marketpanel.sources.tables import SCHEMAS


# ---------------------------------------------------------------- load audit
def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run: codes and bars delivered, incomplete bars, and the run that restarted a stopped one."""
    src = Inputs(spark, data_dir)
    runs = src.table("load_runs")
    feed = src.table("price_feed")
    counts = feed.groupBy("run_id").agg(
        F.countDistinct("code").alias("code_count"),
        F.count(F.lit(1)).alias("bar_count"),
        F.count_if(F.col("close").isNull()).alias("incomplete_count"),
    )
    ok = runs.where(F.col("status") == "ok").select(
        F.col("base_date").alias("ok_base"), F.col("run_id").alias("ok_run"), F.col("started_at").alias("ok_started")
    )
    stopped = runs.where(F.col("status") == "stopped").select("run_id", "base_date")
    restart = (
        stopped.join(ok, (F.col("ok_base") == F.col("base_date")) & (F.col("ok_run") != F.col("run_id")))
        .groupBy("run_id")
        .agg(F.min_by("ok_run", F.struct("ok_started", "ok_run")).alias("restarted_by"))
    )
    out = runs.select("run_id", "base_date", "status").join(counts, "run_id", "left").join(restart, "run_id", "left")
    out = out.select(
        "run_id", "base_date", "status",
        F.coalesce("code_count", F.lit(0)).alias("code_count"),
        F.coalesce("bar_count", F.lit(0)).alias("bar_count"),
        F.coalesce("incomplete_count", F.lit(0)).alias("incomplete_count"),
        "restarted_by",
    )
    store = store_for(spark, data_dir)
    store.overwrite("load_audit", out)
    return store.read("load_audit")


LOAD_AUDIT_SQL = """
WITH counts AS (
  SELECT run_id, count(DISTINCT code) AS code_count, count(*) AS bar_count,
         count(*) FILTER (WHERE close IS NULL) AS incomplete_count
  FROM price_feed GROUP BY run_id
),
restart AS (
  SELECT s.run_id, arg_min(o.run_id, (o.started_at, o.run_id)) AS restarted_by
  FROM load_runs s JOIN load_runs o ON o.base_date = s.base_date AND o.status = 'ok' AND o.run_id <> s.run_id
  WHERE s.status = 'stopped' GROUP BY s.run_id
)
SELECT r.run_id, r.base_date, r.status, coalesce(c.code_count, 0) AS code_count, coalesce(c.bar_count, 0) AS bar_count,
       coalesce(c.incomplete_count, 0) AS incomplete_count, x.restarted_by
FROM load_runs r LEFT JOIN counts c ON c.run_id = r.run_id LEFT JOIN restart x ON x.run_id = r.run_id
"""


# -------------------------------------------------------------- bar checks
def bar_rule() -> Column:
    """Name of the first price rule a delivered bar breaks, or NULL."""
    c = F.col
    missing = c("open").isNull() | c("high").isNull() | c("low").isNull() | c("close").isNull() | c("volume").isNull()
    bad_code = ~F.coalesce(c("code").rlike(r"^[0-9A-Z]{6}\z"), F.lit(False))
    out_of_range = (c("low") > c("high")) | (c("open") < c("low")) | (c("open") > c("high")) | (
        c("close") < c("low")
    ) | (c("close") > c("high"))
    return (
        F.when(missing, F.lit("missing"))
        .when(bad_code, F.lit("bad_code"))
        .when(c("close") <= 0, F.lit("nonpositive_close"))
        .when((c("volume") > 0) & out_of_range, F.lit("range"))
        .when((c("volume") < 0) | F.coalesce(c("traded_value") < 0, F.lit(False)), F.lit("negative"))
    )


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered bars that break a basic price rule, each with the first rule it breaks."""
    feed = Inputs(spark, data_dir).table("price_feed")
    bad = feed.withColumn("rule", bar_rule()).where(F.col("rule").isNotNull())
    bad = bad.select("run_id", "code", "trade_date", "received_at", "rule")
    store = store_for(spark, data_dir)
    store.overwrite("quarantine_bars", bad)
    return store.read("quarantine_bars")


BAR_VALIDATION_SQL = """
SELECT run_id, code, trade_date, received_at, rule FROM (
  SELECT *, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing'
    WHEN NOT coalesce(regexp_full_match(code, '[0-9A-Z]{6}'), false) THEN 'bad_code'
    WHEN close <= 0 THEN 'nonpositive_close'
    WHEN volume > 0 AND (low > high OR open < low OR open > high OR close < low OR close > high) THEN 'range'
    WHEN volume < 0 OR coalesce(traded_value < 0, false) THEN 'negative'
  END AS rule FROM price_feed
) WHERE rule IS NOT NULL
"""


# -------------------------------------------------------------- flow checks
def investor_flow_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-days of investor flows failing completeness or consistency checks, with the checks' names."""
    latest = Inputs(spark, data_dir).latest_flows()
    c = F.col
    parts = loads.SUBTOTAL_PARTS
    labels = loads.ALL_LABELS

    def net_of(label: str) -> Column:
        return F.max(F.when(c("investor") == label, c("net_buy")))

    agg = latest.groupBy("code", "trade_date").agg(
        F.count_distinct(F.when(c("investor").isin(labels), c("investor"))).alias("n_labels"),
        F.max(F.when(c("sell_value").isNull() | c("buy_value").isNull() | c("net_buy").isNull(), 1)).alias("any_null"),
        F.max(F.when(c("net_buy") != c("buy_value") - c("sell_value"), 1)).alias("any_mismatch"),
        net_of(loads.SUBTOTAL_LABEL).alias("subtotal"),
        F.sum(F.when(c("investor").isin(parts), c("net_buy"))).alias("parts_sum"),
        F.count(F.when(c("investor").isin(parts) & c("net_buy").isNotNull(), 1)).alias("parts_n"),
        net_of("전체").alias("total"),
    )
    checks = [
        ("missing_investor", c("n_labels") < len(labels)),
        ("null_value", c("any_null") == 1),
        ("net_mismatch", c("any_mismatch") == 1),
        ("subtotal_mismatch", (c("parts_n") == len(parts)) & (c("subtotal") != c("parts_sum"))),
        ("total_mismatch", c("total") != 0),
    ]
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    out = agg.select("code", "trade_date", failed.alias("failed")).where(F.size("failed") > 0)
    store = store_for(spark, data_dir)
    store.overwrite("quarantine_flows", out)
    return store.read("quarantine_flows")


INVESTOR_FLOW_VALIDATION_SQL = f"""
WITH lf AS ({LATEST_FLOWS_SQL}),
a AS (
  SELECT code, trade_date,
    count(DISTINCT investor) FILTER (WHERE investor IN ('금융투자', '보험', '투신', '사모', '은행', '기타금융', '연기금 등',
      '기관합계', '기타법인', '개인', '외국인', '기타외국인', '전체')) AS n_labels,
    bool_or(sell_value IS NULL OR buy_value IS NULL OR net_buy IS NULL) AS any_null,
    coalesce(bool_or(net_buy <> buy_value - sell_value), false) AS any_mismatch,
    max(net_buy) FILTER (WHERE investor = '기관합계') AS subtotal,
    sum(net_buy) FILTER (WHERE investor IN ('금융투자', '보험', '투신', '사모', '은행', '기타금융', '연기금 등')) AS parts_sum,
    count(net_buy) FILTER (WHERE investor IN ('금융투자', '보험', '투신', '사모', '은행', '기타금융', '연기금 등')) AS parts_n,
    max(net_buy) FILTER (WHERE investor = '전체') AS total
  FROM lf GROUP BY code, trade_date
),
f AS (
  SELECT code, trade_date, list_filter([
    CASE WHEN n_labels < 13 THEN 'missing_investor' END,
    CASE WHEN any_null THEN 'null_value' END,
    CASE WHEN any_mismatch THEN 'net_mismatch' END,
    CASE WHEN parts_n = 7 AND coalesce(subtotal <> parts_sum, false) THEN 'subtotal_mismatch' END,
    CASE WHEN coalesce(total <> 0, false) THEN 'total_mismatch' END], lambda x: x IS NOT NULL) AS failed
  FROM a
)
SELECT * FROM f WHERE len(failed) > 0
"""


# ---------------------------------------------------------------- late bars
def late_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose first delivery came in a price run for a later base date than the bar's own day."""
    src = Inputs(spark, data_dir)
    runs = src.table("load_runs").where(F.array_contains("tasks", "price")).select("run_id", "base_date")
    feed = src.table("price_feed").select("run_id", "code", "trade_date", "received_at").join(broadcast_if_small(runs), "run_id")
    first = feed.groupBy("code", "trade_date").agg(
        F.min_by(F.struct("run_id", "base_date", "received_at"), F.struct("received_at", "run_id")).alias("f")
    )
    out = first.select(
        "code", "trade_date",
        F.col("f.run_id").alias("first_run_id"),
        F.col("f.base_date").alias("base_date"),
        F.col("f.received_at").alias("received_at"),
        F.datediff("f.base_date", "trade_date").alias("lag_days"),
    )
    return out.where(F.col("base_date") > F.col("trade_date"))


LATE_BAR_REPORT_SQL = """
WITH f AS (
  SELECT p.code, p.trade_date, arg_min((p.run_id, r.base_date, p.received_at), (p.received_at, p.run_id)) AS s
  FROM price_feed p JOIN load_runs r ON r.run_id = p.run_id WHERE list_contains(r.tasks, 'price')
  GROUP BY p.code, p.trade_date
)
SELECT code, trade_date, s[1] AS first_run_id, s[2] AS base_date, s[3] AS received_at,
       CAST(s[2] - trade_date AS INTEGER) AS lag_days
FROM f WHERE s[2] > trade_date
"""


# ----------------------------------------------------------- bar revisions
def bar_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered more than once with different values, with their first and final volume."""
    feed = loads.complete_bars(Inputs(spark, data_dir).table("price_feed"))
    version = F.struct("open", "high", "low", "close", "volume", "traded_value", "chg")
    order = loads.delivery_key()
    out = feed.groupBy("code", "trade_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(version).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("volume", order).alias("volume_first"),
        F.max_by("volume", order).alias("volume_final"),
    )
    return out.where(F.col("versions") >= 2)


BAR_REVISION_AUDIT_SQL = """
SELECT code, trade_date, count(*) AS deliveries,
  count(DISTINCT (open, high, low, close, volume, traded_value, chg)) AS versions,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  arg_min(volume, (received_at, run_id, volume, coalesce(traded_value, -9223372036854775807))) AS volume_first,
  arg_max(volume, (received_at, run_id, volume, coalesce(traded_value, -9223372036854775807))) AS volume_final
FROM price_feed
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND chg IS NOT NULL
GROUP BY code, trade_date
HAVING count(DISTINCT (open, high, low, close, volume, traded_value, chg)) >= 2
"""


# ------------------------------------------------------------------ profile
PROFILED_TABLES = ["listing_snapshots", "price_feed", "investor_flows", "market_cap", "index_price", "price_pages", "load_runs"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and non-null count of every column of every landed table (one scan per table)."""
    src = Inputs(spark, data_dir)
    out = None
    for name in PROFILED_TABLES:
        cols = SCHEMAS[name].fieldNames()
        df = src.table(name)
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null")) for i, c in enumerate(cols)])
        )
        part = agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), cells.alias("c")).select(
            "table_name", "c.column_name", "row_count", "c.non_null"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _profile_sql() -> str:
    parts = []
    for name in PROFILED_TABLES:
        for c in SCHEMAS[name].fieldNames():
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count({c}) AS non_null FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()


# ----------------------------------------------------------- listing changes
def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and market changes, new listings and disappearances between consecutive snapshots."""
    snaps = Inputs(spark, data_dir).table("listing_snapshots").dropDuplicates(["code", "snapshot_date"])
    snaps = snaps.select("code", "snapshot_date", "name", "market")
    # The snapshot calendar is one date per snapshot (a few a year): pair each with its predecessor
    # on the driver and broadcast the pairs, rather than ordering the calendar in one partition.
    calendar = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    pairs = list(zip(calendar[1:], calendar[:-1]))
    dates = F.broadcast(spark.createDataFrame(pairs, "snapshot_date date, prev_date date"))
    cur = snaps.join(dates, "snapshot_date")
    prev = snaps.select(
        "code", F.col("snapshot_date").alias("prev_date"), F.col("name").alias("old_name"), F.col("market").alias("old_market")
    ).join(dates, "prev_date")
    both = cur.join(prev, ["code", "snapshot_date", "prev_date"], "full")
    c = F.col
    events = F.array(
        F.when(c("old_name").isNull() & c("name").isNotNull(), F.struct(F.lit("listed").alias("field"), F.lit(None).cast("string").alias("old_value"), c("name").alias("new_value"))),
        F.when(c("name").isNull() & c("old_name").isNotNull(), F.struct(F.lit("delisted").alias("field"), c("old_name").alias("old_value"), F.lit(None).cast("string").alias("new_value"))),
        F.when(c("name").isNotNull() & c("old_name").isNotNull() & (c("name") != c("old_name")), F.struct(F.lit("name").alias("field"), c("old_name").alias("old_value"), c("name").alias("new_value"))),
        F.when(c("name").isNotNull() & c("old_name").isNotNull() & (c("market") != c("old_market")), F.struct(F.lit("market").alias("field"), c("old_market").alias("old_value"), c("market").alias("new_value"))),
    )
    out = both.select("code", "snapshot_date", F.explode(events).alias("e")).where(F.col("e").isNotNull())
    return out.select("code", "snapshot_date", "e.field", "e.old_value", "e.new_value")


LISTING_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT ON (code, snapshot_date) code, snapshot_date, name, market FROM listing_snapshots),
d AS (
  SELECT * FROM (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
                 FROM (SELECT DISTINCT snapshot_date FROM s)) WHERE prev_date IS NOT NULL
),
cur AS (SELECT s.*, d.prev_date FROM s JOIN d USING (snapshot_date)),
prev AS (SELECT s.code, d.snapshot_date, s.name AS old_name, s.market AS old_market FROM s JOIN d ON s.snapshot_date = d.prev_date),
j AS (
  SELECT coalesce(c.code, p.code) AS code, coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date,
         c.name, c.market, p.old_name, p.old_market
  FROM cur c FULL JOIN prev p ON c.code = p.code AND c.snapshot_date = p.snapshot_date
)
SELECT code, snapshot_date, 'listed' AS field, NULL AS old_value, name AS new_value FROM j WHERE old_name IS NULL
UNION ALL SELECT code, snapshot_date, 'delisted', old_name, NULL FROM j WHERE name IS NULL
UNION ALL SELECT code, snapshot_date, 'name', old_name, name FROM j WHERE name IS NOT NULL AND old_name IS NOT NULL AND name <> old_name
UNION ALL SELECT code, snapshot_date, 'market', old_market, market FROM j WHERE name IS NOT NULL AND old_name IS NOT NULL AND market <> old_market
"""
