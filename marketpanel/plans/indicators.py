"""Indicator jobs over Bars: bands, weighted and exponential averages, oscillators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import carry, indicators as ind
from marketpanel.plans.common import BARS_SQL, Inputs, as_date
from marketpanel.plans.stores import store_for
from marketpanel.session import keep_table, scratch_folder
from marketpanel.sources.store import TableStore, added


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).bars().select("code", "date", "open", "high", "low", "close", "volume")


def bollinger_bands(spark: SparkSession, data_dir: str, n: int = 20, k: float = 2.0) -> DataFrame:
    """20-bar mean of close plus and minus two population standard deviations."""
    return ind.bollinger(_bars(spark, data_dir), n, k).select("code", "date", "close", "mid", "upper", "lower")


BOLLINGER_BANDS_SQL = f"""
WITH b AS (
  SELECT code, date, close,
    CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
    CASE WHEN count(close) OVER w = 20 THEN stddev_pop(close) OVER w END AS sd
  FROM ({BARS_SQL}) WINDOW w AS (PARTITION BY code ORDER BY date ROWS 19 PRECEDING)
)
SELECT code, date, close, mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower FROM b
"""


def wma(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Linearly weighted 25-bar moving average of close, newest bar heaviest."""
    return ind.wma(_bars(spark, data_dir), n).select("code", "date", "wma")


WMA_SQL = f"""
WITH b AS (SELECT code, date, close, row_number() OVER (PARTITION BY code ORDER BY date) AS i FROM ({BARS_SQL}))
SELECT code, date,
  CASE WHEN i >= 25 THEN
    CAST(sum(i * close) OVER w - (i - 25) * sum(close) OVER w AS DOUBLE) / 325 END AS wma
FROM b WINDOW w AS (PARTITION BY code ORDER BY date ROWS 24 PRECEDING)
"""


def stochastic_slow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow stochastic: 14-bar raw %K smoothed twice by 3-bar means."""
    return ind.stochastic_slow(_bars(spark, data_dir)).select("code", "date", "raw_k", "k", "d")


STOCHASTIC_SLOW_SQL = f"""
WITH h AS (
  SELECT code, date, close,
    CASE WHEN count(close) OVER w = 14 THEN max(high) OVER w END AS hh,
    CASE WHEN count(close) OVER w = 14 THEN min(low) OVER w END AS ll
  FROM ({BARS_SQL}) WINDOW w AS (PARTITION BY code ORDER BY date ROWS 13 PRECEDING)
), r AS (
  SELECT code, date, CASE WHEN hh <> ll THEN 100 * (close - ll) / (hh - ll) END AS raw_k FROM h
), k AS (
  SELECT *, CASE WHEN count(raw_k) OVER w3 = 3 THEN avg(raw_k) OVER w3 END AS k
  FROM r WINDOW w3 AS (PARTITION BY code ORDER BY date ROWS 2 PRECEDING)
)
SELECT code, date, raw_k, k, CASE WHEN count(k) OVER w3 = 3 THEN avg(k) OVER w3 END AS d
FROM k WINDOW w3 AS (PARTITION BY code ORDER BY date ROWS 2 PRECEDING)
"""


def ema(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """25-bar exponential moving average of close, seeded with the first simple average."""
    return ind.ema(_bars(spark, data_dir), n).select("code", "date", "ema")


def rsi_frame(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    return ind.rsi(_bars(spark, data_dir), n)


def rsi(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """14-bar RSI per bar in both seedings (``rsi_sma`` and ``rsi_zero``)."""
    return rsi_frame(spark, data_dir, n).select("code", "date", "rsi_sma", "rsi_zero")


def smma(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Wilder-smoothed 10-bar average of the 14-bar RSI (``rsi_sma``)."""
    return ind.smma(rsi_frame(spark, data_dir), "rsi_sma", n).select("code", "date", "smma")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD(12, 26), its 9-bar signal line and the histogram."""
    return ind.macd(_bars(spark, data_dir)).select("code", "date", "macd", "signal", "histogram")


def atr(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """True range and its Wilder-smoothed 14-bar average."""
    return ind.atr(_bars(spark, data_dir), n).select("code", "date", "tr", "atr")


def add_indicator_days(store: TableStore, bars: DataFrame, keep_values: bool = True) -> None:
    """Take new bars into the stored state ``indicator_state``, and their values into ``indicator_values``.

    Values are stored before the state that contains their bars, so a load that fails between the two
    only repeats them.
    """
    state = store.read("indicator_state", carry.STATE_SCHEMA)
    steps = keep_table(carry.advance(state, bars), f"{scratch_folder(store.spark, 'indicators')}/steps")
    if keep_values:
        values = carry.new_values(steps).withColumn("month", F.date_format("date", "yyyy-MM"))
        months = values.agg(F.collect_set("month")).first()[0]
        store.merge(
            "indicator_values", lambda stored: added(stored, values).dropDuplicates(["code", "date"]), ["month"], months
        )
    store.overwrite("indicator_state", carry.new_state(steps))


def indicator_daily_update(spark: SparkSession, data_dir: str, from_date: dt.date | str = "2026-12-01") -> DataFrame:
    """Smoothed indicators of the days from ``from_date`` on, carried forward from the state before it."""
    store, bars, first = store_for(spark, data_dir), _bars(spark, data_dir), F.lit(as_date(from_date))
    for table, schema in (("indicator_state", carry.STATE_SCHEMA), ("indicator_values", carry.VALUES_SCHEMA)):
        store.overwrite(table, spark.createDataFrame([], schema))
    add_indicator_days(store, bars.where(F.col("date") < first), keep_values=False)
    add_indicator_days(store, bars.where(F.col("date") >= first))
    return store.read("indicator_values").select("code", "date", *carry.VALUES)


def _recursive_sql(source: str, x: str, alpha: str, n: int, out: str, report_from: int | None = None, zero_seed: bool = False) -> str:
    """DuckDB recursive CTE evaluating ``y = y + alpha * (x - y)`` bar by bar (reference only)."""
    if zero_seed:
        start = f"SELECT code, i, date, 0.0::DOUBLE AS y FROM s_{out} WHERE i = 1"
    else:
        start = (
            f"SELECT code, i, date, avg_n AS y FROM s_{out} WHERE seen = {n} AND {x} IS NOT NULL"
        )
    report = f"i >= {report_from}" if report_from else "TRUE"
    return f"""
s_{out} AS (
  SELECT code, date, {x}, row_number() OVER (PARTITION BY code ORDER BY date) AS i,
         count({x}) OVER (PARTITION BY code ORDER BY date ROWS UNBOUNDED PRECEDING) AS seen,
         sum({x}) OVER (PARTITION BY code ORDER BY date ROWS UNBOUNDED PRECEDING) / {n} AS avg_n
  FROM {source}
),
rec_{out}(code, i, date, y) AS (
  {start}
  UNION ALL
  SELECT s.code, s.i, s.date, r.y + {alpha} * (s.{x} - r.y)
  FROM rec_{out} r JOIN s_{out} s ON s.code = r.code AND s.i = r.i + 1
),
res_{out} AS (SELECT code, date, CASE WHEN {report} THEN y END AS {out} FROM rec_{out})"""


EMA_SQL = f"""
WITH RECURSIVE {_recursive_sql(f'({BARS_SQL})', 'close', '(2.0 / 26)', 25, 'ema')}
SELECT b.code, b.date, r.ema FROM ({BARS_SQL}) b LEFT JOIN res_ema r ON r.code = b.code AND r.date = b.date
"""


_GAINS = f"""(
  SELECT code, date, close, high, low,
    CASE WHEN lag(close) OVER w IS NOT NULL THEN greatest(close - lag(close) OVER w, 0) END AS gain,
    CASE WHEN lag(close) OVER w IS NOT NULL THEN greatest(lag(close) OVER w - close, 0) END AS loss,
    CASE WHEN lag(close) OVER w IS NOT NULL
         THEN greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) END AS tr
  FROM ({BARS_SQL}) WINDOW w AS (PARTITION BY code ORDER BY date)
)"""

_RSI_PARTS = ",\n".join(
    [
        _recursive_sql(_GAINS, "gain", "(1.0 / 14)", 14, "g_sma"),
        _recursive_sql(_GAINS, "loss", "(1.0 / 14)", 14, "l_sma"),
        _recursive_sql(_GAINS, "gain", "(1.0 / 14)", 14, "g_zero", report_from=14, zero_seed=True),
        _recursive_sql(_GAINS, "loss", "(1.0 / 14)", 14, "l_zero", report_from=14, zero_seed=True),
    ]
)

_RSI_SELECT = """
SELECT b.code, b.date,
  CASE WHEN l1.l_sma = 0 THEN 100.0 ELSE 100 - 100 / (1 + g1.g_sma / l1.l_sma) END AS rsi_sma,
  CASE WHEN l2.l_zero = 0 THEN 100.0 ELSE 100 - 100 / (1 + g2.g_zero / l2.l_zero) END AS rsi_zero
FROM bars b
LEFT JOIN res_g_sma g1 ON g1.code = b.code AND g1.date = b.date
LEFT JOIN res_l_sma l1 ON l1.code = b.code AND l1.date = b.date
LEFT JOIN res_g_zero g2 ON g2.code = b.code AND g2.date = b.date
LEFT JOIN res_l_zero l2 ON l2.code = b.code AND l2.date = b.date
"""

RSI_SQL = f"""
WITH RECURSIVE bars AS ({BARS_SQL}),
{_RSI_PARTS},
rsi AS ({_RSI_SELECT})
SELECT * FROM rsi
"""

SMMA_SQL = f"""
WITH RECURSIVE bars AS ({BARS_SQL}),
{_RSI_PARTS},
rsi AS ({_RSI_SELECT}),
{_recursive_sql('rsi', 'rsi_sma', '(1.0 / 10)', 10, 'smma')}
SELECT b.code, b.date, r.smma FROM bars b LEFT JOIN res_smma r ON r.code = b.code AND r.date = b.date
"""

MACD_SQL = f"""
WITH RECURSIVE bars AS ({BARS_SQL}),
{_recursive_sql('bars', 'close', '(2.0 / 13)', 12, 'e12')},
{_recursive_sql('bars', 'close', '(2.0 / 27)', 26, 'e26')},
m AS (
  SELECT b.code, b.date, e12.e12 - e26.e26 AS macd FROM bars b
  LEFT JOIN res_e12 e12 ON e12.code = b.code AND e12.date = b.date
  LEFT JOIN res_e26 e26 ON e26.code = b.code AND e26.date = b.date
),
{_recursive_sql('m', 'macd', '(2.0 / 10)', 9, 'sig')}
SELECT m.code, m.date, m.macd, s.sig AS signal, m.macd - s.sig AS histogram
FROM m LEFT JOIN res_sig s ON s.code = m.code AND s.date = m.date
"""

ATR_SQL = f"""
WITH RECURSIVE g AS {_GAINS},
{_recursive_sql('g', 'tr', '(1.0 / 14)', 14, 'atr')}
SELECT g.code, g.date, CAST(g.tr AS BIGINT) AS tr, r.atr FROM g LEFT JOIN res_atr r ON r.code = g.code AND r.date = g.date
"""
