"""Rule jobs: turn signals and their outcomes, rule positions, ledgers, equity and summaries.

Three preset accounts mirror the rules the desk evaluates:

* ``rsi``        buy under RSI 30, sell over 70, every signal bar, all-equity orders at the close
* ``bollinger``  enter when the low breaks the lower band, exit when the high stays under the middle
                 band; ``int(cash / lower band)`` shares at the next open
* ``sma15``      enter above the 15-bar mean, exit below it; 10 shares at the next open, 1,000 cash
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import custom, indicators as ind, rules, search, states
from marketpanel.operators.series import by_key, sma, trailing_mean, trailing_sum, with_running_sums
from marketpanel.plans.common import BARS_SQL, DEFAULT_DAY, Inputs, as_date, company_info_sql
from marketpanel.plans.indicators import _RSI_PARTS, _RSI_SELECT
from marketpanel.plans.stores import store_for


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).bars().select("code", "date", "open", "high", "low", "close", "volume")


# ---------------------------------------------------------- turn signals
def ma_turn_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy signals: the 20-bar mean turns up after three falls, on a volume burst and a rising candle."""
    sig = rules.ma_turn_signals(_bars(spark, data_dir)).where(F.col("signal"))
    return sig.select("code", "date", "open", "close", "volume", "ma20", "vma20")


_TURN_SQL = f"""
turn AS (
  SELECT code, date, open, high, close, volume,
    row_number() OVER w AS i,
    avg(close) OVER w20 AS ma20, avg(volume) OVER w20 AS vma20, sum(volume) OVER w20 AS v20,
    close - lag(close, 20) OVER w AS s0,
    lag(close, 1) OVER w - lag(close, 21) OVER w AS s1,
    lag(close, 2) OVER w - lag(close, 22) OVER w AS s2,
    lag(close, 3) OVER w - lag(close, 23) OVER w AS s3,
    CASE WHEN count(high) OVER fwd = 20 THEN max(high) OVER fwd END AS fwd_high
  FROM ({BARS_SQL})
  WINDOW w AS (PARTITION BY code ORDER BY date),
         w20 AS (PARTITION BY code ORDER BY date ROWS 19 PRECEDING),
         fwd AS (PARTITION BY code ORDER BY date ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
signals AS (
  SELECT * FROM turn
  WHERE i >= 244 AND s0 > 0 AND s1 < 0 AND s2 < 0 AND s3 < 0 AND volume * 10 > v20 AND close > open
),
outcomes AS (
  SELECT code, date, close, fwd_high, fwd_high IS NOT NULL AS window_complete,
         CASE WHEN close * 1033 < fwd_high * 1000 THEN 'Success' ELSE 'Fail' END AS outcome
  FROM signals
)"""

MA_TURN_SIGNAL_SQL = f"""
WITH {_TURN_SQL}
SELECT code, date, open, close, volume, ma20, vma20 FROM signals
"""


def signal_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turn signal judged by whether a high in the next 20 bars beats the close by 3.3%."""
    return rules.signal_outcomes(_bars(spark, data_dir))


SIGNAL_OUTCOME_SQL = f"""
WITH {_TURN_SQL}
SELECT * FROM outcomes
"""


def signal_success_rate(spark: SparkSession, data_dir: str, base_date: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Success rate of complete-window turn signals by listing market and year."""
    src = Inputs(spark, data_dir)
    out = rules.signal_outcomes(_bars(spark, data_dir)).where(F.col("window_complete"))
    out = out.join(src.company_info(as_date(base_date)).select("code", "market"), "code", "left")
    agg = out.groupBy("market", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("signals"), F.count_if(F.col("outcome") == "Success").alias("successes")
    )
    return agg.withColumn("success_rate", F.col("successes") / F.col("signals"))


SIGNAL_SUCCESS_RATE_SQL = f"""
WITH {_TURN_SQL}
SELECT i.market, CAST(year(o.date) AS INTEGER) AS year, count(*) AS signals,
       count(*) FILTER (WHERE outcome = 'Success') AS successes,
       count(*) FILTER (WHERE outcome = 'Success') / count(*) AS success_rate
FROM outcomes o LEFT JOIN ({company_info_sql()}) i ON i.code = o.code
WHERE window_complete GROUP BY 1, 2
"""


# -------------------------------------------------------------- regimes
def sma_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's close labelled 'over' or 'under' its 15-bar mean (ties give no row)."""
    bars = with_running_sums(_bars(spark, data_dir), ["close"])
    out = bars.select(
        "code", "date", "close", trailing_mean("close", 15).alias("sma15"),
        (F.col("close") * 15 - trailing_sum("close", 15)).alias("_gap"),
    ).where(F.col("sma15").isNotNull() & (F.col("_gap") != 0))
    regime = F.when(F.col("_gap") > 0, F.lit("over")).otherwise(F.lit("under"))
    return out.select("code", "date", "close", "sma15", regime.alias("regime"))


SMA_REGIME_SQL = f"""
WITH s AS (
  SELECT code, date, close,
    CASE WHEN count(close) OVER w = 15 THEN avg(close) OVER w END AS sma15,
    close * 15 - sum(close) OVER w AS gap
  FROM ({BARS_SQL}) WINDOW w AS (PARTITION BY code ORDER BY date ROWS 14 PRECEDING)
)
SELECT code, date, close, sma15, CASE WHEN gap > 0 THEN 'over' ELSE 'under' END AS regime
FROM s WHERE sma15 IS NOT NULL AND gap <> 0
"""


def rsi_signals(spark: SparkSession, data_dir: str, warmup: int = 60) -> DataFrame:
    """Buy below RSI 30 and sell above 70 on every bar after the warm-up."""
    out = rules.rsi_rule_signals(ind.rsi(_bars(spark, data_dir)), warmup)
    return out.where(F.col("side").isNotNull()).select("code", "date", "close", F.col("rsi_zero").alias("rsi"), "side")


RSI_SIGNALS_SQL = f"""
WITH RECURSIVE bars AS ({BARS_SQL}),
{_RSI_PARTS},
rsi AS ({_RSI_SELECT}),
n AS (
  SELECT b.code, b.date, b.close, r.rsi_zero AS rsi,
         row_number() OVER (PARTITION BY b.code ORDER BY b.date) AS i
  FROM bars b JOIN rsi r ON r.code = b.code AND r.date = b.date
)
SELECT code, date, close, rsi, CASE WHEN rsi < 30 THEN 'buy' ELSE 'sell' END AS side
FROM n WHERE i >= 60 AND (rsi < 30 OR rsi > 70)
"""


# ------------------------------------------------------------ positions
def bollinger_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger rule position per bar: enter on low < lower band, exit on high < middle band."""
    bands = ind.bollinger(_bars(spark, data_dir)).where(F.col("mid").isNotNull())
    out = rules.flip_positions(bands, F.col("low") < F.col("lower"), F.col("high") < F.col("mid"))
    return out.select("code", "date", "position", "changed")


def _positions_sql(source: str) -> str:
    return f"""
e AS (
  SELECT code, date, entry, exit_,
    sum(CASE WHEN entry AND exit_ THEN 1 ELSE 0 END) OVER w AS nboth,
    CASE WHEN entry AND NOT exit_ THEN 1 WHEN exit_ AND NOT entry THEN 0 END AS one_sided
  FROM {source} WINDOW w AS (PARTITION BY code ORDER BY date ROWS UNBOUNDED PRECEDING)
),
g AS (
  SELECT *,
    last_value(CASE WHEN one_sided IS NOT NULL THEN one_sided END IGNORE NULLS) OVER w AS base,
    last_value(CASE WHEN one_sided IS NOT NULL THEN nboth END IGNORE NULLS) OVER w AS base_both
  FROM e WINDOW w AS (PARTITION BY code ORDER BY date ROWS UNBOUNDED PRECEDING)
),
st AS (
  SELECT code, date,
    CASE WHEN (nboth - coalesce(base_both, 0)) % 2 = 0 THEN coalesce(base, 0) ELSE 1 - coalesce(base, 0) END AS state
  FROM g
)
SELECT code, date, CASE WHEN state = 1 THEN 'long' ELSE 'flat' END AS position,
       state <> coalesce(lag(state) OVER (PARTITION BY code ORDER BY date), 0) AS changed
FROM st"""


BOLLINGER_POSITIONS_SQL = f"""
WITH b AS (
  SELECT code, date, low, high,
    CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
    CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_pop(close) OVER w END AS lower
  FROM ({BARS_SQL}) WINDOW w AS (PARTITION BY code ORDER BY date ROWS 19 PRECEDING)
),
src AS (SELECT code, date, low < lower AS entry, high < mid AS exit_ FROM b WHERE mid IS NOT NULL),
{_positions_sql('src')}
"""


def sma_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-bar mean rule position per bar: enter above the mean, exit below it, ties hold."""
    bars = with_running_sums(_bars(spark, data_dir), ["close"])
    bars = bars.withColumn("_gap", F.col("close") * 15 - trailing_sum("close", 15)).where(F.col("_gap").isNotNull())
    out = rules.flip_positions(bars, F.col("_gap") > 0, F.col("_gap") < 0)
    return out.select("code", "date", "position", "changed")


SMA_POSITIONS_SQL = f"""
WITH s AS (
  SELECT code, date, count(close) OVER w AS n, close * 15 - sum(close) OVER w AS gap
  FROM ({BARS_SQL}) WINDOW w AS (PARTITION BY code ORDER BY date ROWS 14 PRECEDING)
),
src AS (SELECT code, date, gap > 0 AS entry, gap < 0 AS exit_ FROM s WHERE n = 15),
{_positions_sql('src')}
"""


# ---------------------------------------------------------------- accounts
def _rule_orders(
    spark: SparkSession, data_dir: str, preset: rules.Preset, bars: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    bars = bars if bars is not None else _bars(spark, data_dir)
    if preset.rule == "rsi":
        sig = rules.rsi_rule_signals(ind.rsi(bars))
        orders = rules.candidate_orders(sig, F.col("side") == "buy", F.col("side") == "sell", preset)
    elif preset.rule == "bollinger":
        bands = ind.bollinger(bars)
        orders = rules.candidate_orders(
            bands, F.col("low") < F.col("lower"), F.col("high") < F.col("mid"), preset, F.col("lower")
        )
    elif preset.rule == "sma15":
        marked = with_running_sums(bars, ["close"])
        marked = marked.withColumn("_gap", F.col("close") * 15 - trailing_sum("close", 15))
        orders = rules.candidate_orders(marked, F.col("_gap") > 0, F.col("_gap") < 0, preset)
    else:
        raise ValueError(preset.rule)
    return bars, orders


PRESETS = {p.rule: p for p in (rules.RSI_PRESET, rules.BOLLINGER_PRESET, rules.SMA_PRESET)}


def _stored_ledger(
    spark: SparkSession, data_dir: str, preset: rules.Preset, bars: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The bars and the ledger of one preset rule.

    The ledger is written once as a stored table and read back, so the grouped
    scan runs once however many outputs (equity, summary) read it, and the
    outputs' lineage starts at the stored table.
    """
    bars, orders = _rule_orders(spark, data_dir, preset, bars)
    store = store_for(spark, data_dir)
    store.overwrite(f"trade_ledger_{preset.rule}", rules.trade_ledger(orders, preset))
    return bars, store.read(f"trade_ledger_{preset.rule}")


def rule_account(spark: SparkSession, data_dir: str, rule: str, bars: DataFrame | None = None) -> dict[str, DataFrame]:
    """Ledger, equity curve and summary of one preset rule."""
    preset = PRESETS[rule]
    bars, ledger = _stored_ledger(spark, data_dir, preset, bars)
    curve = rules.equity_curve(bars, ledger, preset)
    return {"ledger": ledger, "equity": curve, "summary": rules.strategy_summary(curve, ledger, preset)}


def _all_rules(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    """One output of every preset account; the bars are reduced from the feed once and stored for all."""
    store = store_for(spark, data_dir)
    store.overwrite("rule_bars", _bars(spark, data_dir))
    bars = store.read("rule_bars")
    accounts = [(_stored_ledger(spark, data_dir, preset, bars)[1], preset) for preset in PRESETS.values()]
    ledger = reduce(DataFrame.unionByName, [ledger for ledger, _ in accounts])
    if part == "ledger":
        return ledger
    curves = rules.equity_curves(bars, accounts)
    return curves if part == "equity" else rules.strategy_summary(curves, ledger, *PRESETS.values())


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per code under each preset rule, with fills, size, cost, commission and profit."""
    return _all_rules(spark, data_dir, "ledger")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash plus position value at each bar's close per code and rule, with running drawdown."""
    return _all_rules(spark, data_dir, "equity")


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code and rule: values, returns, drawdown, exposure, trade count, win rate, profit factor."""
    return _all_rules(spark, data_dir, "summary")


def rsi_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole RSI rule evaluation: summary per code (100,000,000 cash, 0.00015 commission)."""
    return rule_account(spark, data_dir, "rsi")["summary"]


def bollinger_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole Bollinger rule evaluation: summary per code (20,000,000 cash, cash / lower band sizing)."""
    return rule_account(spark, data_dir, "bollinger")["summary"]


def sma_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole 15-bar mean rule evaluation: summary per code (1,000 cash, 10 shares, no commission)."""
    return rule_account(spark, data_dir, "sma15")["summary"]


# -------------------------------------------------------------- extensions
def rolling_mean(values: pd.Series, window: int) -> pd.Series:
    """Example user series function: the mean of the last ``window`` values."""
    return values.rolling(window).mean()


def custom_indicator(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """A user-supplied series function (here a rolling mean of close) applied per code in date order."""
    return custom.apply_series_function(_bars(spark, data_dir), rolling_mean, ("close",), "value", (window,), look_back=window - 1)


def crossover_rule(bars: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Example user rule: enter when the fast mean is above the slow one, exit when below."""
    w = by_key("code")
    fast_ma, slow_ma = sma("close", fast, w), sma("close", slow, w)
    return bars.withColumn("entry", fast_ma > slow_ma).withColumn("exit", fast_ma < slow_ma)


def custom_rule(spark: SparkSession, data_dir: str, fast: int = 5, slow: int = 20) -> DataFrame:
    """A user-defined rule with parameters evaluated into positions, trades and a summary per code."""
    rule = custom.UserRule("crossover", crossover_rule, {"fast": fast, "slow": slow})
    return custom.evaluate_rule(_bars(spark, data_dir), rule)["summary"]


def rule_parameter_search(
    spark: SparkSession,
    data_dir: str,
    split_date: dt.date | str = "2022-01-01",
    windows: tuple[int, ...] = (5, 20, 60, 120, 240),
) -> DataFrame:
    """Per code, the crossover of two averages that earned most before ``split_date``, and its later return."""
    account = custom.UserRule("search", crossover_rule)
    return search.search_averages(_bars(spark, data_dir), as_date(split_date), windows, account.cash, account.commission)


def long_short_positions(spark: SparkSession, data_dir: str, warmup: int = 60) -> DataFrame:
    """Positions of a reversal rule: long below RSI 30, short above 70, flat again at the 20-bar mean."""
    bars = ind.bollinger(ind.rsi(_bars(spark, data_dir)))
    bars = bars.withColumn("_number", F.row_number().over(by_key("code"))).where(F.col("_number") >= warmup)
    moves = {
        "flat": {"long": F.col("rsi_zero") < 30, "short": F.col("rsi_zero") > 70},
        "long": {"flat": F.col("close") > F.col("mid")},
        "short": {"flat": F.col("close") < F.col("mid")},
    }
    return states.positions(bars, ["flat", "long", "short"], moves)
