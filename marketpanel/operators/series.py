"""Per-code series operators: lags, returns, running sums, drawdowns, bars and gap filling.

Every window is partitioned by the series key and ordered by date, and frames
count bars, not calendar days. Several frames over one ``(key, date)`` order
are evaluated by a single window operator after a single sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import col, full_window_mean, safe_div


def by_key(key: str | list[str] = "code", order: str = "date") -> Window:
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: Window, n: int) -> Window:
    """This bar and the ``n - 1`` before it."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, 0)


def lag_diff(x: str, k: int, w: Window) -> Column:
    """``x - lag(x, k)``."""
    return col(x) - F.lag(col(x), k).over(w)


def daily_return(close: str, w: Window) -> Column:
    """``(close / previous close - 1) * 100``; NULL on the first bar and when the previous close is 0."""
    return (safe_div(close, F.lag(col(close), 1).over(w)) - 1) * 100


def running_sum_skip_null(x: str, w: Window) -> Column:
    """Running sum that adds nothing for NULLs and is NULL on NULL rows (not compounded)."""
    return F.when(col(x).isNotNull(), F.sum(col(x)).over(running(w)))


def sma(x: str, n: int, w: Window) -> Column:
    """Mean of ``n`` bars, NULL until the code has ``n`` bars."""
    return full_window_mean(x, trailing(w, n), n)


def with_returns(bars: DataFrame, key: str = "code", close: str = "close") -> DataFrame:
    w = by_key(key)
    out = bars.withColumn("daily_return", daily_return(close, w))
    return out.withColumn("cum_return", running_sum_skip_null("daily_return", w))


def with_drawdown(df: DataFrame, price: str, key: str = "code", order: str = "date", n: int = 252) -> DataFrame:
    """``peak`` over up to ``n`` bars (partial windows count), ``drawdown`` and its ``n``-bar minimum."""
    out = with_trailing_extreme(df, price, n, "peak", True, key, order)
    out = out.withColumn("drawdown", safe_div(price, "peak") - 1)
    out = with_trailing_extreme(out, "drawdown", n, "max_drawdown", False, key, order)
    return out.drop(BAR_NO)


def monthly_bars(bars: DataFrame, period: str = "month") -> DataFrame:
    """Monthly (or ``period='year'``) bars: first open, highest high, lowest low, last close, summed volume."""
    return bars.groupBy("code", F.trunc("date", period).alias(period)).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )


def intraday_return(bars: DataFrame) -> DataFrame:
    """``close / open - 1``; NULL when open is 0 (halted bars)."""
    return bars.select("code", "date", (safe_div("close", "open") - 1).alias("intraday_return"))


def fill_gaps(x: str, key: str | list[str], order: str, backward_first: bool = True) -> Column:
    """Fill NULLs from the next later value, then from the last earlier value.

    The backward pass uses a descending running frame rather than a frame that
    ends at ``unboundedFollowing``, so each pass is linear in the series length.
    """
    keys = [key] if isinstance(key, str) else key
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    asc = Window.partitionBy(*keys).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, 0)
    if backward_first:
        return F.coalesce(F.last(col(x), True).over(desc), F.last(col(x), True).over(asc))
    return F.last(col(x), True).over(asc)


def chart_columns(bars: DataFrame) -> DataFrame:
    """Candle parts, moving averages of close (5..240) and volume (20), and disparity."""
    base = with_running_sums(bars, ["close", "volume"])
    out = base.select(
        "code", "date", "open", "high", "low", "close", "volume",
        (F.col("close") - F.col("open")).alias("body"),
        (F.col("chg") > 0).alias("up"),
        F.date_format("date", "MM.dd").alias("label"),
        *[trailing_mean("close", n).alias(f"ma{n}") for n in (5, 20, 60, 120, 240)],
        trailing_mean("volume", 20).alias("vol_ma20"),
    )
    return out.withColumn("disparity60", safe_div("close", "ma60") * 100).withColumn(
        "disparity120", safe_div("close", "ma120") * 100
    )


def sort_by_date(df: DataFrame, key: str = "code", order: str = "date", descending: bool = False) -> DataFrame:
    """Rows in date order within each code (a global sort; use for final output only)."""
    o = F.col(order).desc() if descending else F.col(order)
    return df.orderBy(F.col(key), o)


def head_tail(df: DataFrame, n: int, key: str = "code", order: str = "date", last: bool = False) -> DataFrame:
    """The first (or last) ``n`` bars of each code; Spark limits each group before the shuffle."""
    o = F.col(order).desc() if last else F.col(order)
    w = Window.partitionBy(key).orderBy(o)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).drop("_n")


# ------------------------------------------------ linear-time trailing windows
# Spark evaluates a sliding frame such as ``rowsBetween(-239, 0)`` by folding the
# whole frame again for every row, which costs rows x frame length. The helpers
# below give the same values with less work: trailing sums as the
# difference of two running sums (exact for integer columns), and trailing
# extremes from those of short frames, some sqrt(n) of which cover a long one.
# All keep to one order of the rows, so a task sorts and holds them once.

BAR_NO = "_bar"
# Frames up to this many bars are folded directly; longer ones from short frames.
SHORT_FRAME = 32


def with_running_sums(df: DataFrame, columns: list[str], key: str = "code", order: str = "date") -> DataFrame:
    """Adds the bar number and a running sum ``_cs_<c>`` of each column (columns must hold no NULLs)."""
    w = by_key(key, order)
    out = df if BAR_NO in df.columns else df.withColumn(BAR_NO, F.row_number().over(w))
    for c in columns:
        out = out.withColumn(f"_cs_{c}", F.sum(col(c)).over(running(w)))
    return out


def trailing_sum(c: str, n: int, key: str = "code", order: str = "date") -> Column:
    """Sum of ``c`` over this bar and the ``n - 1`` before, from its running sum; NULL before bar ``n``."""
    w = by_key(key, order)
    total = F.col(f"_cs_{c}") - F.coalesce(F.lag(f"_cs_{c}", n).over(w), F.lit(0))
    return F.when(F.col(BAR_NO) >= n, total)


def trailing_mean(c: str, n: int, key: str = "code", order: str = "date") -> Column:
    """Mean of the last ``n`` bars, NULL before bar ``n`` (needs :func:`with_running_sums`)."""
    return trailing_sum(c, n, key, order).cast("double") / n


def drop_running(df: DataFrame) -> DataFrame:
    return df.drop(BAR_NO, *[c for c in df.columns if c.startswith("_cs_")])


def with_trailing_extreme(
    df: DataFrame,
    x: str,
    n: int,
    out: str,
    largest: bool = True,
    key: str = "code",
    order: str = "date",
    ahead: bool = False,
    full_only: bool = False,
) -> DataFrame:
    """``out`` = max (or min) of ``x`` over this bar and up to ``n - 1`` before it.

    With ``ahead`` the frame is this bar and the next ``n - 1``; with ``full_only``
    the value is NULL unless the frame holds ``n`` bars (else partial frames count).
    """
    agg = F.max if largest else F.min
    pick = F.greatest if largest else F.least
    w = by_key(key, order)
    step = n if n <= SHORT_FRAME else math.isqrt(n - 1) + 1
    frame = w.rowsBetween(0, step - 1) if ahead else trailing(w, step)
    value = agg(col(x)).over(frame)
    if step == n:
        return df.withColumn(out, F.when(F.count(col(x)).over(frame) == n, value) if full_only else value)
    shift = F.lead if ahead else F.lag
    starts = [*range(0, n - step, step), n - step]
    whole = pick(*[shift("_short", k).over(w) for k in starts])
    if full_only:
        whole = F.when(shift(F.lit(1), n - 1).over(w).isNotNull(), whole)
    return df.withColumn("_short", value).withColumn(out, whole).drop("_short")
