"""Technical indicators per code: bands, weighted and smoothed averages, oscillators.

Exponential-type indicators (EMA, Wilder smoothing, MACD, RSI, ATR) follow the
linear recurrence ``y_t = (1 - a) * y_(t-1) + a * x_t`` from a seed. Instead of a
sequential scan per code, the recurrence is evaluated with window functions:

``y_t = sum_j (1 - a)^j * u_(t-j)`` where ``u`` is the seed at the seed bar and
``a * x`` after it. The sum over one bar is ``u``; the sum over four times as many
bars adds up four shorter ones, each shrunk by its age. A few such steps reach back
so far that ``(1 - a)^j`` is below 1e-26, which gives the recurrence to double
precision. Every step looks at earlier bars of the same ``(code, date)`` order, so a
task sorts its bars once, however many recurrences follow each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import col, full_window_mean
from marketpanel.operators.series import (
    BAR_NO,
    by_key,
    drop_running,
    running,
    sma,
    trailing,
    trailing_sum,
    with_running_sums,
    with_trailing_extreme,
)

# Inputs count until (1 - a)^j is below e^-60.
_DECAY_EXPONENT = 60.0
# Shorter sums added up in one step.
_PARTS = 4


@dataclass(frozen=True)
class Smoothing:
    """One recurrence: ``out`` smooths ``x`` with factor ``alpha``.

    ``seed='mean'``: the first value is the mean of the first ``n`` non-NULL
    inputs, at the bar of the ``n``-th one. ``seed='zero'``: the value is 0 at the
    first bar and the recurrence runs from the second; values are reported from
    bar ``n``.
    """

    x: str
    out: str
    alpha: float
    n: int
    seed: str = "mean"


def ema_alpha(n: int) -> float:
    return 2.0 / (n + 1)


def wilder_alpha(n: int) -> float:
    return 1.0 / n


def _drive(spec: Smoothing, w: Window) -> Column:
    """The driving term ``u`` of one recurrence."""
    x = F.col(spec.x).cast("double")
    if spec.seed == "mean":
        seen = F.count(x).over(running(w))
        seed = F.sum(x).over(running(w)) / spec.n
        u = F.when(x.isNotNull() & (seen == spec.n), seed).when(seen > spec.n, F.lit(spec.alpha) * x)
        return F.coalesce(u, F.lit(0.0))
    if spec.seed == "zero":
        return F.when(F.row_number().over(w) > 1, F.coalesce(F.lit(spec.alpha) * x, F.lit(0.0))).otherwise(F.lit(0.0))
    raise ValueError(f"unknown seed {spec.seed!r}")


def smooth(df: DataFrame, specs: list[Smoothing], key: str = "code", order: str = "date") -> DataFrame:
    """Add one column per recurrence in ``specs`` (see module docstring)."""
    w = by_key(key, order)
    out = df.withColumns({s.out: _drive(s, w) for s in specs})
    reach = {s.out: math.ceil(_DECAY_EXPONENT / -math.log1p(-s.alpha)) if s.alpha < 1 else 1 for s in specs}
    width = 1
    while width < max(reach.values()):
        longer = {}
        for s in specs:
            ages = range(width, min(_PARTS * width, reach[s.out]), width)
            older = [F.lag(s.out, age, 0.0).over(w) * (1 - s.alpha) ** age for age in ages]
            longer[s.out] = sum(older, F.col(s.out))
        out = out.withColumns(longer)
        width *= _PARTS
    started = {"mean": lambda s: F.count(s.x), "zero": lambda s: F.count(F.lit(1))}
    return out.withColumns({s.out: F.when(started[s.seed](s).over(running(w)) >= s.n, F.col(s.out)) for s in specs})


# ----------------------------------------------------------------- indicators
def ema(df: DataFrame, n: int = 25, x: str = "close", out: str = "ema", key: str = "code") -> DataFrame:
    """EMA(n), seeded with the first n-bar mean."""
    return smooth(df, [Smoothing(x, out, ema_alpha(n), n)], key)


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, key: str = "code") -> DataFrame:
    """MACD line, its EMA signal line (seeded at the ``signal``-th MACD value) and the histogram."""
    out = smooth(df, [Smoothing("close", "_ema_fast", ema_alpha(fast), fast), Smoothing("close", "_ema_slow", ema_alpha(slow), slow)], key)
    out = out.withColumn("macd", F.col("_ema_fast") - F.col("_ema_slow")).drop("_ema_fast", "_ema_slow")
    out = smooth(out, [Smoothing("macd", "signal", ema_alpha(signal), signal)], key)
    return out.withColumn("histogram", F.col("macd") - F.col("signal"))


def gains_losses(df: DataFrame, key: str = "code") -> DataFrame:
    w = by_key(key)
    move = F.col("close") - F.lag("close", 1).over(w)
    gain = F.when(move.isNotNull(), F.greatest(move, F.lit(0)))
    loss = F.when(move.isNotNull(), F.greatest(-move, F.lit(0)))
    return df.withColumn("gain", gain).withColumn("loss", loss)


def _rsi_value(g: str, l: str) -> Column:
    return F.when(F.col(l) == 0, F.lit(100.0)).otherwise(100 - 100 / (1 + F.col(g) / F.col(l)))


def rsi(df: DataFrame, n: int = 14, key: str = "code") -> DataFrame:
    """RSI(n) in both seedings: ``rsi_sma`` (first value at bar n+1) and ``rsi_zero`` (from bar n)."""
    a = wilder_alpha(n)
    out = gains_losses(df, key)
    out = smooth(
        out,
        [
            Smoothing("gain", "_g_sma", a, n),
            Smoothing("loss", "_l_sma", a, n),
            Smoothing("gain", "_g_zero", a, n, "zero"),
            Smoothing("loss", "_l_zero", a, n, "zero"),
        ],
        key,
    )
    # A bar without a move shrinks gain and loss alike, so their ratio stays. Carrying the value on also
    # keeps it where a long flat stretch has left both too small to divide.
    moved = (F.col("gain") > 0) | (F.col("loss") > 0)
    so_far = by_key(key).rowsBetween(Window.unboundedPreceding, 0)
    for seed in ("sma", "zero"):
        value = _rsi_value(f"_g_{seed}", f"_l_{seed}")
        first = F.lag(f"_g_{seed}", 1).over(by_key(key)).isNull()
        carried = F.last(F.when(F.col(f"_g_{seed}").isNotNull() & (moved | first), value), True).over(so_far)
        out = out.withColumn(f"rsi_{seed}", F.when(F.col(f"_g_{seed}").isNotNull(), carried))
    return out.drop("gain", "loss", "_g_sma", "_l_sma", "_g_zero", "_l_zero")


def smma(df: DataFrame, x: str, n: int = 10, out: str = "smma", key: str = "code") -> DataFrame:
    """Wilder smoothing of ``x`` (a = 1/n), seeded with the mean of its first n non-NULL values."""
    return smooth(df, [Smoothing(x, out, wilder_alpha(n), n)], key)


def atr(df: DataFrame, n: int = 14, key: str = "code") -> DataFrame:
    """True range from bar 2 and its Wilder average, first value at bar n+1."""
    w = by_key(key)
    prev = F.lag("close", 1).over(w)
    tr = F.when(prev.isNotNull(), F.greatest(F.col("high"), prev) - F.least(F.col("low"), prev))
    return smooth(df.withColumn("tr", tr), [Smoothing("tr", "atr", wilder_alpha(n), n)], key)


def bollinger(df: DataFrame, n: int = 20, k: float = 2.0, key: str = "code") -> DataFrame:
    """Mean of n closes plus and minus k population standard deviations; NULL until n bars.

    Sums of closes and squared closes come from running sums, so for integer
    prices ``n * sum(x^2) - sum(x)^2`` is exact and each bar costs O(1), not O(n).
    """
    base = with_running_sums(df.withColumn("_sq", F.col("close") * F.col("close")), ["close", "_sq"], key)
    s1, s2 = trailing_sum("close", n, key), trailing_sum("_sq", n, key)
    out = base.withColumn("mid", s1.cast("double") / n).withColumn(
        "_var", (s2 * n - s1 * s1).cast("double") / (n * n)
    )
    sd = F.sqrt(F.greatest(F.col("_var"), F.lit(0.0)))
    out = out.withColumn("upper", F.col("mid") + k * sd).withColumn("lower", F.col("mid") - k * sd)
    return drop_running(out.drop("_sq", "_var"))


def wma(df: DataFrame, n: int = 25, x: str = "close", out: str = "wma", key: str = "code") -> DataFrame:
    """Linearly weighted mean of n bars (newest weight n), NULL until n bars.

    With bar number ``i``: ``sum(i * x) - (t - n) * sum(x)`` over the frame, from
    running sums, in exact integer arithmetic for integer prices, divided by ``n(n + 1) / 2``.
    """
    w = by_key(key)
    tmp = df.withColumn(BAR_NO, F.row_number().over(w).cast("long"))
    tmp = with_running_sums(tmp.withColumn("_ix", F.col(BAR_NO) * col(x)), ["_ix", x], key)
    weighted = trailing_sum("_ix", n, key) - (F.col(BAR_NO) - n) * trailing_sum(x, n, key)
    return drop_running(tmp.withColumn(out, weighted.cast("double") / (n * (n + 1) / 2)).drop("_ix"))


def stochastic_slow(df: DataFrame, n: int = 14, smooth_n: int = 3, key: str = "code") -> DataFrame:
    """Raw %K over n bars, K = its smooth_n-bar mean, D = K's smooth_n-bar mean."""
    w = by_key(key)
    out = with_trailing_extreme(df, "high", n, "_hh", True, key, full_only=True)
    out = with_trailing_extreme(out, "low", n, "_ll", False, key, full_only=True)
    out = out.withColumn(
        "raw_k", F.when(F.col("_hh") != F.col("_ll"), 100 * (F.col("close") - F.col("_ll")) / (F.col("_hh") - F.col("_ll")))
    )
    out = out.withColumn("k", full_window_mean("raw_k", trailing(w, smooth_n), smooth_n))
    out = out.withColumn("d", full_window_mean("k", trailing(w, smooth_n), smooth_n))
    return out.drop("_hh", "_ll")


def sma15(df: DataFrame, key: str = "code") -> DataFrame:
    return df.withColumn("sma15", sma("close", 15, by_key(key)))
