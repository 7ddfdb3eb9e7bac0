"""Smoothed indicators carried forward from stored state, so that new days need no earlier bars.

A code's state is its last day and one list of numbers: what every recurrence needs to take the next
bar. New bars meet the state once, per code, in date order; a bar up to the state's last day is
skipped, so a day that comes twice changes nothing. Values equal those of
:mod:`marketpanel.operators.indicators` over the whole history.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.indicators import ema_alpha, wilder_alpha

VALUES = ["ema", "macd", "signal", "histogram", "rsi_sma", "rsi_zero", "atr"]
STATE_SCHEMA = "code string, last_date date, numbers array<double>"
VALUES_SCHEMA = f"code string, date date, {', '.join(f'{v} double' for v in VALUES)}, month string"
STEP_SCHEMA = VALUES_SCHEMA.replace("month string", "last_date date, numbers array<double>")

# factor and length of each average that starts with the mean of its first inputs
AVERAGES = [
    ("ema", ema_alpha(25), 25), ("fast", ema_alpha(12), 12), ("slow", ema_alpha(26), 26), ("signal", ema_alpha(9), 9),
    ("gain", wilder_alpha(14), 14), ("loss", wilder_alpha(14), 14), ("atr", wilder_alpha(14), 14),
]
RSI_BARS = 14


class CodeState:
    """The running numbers of one code: bars, last close, RSI values and zero-seeded moves, then averages."""

    def __init__(self, numbers: list[float] | None = None):
        numbers = list(numbers) if numbers is not None else [0.0] * (6 + 2 * len(AVERAGES))
        self.bars, self.close, self.rsi_sma, self.rsi_zero, self.gain0, self.loss0 = numbers[:6]
        self.seen = dict(zip([a[0] for a in AVERAGES], numbers[6::2]))
        self.value = dict(zip([a[0] for a in AVERAGES], numbers[7::2]))

    def numbers(self) -> list[float]:
        pairs = [n for name, _, _ in AVERAGES for n in (self.seen[name], self.value[name])]
        return [self.bars, self.close, self.rsi_sma, self.rsi_zero, self.gain0, self.loss0, *pairs]

    def smooth(self, name: str, x: float | None) -> float | None:
        """The average after input ``x``; until it starts, ``value`` holds the sum of the inputs."""
        alpha, n = next((a, n) for key, a, n in AVERAGES if key == name)
        if x is not None:
            self.seen[name] += 1
            if self.seen[name] > n:
                self.value[name] += alpha * (x - self.value[name])
            else:
                self.value[name] += x
                if self.seen[name] == n:
                    self.value[name] /= n
        return self.value[name] if self.seen[name] >= n else None

    def step(self, high: float, low: float, close: float) -> list[float | None]:
        """Values of :data:`VALUES` at the next bar."""
        first, before = self.bars == 0, self.close
        self.bars, self.close = self.bars + 1, close
        ema, fast, slow = (self.smooth(name, close) for name in ("ema", "fast", "slow"))
        macd = None if slow is None else fast - slow
        signal = self.smooth("signal", macd)
        gain, loss, spread = (None,) * 3 if first else (
            max(close - before, 0), max(before - close, 0), max(high, before) - min(low, before)
        )
        started = self.seen["gain"] < RSI_BARS
        up, down, atr = self.smooth("gain", gain), self.smooth("loss", loss), self.smooth("atr", spread)
        if not first:
            self.gain0 += wilder_alpha(RSI_BARS) * (gain - self.gain0)
            self.loss0 += wilder_alpha(RSI_BARS) * (loss - self.loss0)
        # a bar without a move leaves the ratio of gains to losses, and so the value, as it was
        if up is not None and (gain or loss or started):
            self.rsi_sma = 100.0 if down == 0 else 100 - 100 / (1 + up / down)
        if self.bars >= RSI_BARS and (gain or loss or self.bars == RSI_BARS):
            self.rsi_zero = 100.0 if self.loss0 == 0 else 100 - 100 / (1 + self.gain0 / self.loss0)
        return [
            ema, macd, signal, None if signal is None else macd - signal,
            None if up is None else self.rsi_sma, self.rsi_zero if self.bars >= RSI_BARS else None, atr,
        ]


def advance(state: DataFrame, bars: DataFrame) -> DataFrame:
    """Take new ``bars(code, date, high, low, close)`` into ``state``.

    Returns the indicators of each new bar, and on one more row per code (``date`` NULL) its new state.
    """

    def take(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        code = (old if len(old) else new)["code"].iloc[0]
        last: dt.date | None = old["last_date"].iloc[0] if len(old) else None
        running = CodeState(old["numbers"].iloc[0] if len(old) else None)
        rows = []
        for bar in new.sort_values("date").itertuples(index=False):
            if last is None or bar.date > last:
                rows.append([code, bar.date, *running.step(float(bar.high), float(bar.low), float(bar.close)), None, None])
                last = bar.date
        rows.append([code, None, *[None] * len(VALUES), last, running.numbers()])
        return pd.DataFrame(rows, columns=["code", "date", *VALUES, "last_date", "numbers"])

    bars = bars.select("code", "date", "high", "low", "close")
    return state.groupBy("code").cogroup(bars.groupBy("code")).applyInPandas(take, STEP_SCHEMA)


def new_state(steps: DataFrame) -> DataFrame:
    return steps.where(F.col("date").isNull()).select("code", "last_date", "numbers")


def new_values(steps: DataFrame) -> DataFrame:
    return steps.where(F.col("date").isNotNull()).select("code", "date", *VALUES)
