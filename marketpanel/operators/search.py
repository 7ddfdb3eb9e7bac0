"""Choice of a rule's parameters on earlier bars, and what the choice earned afterwards.

Every pair of moving averages is tried on each code. A code's bars go to one task once, where all
pairs share one running sum of closes; a code holds some 250 bars a year. An account doesn't look at
every bar: from an order it goes straight to the next bar that can lead to another one.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SCHEMA = (
    "code string, short int, long int, train_return_pct double, test_return_pct double, test_trades bigint, "
    "buy_hold_pct double"
)


def run_account(bars: pd.DataFrame, above: np.ndarray, below: np.ndarray, cash: float, commission: float) -> tuple[float, int]:
    """Final value and closed trades of a long-only account over the given bars.

    It enters on ``above`` with as many shares as the cash buys at the close, leaves on ``below``,
    and orders fill at the open of the next bar that trades. An entry that costs more than the cash is
    rejected. No order is sent while one waits for its fill.
    """
    opens, closes = bars["open"].to_numpy("float64"), bars["close"].to_numpy("float64")
    trading = np.flatnonzero((bars["volume"].to_numpy() > 0) & (opens > 0))
    fill = np.append(trading, len(bars))[np.searchsorted(trading, np.arange(len(bars)), side="right")]
    entries, exits = np.flatnonzero(above & (fill < len(bars))), np.flatnonzero(below & (fill < len(bars)))
    start, shares, closed, at = cash, 0, 0, 0
    while True:
        wanted = exits if shares else entries
        found = np.searchsorted(wanted, at)
        if found == len(wanted):
            return cash + shares * closes[-1] if len(bars) else start, closed
        signal = wanted[found]
        at = fill[signal]
        if shares:
            cash, shares, closed = cash + shares * opens[at] * (1 - commission), 0, closed + 1
            continue
        size = int(cash / closes[signal]) if closes[signal] > 0 else 0
        cost = size * opens[at] * (1 + commission)
        if size and cost <= cash:
            cash, shares = cash - cost, size


def search_averages(
    bars: DataFrame, split_date: dt.date, windows: tuple[int, ...], cash: float, commission: float
) -> DataFrame:
    """Per code with bars on both sides of ``split_date``: the pair that earned most before it.

    Pairs are compared by final value in whole won; ties go to the smaller windows. A new account then
    trades the later bars with that pair, whose averages still read earlier bars.
    """

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date", ignore_index=True)
        closes = frame["close"].to_numpy("int64")
        total = np.concatenate([[0], np.cumsum(closes)])
        sums = {n: np.concatenate([np.full(min(n - 1, len(closes)), np.nan), total[n:] - total[:-n]]) for n in windows}
        split = int((frame["date"] < split_date).sum())
        early, late = frame[:split], frame[split:]
        if not len(early) or not len(late):
            return pd.DataFrame(columns=[c.split()[0] for c in SCHEMA.split(", ")])
        best = None
        for short, long in combinations(sorted(windows), 2):
            gap = sums[short] * long - sums[long] * short  # exact; NaN before the averages start
            value, _ = run_account(early, gap[:split] > 0, gap[:split] < 0, cash, commission)
            if best is None or np.floor(value + 0.5) > np.floor(best[0] + 0.5):
                best = value, short, long, gap[split:]
        value, short, long, gap = best
        final, trades = run_account(late, gap > 0, gap < 0, cash, commission)
        first, last = late["close"].iloc[0], late["close"].iloc[-1]
        held = (last / first - 1) * 100 if first else None
        row = (frame["code"].iloc[0], short, long, (value / cash - 1) * 100, (final / cash - 1) * 100, trades, held)
        return pd.DataFrame([row], columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return bars.select("code", "date", "open", "close", "volume").groupBy("code").applyInPandas(search, SCHEMA)
