"""User extension points: a per-code series function, and user-defined entry/exit rules.

A user's series function (pandas in, pandas out) runs per code over the code's
bars in date order, whole or in chunks that overlap by the function's look-back;
only the columns it reads are shipped to Python. User rules are plain ``Column`` conditions, so they stay
JVM-side and feed the same position, ledger and summary operators as the
built-in rules.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators import rules
from marketpanel.operators.series import by_key
from marketpanel.session import keep_table, scratch_folder
from marketpanel.sources.vendor import cast_ohlcv


def apply_series_function(
    bars: DataFrame,
    func: Callable[..., pd.Series | np.ndarray],
    columns: tuple[str, ...] = ("close",),
    out: str = "value",
    args: tuple = (),
    key: str = "code",
    order: str = "date",
    look_back: int | None = None,
    chunk: int = 10_000,
) -> DataFrame:
    """``(key, order, out)``: ``func(*series, *args)`` evaluated per code in date order.

    A function whose value depends on at most ``look_back`` bars before its own can run on long series:
    they are cut into chunks of ``chunk`` bars, each with the ``look_back`` bars before it, whose values
    are dropped. Without ``look_back`` a code's whole series goes to one task.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        values = func(*[pdf[c].reset_index(drop=True) for c in columns], *args)
        values = np.asarray(values, dtype="float64")
        if len(values) != len(pdf):
            raise ValueError(f"series function returned {len(values)} values for {len(pdf)} bars")
        result = pd.DataFrame({key: pdf[key].to_numpy(), order: pdf[order].to_numpy(), out: values})
        return result[pdf["_own"].to_numpy()]

    schema = f"{key} string, {order} date, {out} double"
    series = cast_ohlcv(bars.select(key, order, *columns), columns)
    if look_back is None:
        return series.withColumn("_own", F.lit(True)).groupBy(key).applyInPandas(run, schema)
    number = F.row_number().over(by_key(key, order)) - 1
    first, last = F.floor(F.col("_number") / chunk), F.floor((F.col("_number") + look_back) / chunk)
    dealt = series.withColumn("_number", number).withColumn("_chunk", F.explode(F.sequence(first, last)))
    return dealt.withColumn("_own", F.col("_chunk") == first).groupBy(key, "_chunk").applyInPandas(run, schema)


@dataclass(frozen=True)
class UserRule:
    """A named rule: ``build(bars, **params)`` returns bars with boolean ``entry`` and ``exit`` columns."""

    name: str
    build: Callable[..., DataFrame]
    params: Mapping[str, object] = field(default_factory=dict)
    cash: float = 10_000_000.0
    commission: float = 0.00015
    fixed_size: int | None = None


def evaluate_rule(bars: DataFrame, rule: UserRule, size_price: Column | None = None) -> dict[str, DataFrame]:
    """Positions, trade ledger, equity curve and summary of a user rule (long only, next-open fills)."""
    marked = rule.build(bars, **dict(rule.params))
    entry, exit_ = F.coalesce(F.col("entry"), F.lit(False)), F.coalesce(F.col("exit"), F.lit(False))
    positions = rules.flip_positions(marked, entry, exit_).select("code", "date", "position", "changed")
    preset = rules.Preset(rule.name, rule.cash, rule.commission, "long_only", rule.fixed_size)
    price = size_price if size_price is not None else F.col("close").cast("double")
    orders = rules.candidate_orders(marked, entry, exit_, preset, price)
    # stored once, as the curve and the summary read it too
    ledger = keep_table(rules.trade_ledger(orders, preset), f"{scratch_folder(bars.sparkSession, 'rule')}/ledger")
    curve = rules.equity_curve(bars, ledger, preset)
    summary = rules.strategy_summary(curve, ledger, preset)
    return {"positions": positions, "ledger": ledger, "equity": curve, "summary": summary}
