"""Trading-rule evaluation per code: signals, positions, trade ledgers, equity and summaries.

Signals and idealised positions are window expressions. A position that enters
on one condition and exits on another is a two-state machine; with ``E`` (entry
only), ``X`` (exit only), ``B`` (both) and ``N`` (neither) bars, the state after a
bar is the last one-sided setting, flipped once per ``B`` bar since then. That is
a running ``last`` and a running count, so no sequential scan is needed.

Ledgers whose order size depends on the cash left by earlier trades are a true
recurrence with a floor, so they run as one grouped scan per ``(code, rule)``,
but only over the bars where an entry or exit condition holds; equity curves
and summaries go back to window functions and aggregates.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import safe_div
from marketpanel.operators.series import (
    BAR_NO,
    by_key,
    running,
    trailing_mean,
    trailing_sum,
    with_running_sums,
    with_trailing_extreme,
)

# --------------------------------------------------------------- signals
WARMUP_BARS = 240


def ma_turn_signals(bars: DataFrame, warmup: int = WARMUP_BARS) -> DataFrame:
    """Bars where the 20-bar mean turns up after three falls, on a volume burst and a rising candle.

    The mean's slope ``ma20_t - ma20_(t-1)`` equals ``(close_t - close_(t-20)) / 20``,
    so its sign is taken from integer closes, and ``volume > 2 * vma20`` is tested as
    ``10 * volume > sum of 20 volumes``: no rounding decides a signal.
    """
    w = by_key("code")
    base = with_running_sums(bars, ["close", "volume"])

    def slope(k: int) -> Column:
        return F.lag("close", k).over(w) - F.lag("close", k + 20).over(w)

    out = base.select(
        "code", "date", "open", "high", "close", "volume",
        F.col(BAR_NO).alias("_i"),
        trailing_mean("close", 20).alias("ma20"),
        trailing_mean("volume", 20).alias("vma20"),
        (F.col("close") - F.lag("close", 20).over(w)).alias("_s0"),
        slope(1).alias("_s1"), slope(2).alias("_s2"), slope(3).alias("_s3"),
        trailing_sum("volume", 20).alias("_v20"),
    )
    cond = (
        (F.col("_i") >= warmup + 4)
        & (F.col("_s0") > 0) & (F.col("_s1") < 0) & (F.col("_s2") < 0) & (F.col("_s3") < 0)
        & (F.col("volume") * 10 > F.col("_v20"))
        & (F.col("close") > F.col("open"))
    )
    return out.withColumn("signal", cond)


def forward_high(bars: DataFrame, n: int = 20) -> DataFrame:
    """Highest high over this bar and the next ``n - 1``; NULL when fewer bars follow."""
    return with_trailing_extreme(bars, "high", n, "fwd_high", True, ahead=True, full_only=True)


def signal_outcomes(bars: DataFrame, gain_permille: int = 1033) -> DataFrame:
    """Each turn signal judged 'Success' when ``close * 1.033 < fwd_high`` (integer test)."""
    sig = forward_high(ma_turn_signals(bars)).where(F.col("signal"))
    ok = F.col("close") * gain_permille < F.col("fwd_high") * 1000
    return sig.select(
        "code", "date", "close", "fwd_high",
        F.col("fwd_high").isNotNull().alias("window_complete"),
        F.when(ok, F.lit("Success")).otherwise(F.lit("Fail")).alias("outcome"),
    )


def rsi_rule_signals(rsi_bars: DataFrame, warmup: int = 60, low: float = 30.0, high: float = 70.0) -> DataFrame:
    """'buy' below ``low`` and 'sell' above ``high`` on every bar from the ``warmup``-th."""
    w = by_key("code")
    out = rsi_bars.withColumn("_i", F.row_number().over(w))
    side = F.when(F.col("rsi_zero") < low, F.lit("buy")).when(F.col("rsi_zero") > high, F.lit("sell"))
    return out.withColumn("side", F.when(F.col("_i") >= warmup, side)).drop("_i")


# ------------------------------------------------------------- positions
def flip_positions(df: DataFrame, entry: Column, exit_: Column, key: list[str] | str = "code", order: str = "date") -> DataFrame:
    """Position ('long' or 'flat') after each bar of a flat-start entry/exit rule, and ``changed``.

    Each bar is judged once against the position before it; a bar meeting both
    tests flips the position.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(order)
    both = entry & exit_
    one_sided = F.when(entry & ~exit_, F.lit(1)).when(exit_ & ~entry, F.lit(0))
    out = df.withColumn("_both", F.sum(F.when(both, 1).otherwise(0)).over(running(w)))
    out = out.withColumn(
        "_set", F.last(F.when(one_sided.isNotNull(), F.struct(one_sided.alias("s"), F.col("_both").alias("b"))), True).over(running(w))
    )
    base = F.coalesce(F.col("_set.s"), F.lit(0))
    flips = F.col("_both") - F.coalesce(F.col("_set.b"), F.lit(0))
    state = F.when(flips % 2 == 0, base).otherwise(1 - base)
    out = out.withColumn("_state", state)
    prev = F.coalesce(F.lag("_state", 1).over(w), F.lit(0))
    out = out.withColumn("position", F.when(F.col("_state") == 1, F.lit("long")).otherwise(F.lit("flat")))
    out = out.withColumn("changed", F.col("_state") != prev)
    return out.drop("_both", "_set", "_state")


# --------------------------------------------------------------- ledgers
@dataclass(frozen=True)
class Preset:
    """Account settings of one rule.

    ``mode='exclusive'``: every signal closes the open trade and opens a new one in
    the signal's direction, sized with all equity in whole shares, filled at the
    signal bar's close. ``mode='long_only'``: enter when flat, exit when long,
    filled at the next bar's open; size is ``fixed_size`` shares or
    ``int(cash / size_price)``; an entry whose cost exceeds the cash is rejected.
    """

    rule: str
    cash: float
    commission: float
    mode: str
    fixed_size: int | None = None


RSI_PRESET = Preset("rsi", 100_000_000.0, 0.00015, "exclusive")
BOLLINGER_PRESET = Preset("bollinger", 20_000_000.0, 0.00015, "long_only")
SMA_PRESET = Preset("sma15", 1_000.0, 0.0, "long_only", fixed_size=10)

LEDGER_SCHEMA = (
    "code string, rule string, trade_no int, status string, direction string, signal_date date, "
    "entry_date date, entry_price double, exit_date date, exit_price double, size long, "
    "entry_value double, commission double, gross_pnl double, net_pnl double, return_pct double, "
    "cash_after double"
)


def _exclusive_ledger(pdf: pd.DataFrame, p: Preset) -> list[dict]:
    rows: list[dict] = []
    equity = p.cash
    open_trade: dict | None = None
    for rec in pdf.itertuples(index=False):
        price = float(rec.fill_price)
        if open_trade is not None:
            _close_trade(open_trade, rec.fill_date, price, p)
            equity = open_trade["cash_after"] = equity + open_trade["net_pnl"]
            rows.append(open_trade)
            open_trade = None
        direction = "long" if rec.side == "buy" else "short"
        size = int(math.floor(equity / (price * (1.0 + p.commission)))) if equity > 0 and price > 0 else 0
        base = {
            "code": rec.code, "rule": p.rule, "trade_no": len(rows) + 1, "direction": direction,
            "signal_date": rec.date, "entry_date": rec.fill_date, "entry_price": price, "size": size,
        }
        if size <= 0:
            rows.append({**base, "status": "rejected", "size": 0, "cash_after": equity})
            continue
        open_trade = {**base, "status": "open"}
    if open_trade is not None:
        open_trade["cash_after"] = equity
        open_trade["commission"] = open_trade["entry_price"] * open_trade["size"] * p.commission
        open_trade["entry_value"] = open_trade["entry_price"] * open_trade["size"]
        rows.append(open_trade)
    return rows


def _close_trade(t: dict, exit_date, exit_price: float, p: Preset) -> None:
    sign = 1.0 if t["direction"] == "long" else -1.0
    size = t["size"]
    gross = sign * size * (exit_price - t["entry_price"])
    comm = p.commission * size * (t["entry_price"] + exit_price)
    value = t["entry_price"] * size
    t.update(
        status="closed", exit_date=exit_date, exit_price=exit_price, entry_value=value, commission=comm,
        gross_pnl=gross, net_pnl=gross - comm, return_pct=(gross - comm) / value * 100 if value else None,
    )


def _long_only_ledger(pdf: pd.DataFrame, p: Preset) -> list[dict]:
    rows: list[dict] = []
    cash = p.cash
    holding: dict | None = None
    pending_until = None
    for rec in pdf.itertuples(index=False):
        if rec.fill_date is None or pd.isna(rec.fill_price):
            continue  # the order would fill after the last bar
        if pending_until is not None and rec.date < pending_until:
            continue  # the last order has not filled yet
        price = float(rec.fill_price)
        if holding is None and rec.entry:
            pending_until = rec.fill_date
            if p.fixed_size is not None:
                size = p.fixed_size
            else:
                ref = float(rec.size_price) if not pd.isna(rec.size_price) else 0.0
                size = int(cash / ref) if ref > 0 else 0
            cost = size * price * (1.0 + p.commission)
            base = {
                "code": rec.code, "rule": p.rule, "trade_no": len(rows) + 1, "direction": "long",
                "signal_date": rec.date, "entry_date": rec.fill_date, "entry_price": price, "size": size,
            }
            if size <= 0 or cost > cash:
                rows.append({**base, "status": "rejected", "cash_after": cash})
                continue
            cash -= cost
            holding = {**base, "status": "open"}
        elif holding is not None and rec.exit:
            pending_until = rec.fill_date
            size = holding["size"]
            cash += size * price * (1.0 - p.commission)
            _close_trade(holding, rec.fill_date, price, p)
            holding["cash_after"] = cash
            rows.append(holding)
            holding = None
    if holding is not None:
        holding["cash_after"] = cash
        holding["entry_value"] = holding["entry_price"] * holding["size"]
        holding["commission"] = holding["entry_value"] * p.commission
        rows.append(holding)
    return rows


def _ledger_fn(p: Preset):
    columns = [c.split(" ")[0] for c in LEDGER_SCHEMA.split(", ")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        rows = _exclusive_ledger(pdf, p) if p.mode == "exclusive" else _long_only_ledger(pdf, p)
        out = pd.DataFrame(rows, columns=columns)
        for c in ("trade_no", "size"):
            out[c] = out[c].fillna(0).astype("int64")
        for c in ("signal_date", "entry_date", "exit_date"):
            out[c] = pd.Series([v if isinstance(v, dt.date) else None for v in out[c]], dtype=object)
        for c in ("entry_price", "exit_price", "entry_value", "commission", "gross_pnl", "net_pnl", "return_pct", "cash_after"):
            out[c] = pd.to_numeric(out[c], errors="coerce").astype("float64")
        return out

    return run


def candidate_orders(bars: DataFrame, entry: Column, exit_: Column, p: Preset, size_price: Column | None = None) -> DataFrame:
    """Bars where an order could be placed, with the price and date it would fill at."""
    if p.mode == "exclusive":
        fill_price, fill_date = F.col("close").cast("double"), F.col("date")
    else:
        # The next bar that trades (halted bars have no open), found in the order that the bars have already.
        tradable = (F.col("volume") > 0) & (F.col("open") > 0)
        fill = F.when(tradable, F.struct(F.col("open").cast("double").alias("o"), F.col("date").alias("d")))
        following = F.expr("lead(_fill) IGNORE NULLS OVER (PARTITION BY code ORDER BY date)")
        bars = bars.withColumn("_fill", fill).withColumn("_next", following)
        fill_price, fill_date = F.col("_next.o"), F.col("_next.d")
    out = bars.select(
        "code", "date",
        entry.alias("entry"), exit_.alias("exit"),
        fill_price.alias("fill_price"), fill_date.alias("fill_date"),
        (size_price if size_price is not None else F.lit(None).cast("double")).alias("size_price"),
        F.when(entry, F.lit("buy")).when(exit_, F.lit("sell")).alias("side"),
    )
    return out.where(F.col("entry") | F.col("exit"))


def trade_ledger(orders: DataFrame, p: Preset) -> DataFrame:
    """Run the account of preset ``p`` over each code's candidate orders (one grouped scan per code)."""
    return orders.groupBy("code").applyInPandas(_ledger_fn(p), LEDGER_SCHEMA)


# ---------------------------------------------------------------- equity
def _account_moves(ledger: DataFrame, p: Preset) -> DataFrame:
    """What each fill adds to the account's cash and shares, on its fill date."""
    t = ledger.where(F.col("status") != "rejected")
    sign = F.when(F.col("direction") == "long", 1).otherwise(-1)
    entries = t.select(
        "code", F.col("entry_date").alias("date"),
        (-sign * F.col("size") * F.col("entry_price") - F.col("size") * F.col("entry_price") * p.commission).alias("d_cash"),
        (sign * F.col("size")).alias("d_shares"),
    )
    exits = t.where(F.col("status") == "closed").select(
        "code", F.col("exit_date").alias("date"),
        (sign * F.col("size") * F.col("exit_price") - F.col("size") * F.col("exit_price") * p.commission).alias("d_cash"),
        (-sign * F.col("size")).alias("d_shares"),
    )
    return entries.unionByName(exits)


def equity_curve(bars: DataFrame, ledger: DataFrame, p: Preset) -> DataFrame:
    """Cash plus position value at each bar's close, with running peak and drawdown."""
    return equity_curves(bars, [(ledger, p)])


def equity_curves(bars: DataFrame, accounts: list[tuple[DataFrame, Preset]]) -> DataFrame:
    """The equity curve of every account, one row per bar and account.

    Fills become cash and share deltas on their fill date; running sums over
    the bars give cash and shares held at each close. All accounts are summed
    over the same rows, so the bars are sorted once for any number of them.
    """
    moves = reduce(
        DataFrame.unionByName,
        [_account_moves(ledger, p).withColumn("account", F.lit(i)) for i, (ledger, p) in enumerate(accounts)],
    )
    numbers = range(len(accounts))
    deltas = moves.groupBy("code", "date").agg(
        *[F.sum(F.when(F.col("account") == i, F.col(d))).alias(f"{d}_{i}") for i in numbers for d in ("d_cash", "d_shares")]
    )
    so_far = running(by_key("code"))
    curve = bars.select("code", "date", "close").join(deltas, ["code", "date"], "left")
    held = {}
    for i, (_, p) in enumerate(accounts):
        held[f"cash_{i}"] = p.cash + F.sum(F.coalesce(f"d_cash_{i}", F.lit(0.0))).over(so_far)
        held[f"shares_{i}"] = F.sum(F.coalesce(f"d_shares_{i}", F.lit(0))).over(so_far).cast("long")
    curve = curve.withColumns(held)
    curve = curve.withColumns({f"equity_{i}": F.col(f"cash_{i}") + F.col(f"shares_{i}") * F.col("close") for i in numbers})
    curve = curve.withColumns({f"peak_{i}": F.max(f"equity_{i}").over(so_far) for i in numbers})
    values = ("cash", "shares", "equity", "peak")
    rows = [
        F.struct(F.lit(p.rule).alias("rule"), *[F.col(f"{v}_{i}").alias(v) for v in values]) for i, (_, p) in enumerate(accounts)
    ]
    return curve.select("code", "date", "close", F.inline(F.array(*rows))).select(
        "code", "rule", "date", "close", *values, (safe_div("equity", "peak") - 1).alias("drawdown")
    )


def strategy_summary(curve: DataFrame, ledger: DataFrame, *presets: Preset) -> DataFrame:
    """Per code and rule of ``presets``: start and final value, returns, maximum drawdown, exposure and trade statistics."""
    eq = curve.groupBy("code", "rule").agg(
        F.max_by("equity", "date").alias("final_value"),
        F.min_by("close", "date").alias("_first_close"),
        F.max_by("close", "date").alias("_last_close"),
        F.min("drawdown").alias("max_drawdown"),
        (F.avg(F.when(F.col("shares") != 0, 1.0).otherwise(0.0)) * 100).alias("exposure_pct"),
        F.count(F.lit(1)).alias("bars"),
    )
    closed = F.col("status") == "closed"
    tr = ledger.groupBy("code", "rule").agg(
        F.count_if(F.col("status") != "rejected").alias("trade_count"),
        F.count_if(closed).alias("closed_trades"),
        F.count_if(F.col("status") == "rejected").alias("rejected_orders"),
        F.count_if(closed & (F.col("net_pnl") > 0)).alias("_wins"),
        F.max(F.when(closed, F.col("return_pct"))).alias("best_trade_pct"),
        F.min(F.when(closed, F.col("return_pct"))).alias("worst_trade_pct"),
        F.avg(F.when(closed, F.col("return_pct"))).alias("mean_trade_pct"),
        F.sum(F.when(closed & (F.col("net_pnl") > 0), F.col("net_pnl"))).alias("_gain"),
        F.sum(F.when(closed & (F.col("net_pnl") < 0), -F.col("net_pnl"))).alias("_loss"),
    )
    start = F.coalesce(*[F.when(F.col("rule") == p.rule, F.lit(p.cash)) for p in presets])
    out = eq.join(tr, ["code", "rule"], "left").withColumn("start_value", start)
    return out.select(
        "code", "rule", "start_value", "final_value",
        ((F.col("final_value") / F.col("start_value") - 1) * 100).alias("return_pct"),
        ((safe_div("_last_close", "_first_close") - 1) * 100).alias("buy_hold_return_pct"),
        "max_drawdown", "exposure_pct",
        F.coalesce("trade_count", F.lit(0)).alias("trade_count"),
        F.coalesce("rejected_orders", F.lit(0)).alias("rejected_orders"),
        (safe_div("_wins", "closed_trades") * 100).alias("win_rate_pct"),
        "best_trade_pct", "worst_trade_pct", "mean_trade_pct",
        safe_div("_gain", "_loss").alias("profit_factor"),
    )
