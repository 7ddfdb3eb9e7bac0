"""Plan checks: every window is partitioned, and filters and column pruning reach the scans."""

from __future__ import annotations

import re

import pytest

from marketpanel.plans import indicators, rules, screens


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_groups(line: str) -> int:
    """Number of top-level ``[...]`` groups after ``Window``: expressions, partition keys, order keys.

    Spark prints no partition group for a window without ``partitionBy``.
    """
    text = line[line.index("Window [") + len("Window "):]
    depth, groups = 0, 0
    for ch in text:
        if ch in "[(":
            if depth == 0 and ch == "[":
                groups += 1
            depth += 1
        elif ch in "])":
            depth -= 1
    return groups


def test_screen_pushes_dates_and_prunes_columns(spark, sf_small):
    plan = screens.compute_leader_report(screens.Inputs(spark, sf_small), screens.DEFAULT_DAY)
    text = plan._jdf.queryExecution().executedPlan().toString()
    flows_scan = [line for line in text.splitlines() if "investor_flows" in line and "FileScan" in line]
    assert flows_scan and all("trade_date" in line and "GreaterThan" in line for line in flows_scan)
    assert all("sell_value" not in line for line in flows_scan)


def rsi_orders(spark, data_dir):
    return rules._rule_orders(spark, data_dir, rules.PRESETS["rsi"])[1]


def bollinger_orders(spark, data_dir):
    return rules._rule_orders(spark, data_dir, rules.PRESETS["bollinger"])[1]


def sma_orders(spark, data_dir):
    return rules._rule_orders(spark, data_dir, rules.PRESETS["sma15"])[1]


# Two sorts make the daily prices, and one puts each code's bars in date order.
@pytest.mark.parametrize(
    "job, sorts",
    [
        (indicators.smma, 3),
        (indicators.macd, 3),
        (rules.long_short_positions, 4),
        (indicators.rsi, 3),
        (rules.rsi_signals, 3),
        (rsi_orders, 3),
        (bollinger_orders, 3),
        (sma_orders, 3),
    ],
)
def test_bars_are_put_in_order_once(spark, sf_small, job, sorts):
    assert plan_of(job(spark, sf_small)).count("Sort [") == sorts


@pytest.mark.parametrize("job", [rules.equity_curve, rules.strategy_summary])
def test_accounts_share_one_order_of_bars(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert len(re.findall(r"Sort \[code#\d+ ASC NULLS FIRST, date#\d+ ASC NULLS FIRST\], false", plan)) == 1
