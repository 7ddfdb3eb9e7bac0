"""Operators without a reference query, checked against plain-Python versions on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketpanel.functions.distributions import t_two_sided_p
from marketpanel.operators import indicators, rules, stats
from marketpanel.sources import pages

D0 = dt.date(2000, 1, 3)


def sequential_smoothing(x, alpha, n, seed="mean"):
    out, y, seen, total = [], None, 0, 0.0
    for i, v in enumerate(x, start=1):
        if seed == "zero":
            y = 0.0 if i == 1 else y + alpha * (v - y)
            out.append(y if i >= n else None)
            continue
        if v is not None:
            seen += 1
            total += v
        if seen == n and y is None:
            y = total / n
        elif y is not None:
            y = y + alpha * (v - y)
        out.append(y)
    return out


@pytest.mark.parametrize("alpha, n", [(2 / 3, 2), (2 / 26, 25), (1 / 14, 14), (0.9, 3), (2 / 201, 200)])
def test_chunked_recurrence_matches_sequential(spark, alpha, n):
    rng = random.Random(7)
    lengths = {"a": 4000, "b": 30, "c": 1}
    rows, expect = [], {}
    for code, length in lengths.items():
        x = [float(rng.randint(1000, 90000)) for _ in range(length)]
        rows += [(code, D0 + dt.timedelta(days=i), v) for i, v in enumerate(x)]
        expect[code] = sequential_smoothing(x, alpha, n)
    df = spark.createDataFrame(rows, "code string, date date, x double")
    out = indicators.smooth(df, [indicators.Smoothing("x", "y", alpha, n)]).orderBy("code", "date").collect()
    got: dict[str, list] = {}
    for r in out:
        got.setdefault(r["code"], []).append(r["y"])
    for code in lengths:
        for g, e in zip(got[code], expect[code]):
            if e is None:
                assert g is None
            else:
                assert g == pytest.approx(e, rel=1e-9)


def test_zero_seeded_recurrence(spark):
    x = [None] + [float(v) for v in range(1, 40)]
    rows = [("a", D0 + dt.timedelta(days=i), v) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "code string, date date, x double")
    out = indicators.smooth(df, [indicators.Smoothing("x", "y", 1 / 14, 14, "zero")]).orderBy("date")
    expect = sequential_smoothing([0.0] + x[1:], 1 / 14, 14, "zero")
    for g, e in zip([r["y"] for r in out.collect()], expect):
        assert (g is None and e is None) or g == pytest.approx(e, rel=1e-12)


def sequential_positions(entries, exits):
    state, out = 0, []
    for e, x in zip(entries, exits):
        if state == 0 and e:
            state = 1
        elif state == 1 and x:
            state = 0
        out.append(state)
    return out


def test_flip_positions_match_state_machine(spark):
    rng = random.Random(3)
    rows, expect = [], {}
    for code in ["a", "b", "c"]:
        e = [rng.random() < 0.3 for _ in range(300)]
        x = [rng.random() < 0.3 for _ in range(300)]
        rows += [(code, D0 + dt.timedelta(days=i), ei, xi) for i, (ei, xi) in enumerate(zip(e, x))]
        expect[code] = sequential_positions(e, x)
    df = spark.createDataFrame(rows, "code string, date date, e boolean, x boolean")
    out = rules.flip_positions(df, F.col("e"), F.col("x")).orderBy("code", "date").collect()
    for code in expect:
        got = [1 if r["position"] == "long" else 0 for r in out if r["code"] == code]
        assert got == expect[code]


def test_student_t_p_values():
    assert t_two_sided_p(0.0, 10) == pytest.approx(1.0)
    assert t_two_sided_p(2.228138851964939, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(1.959963984540054, 1e7) == pytest.approx(0.05, abs=1e-5)
    assert t_two_sided_p(12.706204736174705, 1) == pytest.approx(0.05, abs=1e-9)


def test_regression_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(100, 10, 200)
    y = 3 * x + 7 + rng.normal(0, 5, 200)
    rows = [("X", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(x)]
    rows += [("Y", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)]
    df = spark.createDataFrame(rows, "index_code string, trade_date date, close double")
    got = stats.linear_regression(stats.align_pair(df, "index_code", "trade_date", "close", "X", "Y"), "X", "Y").collect()[0]
    slope, intercept = np.polyfit(x, y, 1)
    r = np.corrcoef(x, y)[0, 1]
    resid = y - (slope * x + intercept)
    stderr = math.sqrt((resid @ resid) / (len(x) - 2) / ((x - x.mean()) @ (x - x.mean())))
    assert got["slope"] == pytest.approx(slope, rel=1e-9)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert got["r"] == pytest.approx(r, rel=1e-9)
    assert got["stderr"] == pytest.approx(stderr, rel=1e-7)
    assert got["p_value"] == pytest.approx(t_two_sided_p(slope / stderr, len(x) - 2), rel=1e-6)


def test_long_only_ledger_rejects_unaffordable_entries(spark):
    rows = [("a", D0 + dt.timedelta(days=i), 150, 150, 150, 150, 10) for i in range(3)]
    bars = spark.createDataFrame(rows, "code string, date date, open long, high long, low long, close long, volume long")
    preset = rules.Preset("t", 1000.0, 0.0, "long_only", fixed_size=10)
    orders = rules.candidate_orders(bars, F.lit(True), F.lit(False), preset)
    ledger = rules.trade_ledger(orders, preset).collect()
    assert [r["status"] for r in ledger] == ["rejected", "rejected"]


def test_equity_reconciles_with_ledger(spark, sf_small):
    from marketpanel.plans import rules as rule_jobs

    for rule in rule_jobs.PRESETS:
        acct = rule_jobs.rule_account(spark, sf_small, rule)
        preset = rule_jobs.PRESETS[rule]
        ledger = acct["ledger"].toPandas()
        last = acct["equity"].toPandas().sort_values("date").groupby("code").tail(1).set_index("code")
        for code, g in ledger.groupby("code"):
            closed = g[g.status == "closed"]
            open_ = g[g.status == "open"]
            expected = preset.cash + closed.net_pnl.sum()
            if len(open_):
                t = open_.iloc[0]
                sign = 1 if t.direction == "long" else -1
                expected += sign * t["size"] * (last.loc[code, "close"] - t.entry_price) - t.entry_price * t["size"] * preset.commission
            assert last.loc[code, "equity"] == pytest.approx(expected, rel=1e-9, abs=1e-6)


# Made-up page for the test: spacer rows, an image with alt text and a pager.
PAGE = (
    "<html><body><table><tr><th>날짜</th><th>종가</th><th>전일비</th><th>시가</th><th>고가</th><th>저가</th><th>거래량</th></tr>"
    '<tr><td colspan="7"></td></tr>'
    "<tr><td><span>2024.01.03</span></td><td>1,200</td><td><img alt=\"상승\">10</td><td>1,190</td><td>1,210</td>"
    "<td>1,180</td><td>12,345</td></tr>"
    '<tr><td colspan="7"></td></tr></table>'
    '<table><tr><td><a href="/d?code=000001&amp;page=2">2</a></td><td><a href="/d?code=000001&amp;page=3">3</a></td></tr></table>'
    "</body></html>"
)


def test_page_parsing_and_plan_without_last_page_cell(spark):
    ts = dt.datetime(2024, 1, 4, 18, 0)
    df = spark.createDataFrame(
        [(pages.PAGE_URL + "000001&page=1", "000001", 1, ts, PAGE)],
        "url string, code string, page_no int, fetched_at timestamp_ntz, html string",
    )
    bars = pages.scrape_bars(df).collect()
    assert [(r["date"], r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in bars] == [
        (dt.date(2024, 1, 3), 1190, 1210, 1180, 1200, 12345)
    ]
    plan = pages.page_plan(df).orderBy("page_no").collect()
    assert [(r["page_no"], r["fetched"]) for r in plan] == [(1, True), (2, False), (3, False)]


def _indicator_frame(bars):
    out = indicators.rsi(bars)
    out = indicators.macd(out)
    out = indicators.atr(out)
    out = indicators.ema(out, 25)
    out = indicators.bollinger(out)
    return out.select("code", "date", "rsi_sma", "rsi_zero", "macd", "signal", "atr", "ema", "mid", "lower")


def _same(a, b):
    assert a.count() == b.count()
    cols = a.columns
    pa = a.toPandas().sort_values(["code", "date"]).reset_index(drop=True)
    pb = b.toPandas().sort_values(["code", "date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(pa[cols], pb[cols], check_dtype=False, rtol=1e-9, atol=1e-9)


def test_screen_run_stages(spark, data_root):
    from marketpanel.plans import screens as screen_jobs

    big = f"{data_root}/sf0.1"
    screen = screen_jobs.investor_screen_run(spark, big, report=False, screen=True).toPandas()
    direct = screen_jobs.buy_power_screen(spark, big).toPandas()
    assert len(screen) == len(direct) >= 1
    assert set(screen["stage"]) == {"screen"} and screen["market_cap"].isna().all()
    assert sorted(screen["code"]) == sorted(direct["code"])
    both = screen_jobs.investor_screen_run(spark, big, report=True, screen=True).toPandas()
    assert set(both["stage"]) == {"report"} and both["buy_power"].isna().all()
    assert screen_jobs.investor_screen_run(spark, big, report=False, screen=False).count() == 0


def test_load_run_selects_tasks(spark, sf_small):
    from marketpanel.plans import loads as load_jobs

    only = load_jobs.daily_load_run(spark, sf_small, price=False, investor=False).toPandas()
    assert list(only["task"]) == ["company"] and list(only["table_name"]) == ["company_info"]
    everything = load_jobs.daily_load_run(spark, sf_small, company=False, price=False, investor=False, all_tasks=True)
    assert sorted(r["task"] for r in everything.collect()) == ["company", "investor", "price"]
