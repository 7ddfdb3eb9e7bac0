"""Parameter search, many-state positions, carried indicators and chunked functions against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketpanel.operators import carry, correlation, custom, indicators, screens, states
from marketpanel.plans import indicators as indicator_jobs, rules as rule_jobs
from marketpanel.plans.common import Inputs
from marketpanel.sources.store import TableStore

D0 = dt.date(2020, 1, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def random_bars(spark, lengths: dict[str, int], seed: int = 1):
    rng, rows = random.Random(seed), []
    for code, length in lengths.items():
        close = 1000
        for n in range(length):
            close = max(1, close + rng.choice([0, 0, rng.randint(-40, 40)]))
            halted = rng.random() < 0.05
            spread = rng.randint(0, 9)
            rows.append((code, day(n), *((0, 0, 0) if halted else (close + spread - 4, close + spread, close - 5)), close, 0 if halted else 7))
    return spark.createDataFrame(rows, "code string, date date, open long, high long, low long, close long, volume long")


def test_many_state_positions_equal_a_loop(spark):
    rng = random.Random(4)
    moves = {"flat": {"long": "a", "short": "b"}, "long": {"flat": "c"}, "short": {"flat": "d", "long": "a"}}
    rows, want = [], {}
    for code, length in {"x": 500, "y": 64, "z": 65, "w": 1}.items():
        state = "flat"
        for n in range(length):
            flags = {k: rng.choice([True, False, False, None]) for k in "abcd"}
            before, state = state, next((to for to, c in moves[state].items() if flags[c]), state)
            rows.append((code, day(n), *flags.values()))
            want[code, day(n)] = (state, state != before)
    frame = spark.createDataFrame(rows, "code string, date date, a boolean, b boolean, c boolean, d boolean")
    conditions = {s: {to: F.col(c) for to, c in m.items()} for s, m in moves.items()}
    got = states.positions(frame.repartition(5), ["flat", "long", "short"], conditions).collect()
    assert {(r.code, r.date): (r.position, r.changed) for r in got} == want


def test_reversal_rule_equals_a_loop(spark, sf_small):
    bars = Inputs(spark, sf_small).bars()
    frame = indicators.bollinger(indicators.rsi(bars)).select("code", "date", "close", "mid", "rsi_zero").toPandas()
    want = {}
    for code, series in frame.sort_values("date").groupby("code"):
        state = "flat"
        for r in list(series.itertuples())[59:]:
            before = state
            if state == "flat":
                state = "long" if r.rsi_zero < 30 else "short" if r.rsi_zero > 70 else state
            elif (state == "long" and r.close > r.mid) or (state == "short" and r.close < r.mid):
                state = "flat"
            want[code, r.date] = (state, state != before)
    got = rule_jobs.long_short_positions(spark, sf_small).collect()
    assert {(r.code, r.date): (r.position, r.changed) for r in got} == want
    assert {s for s, _ in want.values()} == {"flat", "long", "short"}


def test_parameter_search_equals_one_account_per_pair(spark, sf_small):
    split, windows = dt.date(2022, 1, 1), (5, 20, 60)
    bars = Inputs(spark, sf_small).bars().drop("chg").unionByName(random_bars(spark, {"late": 40, "long": 900})).cache()
    got = {r.code: r for r in rule_jobs.search.search_averages(bars, split, windows, 10_000_000.0, 0.00015).collect()}

    def accounts(short, long, early):
        """The library's ledger and summary over one side of the split, with averages over all bars."""
        def build(_):
            marked = rule_jobs.crossover_rule(bars, short, long)
            return marked.where((F.col("date") < F.lit(split)) if early else (F.col("date") >= F.lit(split)))
        side = bars.where((F.col("date") < F.lit(split)) if early else (F.col("date") >= F.lit(split)))
        return {r.code: r for r in custom.evaluate_rule(side, custom.UserRule("t", build))["summary"].collect()}

    pairs = [(5, 20), (5, 60), (20, 60)]
    before, after = ({p: accounts(*p, early) for p in pairs} for early in (True, False))
    codes = {c for c in before[pairs[0]] if c in after[pairs[0]]}
    assert set(got) == codes and "long" in codes and "late" not in codes
    for code in codes:
        best = max(pairs, key=lambda p: (round(before[p][code].final_value), [-n for n in p]))
        row, later = got[code], after[best][code]
        assert (row.short, row.long) == best
        assert row.train_return_pct == pytest.approx(before[best][code].return_pct)
        assert row.test_return_pct == pytest.approx(later.return_pct)
        assert row.buy_hold_pct == pytest.approx(later.buy_hold_return_pct)


def test_later_bars_never_change_the_chosen_pair(spark):
    bars, split = random_bars(spark, {"a": 700, "b": 650}), day(500)
    search = lambda rows: {r.code: (r.short, r.long) for r in rule_jobs.search.search_averages(rows, split, (5, 20, 60), 1e7, 0.0).collect()}
    assert search(bars) == search(bars.where(F.col("date") < F.lit(day(501)))) != {}


def test_carried_indicators_equal_the_whole_history(spark, tmp_path):
    bars = random_bars(spark, {"a": 300, "b": 20, "c": 5}).withColumn("date", F.when(F.col("code") == "c", F.date_add("date", 290)).otherwise(F.col("date")))
    bars = bars.cache()
    whole = indicators.ema(indicators.atr(indicators.macd(indicators.rsi(bars))))
    want = {(r.code, r.date): [r[v] for v in carry.VALUES] for r in whole.collect()}

    def carried(name, cuts):
        store = TableStore(spark, str(tmp_path / name))
        for first, last in cuts:
            part = bars.where((F.col("date") >= F.lit(day(first))) & (F.col("date") < F.lit(day(last))))
            indicator_jobs.add_indicator_days(store, part)
        return {(r.code, r.date): [r[v] for v in carry.VALUES] for r in store.read("indicator_values").collect()}

    for name, cuts in {"one": [(0, 400)], "days": [(0, 290), (290, 291), (291, 292), (291, 292), (292, 400), (280, 400)]}.items():
        got = carried(name, cuts)
        assert got.keys() == want.keys()
        for key, values in want.items():
            assert got[key] == [None if v is None else pytest.approx(v, rel=1e-9, abs=1e-9) for v in values], key


def test_indicator_update_equals_each_indicator(spark, sf_small):
    got = {(r.code, r.date): r for r in indicator_jobs.indicator_daily_update(spark, sf_small, "2026-12-15").collect()}
    for job, names in ((indicator_jobs.rsi, ["rsi_sma", "rsi_zero"]), (indicator_jobs.macd, ["macd", "signal", "histogram"])):
        rows = job(spark, sf_small).where("date >= '2026-12-15'").collect()
        assert len(rows) == len(got) > 0
        assert all(got[r.code, r.date][n] == pytest.approx(r[n]) for r in rows for n in names)


def test_chunks_give_the_values_of_whole_series(spark):
    bars = random_bars(spark, {"a": 400, "b": 7})
    mean = lambda x, n: x.rolling(n).mean()
    whole = custom.apply_series_function(bars, mean, ("close",), "v", (20,)).toPandas()
    for chunk in (7, 50):
        parts = custom.apply_series_function(bars, mean, ("close",), "v", (20,), look_back=19, chunk=chunk)
        got = parts.toPandas().sort_values(["code", "date"], ignore_index=True)
        pd.testing.assert_frame_equal(got, whole.sort_values(["code", "date"], ignore_index=True))


def test_blocked_correlations_equal_numpy(spark):
    rng = np.random.default_rng(2)
    rows, series = [], {}
    for n in range(23):
        values = [None if rng.random() < 0.3 else float(rng.integers(1, 99)) for _ in range(30)]
        series[f"s{n:02}"] = [5.0] * 30 if n == 3 else [None] * 30 if n == 4 else values
    for name, values in series.items():
        rows += [(name, day(k), v) for k, v in enumerate(values) if v is not None or k % 2]
    frame = spark.createDataFrame(rows, "code string, date date, close double")
    filled = pd.DataFrame(series, dtype="float64").bfill().ffill()
    want = filled.corr()
    got = correlation.correlation_pairs(frame, "code", "date", "close", block=4).collect()
    assert len(got) == len({(r.a, r.b) for r in got}) == 23 * 22 // 2
    for r in got:
        assert r.a < r.b
        expected = want.loc[r.a, r.b]
        assert r.r is None if np.isnan(expected) else r.r == pytest.approx(expected, abs=1e-9)
    assert correlation.correlation_pairs(frame.limit(0), "code", "date", "close").count() == 0


def test_account_of_led_stocks(spark):
    bars = [("a", 100, 110, 121), ("b", 50, None, 40), ("c", 0, 10, 10)]
    frame = spark.createDataFrame([(c, day(n), v) for c, *p in bars for n, v in enumerate(p, 1) if v is not None], "code string, date date, close long")
    leaders = spark.createDataFrame(
        [(day(1), "a", "foreign"), (day(1), "b", "foreign"), (day(1), "c", "institution"), (day(2), "a", "foreign"), (day(2), "c", None)],
        "as_of date, code string, leader string",
    )
    index = spark.createDataFrame([(day(0), 200.0), (day(2), None), (day(3), 300.0)], "date date, close double")
    got = screens.equal_parts(frame, leaders, index).orderBy("date").collect()
    assert [(r.date, r.holdings) for r in got] == [(day(1), 0), (day(2), 3), (day(3), 1)]
    assert [r.return_pct for r in got] == pytest.approx([0, 10 / 3, 10])
    assert [r.value for r in got] == pytest.approx([100, 100 + 10 / 3, 1.1 * (100 + 10 / 3)])
    assert [r.index_value for r in got] == pytest.approx([100, 100, 150])


def test_screen_cuts_are_strict(spark):
    """Rows just above and below each cut-off; every value of a row that passes is its report's."""
    big = 200_000_000_000
    report = [
        ("ok", "n1", 0.9, 0.1, "institution", big), ("no leader", "n2", 0.9, 0.1, None, big),
        ("cap at cut", "n3", 0.9, 0.1, "institution", 100_000_000_000), ("cap above", "n4", 0.2, 0.95, "foreign", 100_000_000_001),
        ("power at cut", "n5", 0.9, 0.1, "institution", big), ("no flows", "n6", 0.9, 0.1, "institution", big),
    ]
    frame = spark.createDataFrame(report, "code string, name string, corr_inst double, corr_foreign double, leader string, market_cap long")
    flows = {"ok": big // 500 + 10, "no leader": big, "cap at cut": big, "cap above": 200_000_001, "power at cut": big // 500}
    agent = spark.createDataFrame([(c, D0, v - 3, 1, 1, 1) for c, v in flows.items()], "code string, date date, ts long, sm long, yk long, fr long")
    got = {r.code: r for r in screens.buy_power_screen(frame, agent, D0).collect()}
    assert set(got) == {"ok", "cap above"}
    assert tuple(got["cap above"]) == ("cap above", "n4", pytest.approx(200_000_001 / 100_000_000_001 * 100), 0.2, 0.95, "foreign")
