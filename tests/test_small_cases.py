"""Hand-sized cases for the series, screen and store operators (rows built here)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpanel.functions.columns import is_digits, safe_corr
from marketpanel.operators import indicators, loads, rules, screens, series
from marketpanel.sources.store import TableStore

D0 = dt.date(2024, 1, 1)
CLOSES = [100, 110, 99, 99, 121]


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def bars_of(spark, closes, code="000001", highs=None):
    highs = highs or closes
    rows = [(code, day(i), c, h, c, c, 10) for i, (c, h) in enumerate(zip(closes, highs))]
    return spark.createDataFrame(rows, "code string, date date, open long, high long, low long, close long, volume long")


def column(df, name, order="date"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


def approx(values, expected):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, rel=1e-4, abs=1e-9)


def test_daily_and_cumulative_return(spark):
    out = series.with_returns(bars_of(spark, CLOSES))
    approx(column(out, "daily_return"), [None, 10, -10, 0, 22.2222])
    approx(column(out, "cum_return"), [None, 10, 0, 0, 22.2222])


def test_moving_average_needs_full_window(spark):
    out = bars_of(spark, CLOSES).withColumn("m", series.sma("close", 3, series.by_key()))
    approx(column(out, "m"), [None, None, 103, 102.6667, 106.3333])


def test_drawdown_partial_windows(spark):
    out = series.with_drawdown(bars_of(spark, CLOSES), "close", n=3)
    approx(column(out, "drawdown"), [0, 0, -0.1, -0.1, 0])


def test_forward_high_needs_full_window(spark):
    out = rules.forward_high(bars_of(spark, CLOSES), n=3)
    assert column(out, "fwd_high") == [110, 110, 121, None, None]


def test_running_sum_keeps_gaps(spark):
    df = spark.createDataFrame([("a", day(0), 1), ("a", day(1), None), ("a", day(2), 2)], "code string, date date, x long")
    out = df.withColumn("s", series.running_sum_skip_null("x", series.by_key()))
    assert column(out, "s") == [1, None, 3]


def test_fill_gaps_backward_then_forward(spark):
    vals = [None, 1.0, None, 3.0, None]
    df = spark.createDataFrame([("a", day(i), v) for i, v in enumerate(vals)], "code string, date date, x double")
    out = df.withColumn("f", series.fill_gaps("x", "code", "date"))
    assert column(out, "f") == [1.0, 1.0, 3.0, 3.0, 3.0]


def test_ema_seeded_with_mean(spark):
    out = indicators.ema(bars_of(spark, [2, 4, 6, 8]), n=3)
    approx(column(out, "ema"), [None, None, 4, 6])


def test_buy_power_example():
    assert 8_734_152_300 / 1_882_018_380_000 * 100 == pytest.approx(0.464084, abs=1e-6)


def test_leader_label(spark):
    df = spark.createDataFrame(
        [(0, 0.9, 0.85), (1, 0.1, 0.81), (2, 0.9, 0.9), (3, 0.8, 0.1)], "i int, corr_inst double, corr_foreign double"
    )
    out = df.withColumn("leader", screens.leader_label())
    assert column(out, "leader", "i") == ["institution", "foreign", None, None]


def test_correlation_of_constant_or_single_series_is_null(spark):
    df = spark.createDataFrame(
        [("a", 5.0, 1.0), ("a", 5.0, 2.0), ("a", 5.0, 3.0), ("b", 1.0, 2.0)], "code string, x double, y double"
    )
    out = {r["code"]: r["r"] for r in df.groupBy("code").agg(safe_corr("x", "y").alias("r")).collect()}
    assert out == {"a": None, "b": None}


def test_running_sums_restart_per_code(spark):
    rows = [("b", day(1), 5), ("a", day(1), 1), ("b", day(0), 7), ("a", day(0), 2)]
    df = spark.createDataFrame(rows, "code string, date date, x long").repartition(3)
    out = df.withColumn("s", F.sum("x").over(series.running(series.by_key())))
    got = {(r["code"], r["date"]): r["s"] for r in out.collect()}
    assert got == {("a", day(0)): 2, ("a", day(1)): 3, ("b", day(0)): 7, ("b", day(1)): 12}


def test_trailing_months_bounds(spark):
    df = spark.createDataFrame([(dt.date(2023, 2, 28),), (dt.date(2023, 3, 1),), (dt.date(2023, 6, 30),)], "date date")
    kept = [r[0] for r in screens.trailing_months(df, dt.date(2023, 6, 30)).orderBy("date").collect()]
    assert kept == [dt.date(2023, 3, 1), dt.date(2023, 6, 30)]


def test_numeric_codes(spark):
    df = spark.createDataFrame([("000020",), ("00088K",), ("",)], "code string")
    assert [r[0] for r in df.where(is_digits("code")).collect()] == ["000020"]


def test_positions_flip_on_bars_meeting_both_tests(spark):
    df = spark.createDataFrame([("a", day(i), True, True) for i in range(3)], "code string, date date, e boolean, x boolean")
    out = rules.flip_positions(df, F.col("e"), F.col("x"))
    assert column(out, "position") == ["long", "flat", "long"]
    assert column(out, "changed") == [True, True, True]


def test_load_start_date_defaults_when_empty(spark):
    empty = spark.createDataFrame([], "code string, date date")
    assert empty.transform(loads.load_start_date).collect()[0][0] == dt.date(2022, 1, 1)


def test_upsert_last_write_wins_and_repeats_safely(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    schema = "k string, v long, seq long"
    store.upsert("t", spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], schema), ["k"], ["seq"])
    batch = spark.createDataFrame([("b", 3, 2), ("b", 4, 3), ("c", 5, 2)], schema)
    for _ in range(2):
        store.upsert("t", batch, ["k"], ["seq"])
        got = {r["k"]: r["v"] for r in store.read("t").collect()}
        assert got == {"a": 1, "b": 4, "c": 5}


def test_replace_from_date(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    schema = "code string, date date, v long"
    store.overwrite("t", spark.createDataFrame([("a", day(i), i) for i in (1, 2, 3)], schema))
    start = spark.createDataFrame([("a", day(2))], "code string, from_date date")
    store.replace_from("t", spark.createDataFrame([("a", day(2), 20)], schema), "code", "date", start)
    got = sorted((r["date"], r["v"]) for r in store.read("t").collect())
    assert got == [(day(1), 1), (day(2), 20)]


def test_investor_pivot_skips_incomplete_days(spark):
    labels = [label for _, label in loads.INVESTOR_COLUMNS]
    ts = dt.datetime(2024, 1, 2, 19, 0)
    later = dt.datetime(2024, 1, 3, 19, 0)
    rows = [("a", day(0), lab, 0, 0, i, ts) for i, lab in enumerate(labels)]
    rows.append(("a", day(0), labels[0], 0, 0, 99, later))  # a later delivery replaces the first label
    rows += [("b", day(0), lab, 0, 0, 1, ts) for lab in labels[:-1]]  # one label missing
    df = spark.createDataFrame(rows, "code string, trade_date date, investor string, sell_value long, buy_value long, net_buy long, received_at timestamp_ntz")
    out = loads.pivot_investors(df).collect()
    assert len(out) == 1 and out[0]["code"] == "a" and out[0]["kt"] == 99 and out[0]["tot"] == 11


def test_vendor_layouts_conform_to_bars(spark):
    from marketpanel.sources import vendor

    krx = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 100, 110, 90, 105, 1000, 105000, 5.0)],
        "`날짜` date, `시가` long, `고가` long, `저가` long, `종가` long, `거래량` long, `거래대금` long, `등락률` double",
    )
    reader = spark.createDataFrame(
        [("20240102", "000020", 100.0, 110.0, 90.0, 105.0, 1000.0, 0.05), ("20231229", "000020", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0)],
        "Date string, Code string, Open double, High double, Low double, Close double, Volume double, Change double",
    )
    layout = vendor.BarLayout("reader", vendor.READER_LAYOUT.columns, "fraction", "yyyyMMdd")
    a = vendor.conform_bars(krx, vendor.KRX_LAYOUT, code="000020").collect()[0]
    b = vendor.conform_bars(reader, layout, from_date=dt.date(2024, 1, 1)).collect()
    assert len(b) == 1
    assert (a["code"], a["date"], a["close"], a["chg"]) == ("000020", dt.date(2024, 1, 2), 105, 5.0)
    assert (b[0]["code"], b[0]["date"], b[0]["close"]) == ("000020", dt.date(2024, 1, 2), 105)
    assert b[0]["chg"] == pytest.approx(5.0)
    both = vendor.union_batches(vendor.conform_bars(krx, vendor.KRX_LAYOUT, code="000020"), reader.limit(0).selectExpr("Code AS code"))
    assert both.count() == 1


def test_dates_parse_strictly_and_format(spark):
    from marketpanel.sources import vendor

    df = spark.createDataFrame([("20240131",), ("2024-13-01",)], "s string")
    lenient = [r[0] for r in df.select(vendor.parse_dates("s", "yyyyMMdd", strict=False)).collect()]
    assert lenient == [dt.date(2024, 1, 31), None]
    with pytest.raises(Exception):
        df.select(vendor.parse_dates("s", "yyyyMMdd")).collect()
    out = spark.createDataFrame([(dt.date(2024, 1, 31),)], "d date").select(vendor.format_dates("d"), vendor.format_dates("d", "yyyy-MM-dd"))
    assert tuple(out.collect()[0]) == ("20240131", "2024-01-31")


def test_cast_ohlcv_raises_on_bad_text(spark):
    from marketpanel.sources import vendor

    df = spark.createDataFrame([("1,000",)], "open string")
    with pytest.raises(Exception):
        vendor.cast_ohlcv(df, ("open",)).collect()


def test_head_tail_and_yearly_bars(spark):
    out = series.head_tail(bars_of(spark, CLOSES), 2, last=True)
    assert sorted(column(out, "close")) == [99, 121]
    yearly = series.monthly_bars(bars_of(spark, CLOSES), "year").collect()[0]
    assert (yearly["open"], yearly["high"], yearly["close"], yearly["bar_count"]) == (100, 121, 121, 5)


def test_scan_table_pushes_filters(spark, sf_small):
    from marketpanel.sources.tables import scan_table

    df = scan_table(spark, sf_small, "price_feed", ["code", "trade_date", "close"], ["000005"], (dt.date(2026, 12, 1), None))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "trade_date" in plan
    assert {r[0] for r in df.select("code").distinct().collect()} == {"000005"}
    assert df.columns == ["code", "trade_date", "close"]


def test_lag_difference_and_date_order(spark):
    bars = bars_of(spark, CLOSES).unionByName(bars_of(spark, [5, 7], code="000000"))
    out = bars.withColumn("d", series.lag_diff("close", 1, series.by_key()))
    rows = series.sort_by_date(out).collect()
    assert [(r["code"], r["d"]) for r in rows] == [
        ("000000", None), ("000000", 2), ("000001", None), ("000001", 10), ("000001", -11), ("000001", 0), ("000001", 22)
    ]
    newest_first = series.sort_by_date(out, descending=True).collect()
    assert newest_first[0]["close"] == 7 and newest_first[2]["close"] == 121
