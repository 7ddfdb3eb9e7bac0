"""Text deliveries, gaps of stored prices and write outcomes, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketpanel.operators import loads as load_operators
from marketpanel.plans import loads
from marketpanel.plans.common import Inputs
from marketpanel.sources.store import TableStore
from marketpanel.sources.tables import SCHEMAS
from marketpanel.sources.vendor import READER_LAYOUT, conform_bars

GOOD = "2024-01-03 10:00:00,7,000020,2024-01-02,12.345,12.400,12.000,12.345,100,0.0123456"


def test_bad_lines_go_to_quarantine_unchanged(spark, tmp_path):
    bad = [
        GOOD + ",x", GOOD.rsplit(",", 2)[0], GOOD.replace("12.000", "N/A"), GOOD.replace("100", ""), GOOD.replace("12.400", "12.4001"),
        GOOD.replace(",100,", ",1.5,"), GOOD.replace("2024-01-02", "2024-13-02"), GOOD.replace("000020", ""), "", "고장,난,줄",
    ]
    later = GOOD.replace("03 10", "03 11").replace("12.345,100", "13.001,90")
    older = GOOD.replace("03 10", "02 10").replace("12.345,100", "99.000,90")
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.txt").write_text("\n".join([*bad, later, GOOD, GOOD.replace("000020", "00002A")]) + "\n")
    (tmp_path / "older.txt").write_text(older + "\n")
    store = TableStore(spark, str(tmp_path / "store"))
    for path, name in ((tmp_path / "lines", "a"), (tmp_path / "lines", "a"), (tmp_path / "older.txt", "b")):
        stored = loads.load_price_lines(store, "p", str(path), name)
    assert sorted(r.line for r in store.read("p_quarantine").collect()) == sorted(bad)
    assert sorted(map(tuple, stored.collect())) == [
        ("000020", dt.date(2024, 1, 2), 12345, 12400, 12000, 13001, 90, Decimal("1.23456")),
        ("00002A", dt.date(2024, 1, 2), 12345, 12400, 12000, 12345, 100, Decimal("1.23456")),
    ]


def test_prices_with_decimals_are_not_cut(spark):
    schema = "Code string, Date date, Open double, High double, Low double, Close double, Volume double, Change double"
    row = ["000020", dt.date(2024, 1, 2), 10.0, 11.0, 9.0, 10.0, 5.0, 0.01]
    assert conform_bars(spark.createDataFrame([row], schema), READER_LAYOUT).first().close == 10
    row[5] = 10.5
    with pytest.raises(Exception, match="Close has decimals: 10.5"):
        conform_bars(spark.createDataFrame([row], schema), READER_LAYOUT).collect()


def feed_row(code, day, received, run=1, close=10, chg=1.0):
    return (run, dt.datetime(2024, 2, received), code, dt.date(2024, 1, day), 10, 10, 10, close, 5, 50, chg)


def write_feed(spark, folder, rows, listed):
    spark.createDataFrame(rows, SCHEMAS["price_feed"]).write.parquet(f"{folder}/price_feed.parquet")
    listings = [(c, m, n, "s", i, dt.date(2024, 1, d), dt.date(2024, 3, 1)) for c, m, n, i, d in listed]
    spark.createDataFrame(listings, SCHEMAS["listing_snapshots"]).write.parquet(f"{folder}/listing_snapshots.parquet")


def test_gaps_are_filled_once_and_other_rows_stay(spark, tmp_path):
    days = [2, 3, 4, 5, 8]
    rows = [feed_row("A", d, d) for d in days] + [feed_row("B", d, d) for d in (2, 4, 5)] + [feed_row("W", 3, 3)]
    write_feed(spark, str(tmp_path), rows, [("A", "KOSPI", "a", "", 1), ("B", "KOSDAQ", "b", "", 3), ("C", "KOSPI", "c", "", 8), ("W", "KOSPI", "wWR", "", 1)])
    src, store = Inputs(spark, str(tmp_path)), TableStore(spark, str(tmp_path / "store"))
    feed = src.table("price_feed")
    start = feed.where("code = 'A' and day(trade_date) in (2, 5)").withColumn("close", F.lit(99).cast("long"))
    loads.merge_rows(store, loads.replace(loads.PRICES, stored="p"), start)
    report = lambda: sorted((r.code, r.from_date.day, r.to_date.day, r.missing_days, r.loaded_days, r.left_days) for r in loads.fill_price_gaps(store, "p", src).collect())
    assert report() == [("A", 3, 4, 2, 2, 0), ("A", 8, 8, 1, 1, 0), ("B", 3, 8, 4, 2, 2), ("C", 8, 8, 1, 0, 1)]
    assert report() == [("B", 3, 3, 1, 0, 1), ("B", 8, 8, 1, 0, 1), ("C", 8, 8, 1, 0, 1)]
    closes = {(r.code, r.date.day): r.close for r in store.read("p").collect()}
    assert closes == {("A", 2): 99, ("A", 3): 10, ("A", 4): 10, ("A", 5): 99, ("A", 8): 10, ("B", 4): 10, ("B", 5): 10}


def test_outcomes_of_written_rows(spark):
    rows = [
        feed_row("A", 2, 1), feed_row("A", 2, 2, close=None), feed_row("A", 2, 3), feed_row("A", 2, 4, close=11),
        feed_row("A", 2, 5, chg=None), feed_row("B", 2, 1, chg=None),
    ]
    feed = spark.createDataFrame(rows[::-1], SCHEMAS["price_feed"])
    got = load_operators.write_outcomes(feed).orderBy("code", "received_at").collect()
    assert [(r.outcome, r.stays) for r in got] == [
        ("inserted", False), ("dropped", False), ("unchanged", False), ("replaced", True), ("dropped", False), ("dropped", False),
    ]
