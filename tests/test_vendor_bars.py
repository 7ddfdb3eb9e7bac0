"""Merging two vendors' bars and planning a backfill, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from marketpanel.operators.loads import merge_vendor_bars, missing_ranges

BAR = "code string, date date, open long, high long, low long, close long, volume long"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_pages_fill_only_missing_days(spark):
    feed = spark.createDataFrame([("A", day(2), 1, 1, 1, 100, 5, 7.0), ("A", day(4), 1, 1, 1, 0, 5, 8.0)], BAR + ", chg double")
    pages = spark.createDataFrame(
        [
            ("A", day(1), 1, 1, 1, 50, 5),
            ("A", day(2), 1, 1, 1, 999, 5),
            ("A", day(3), 1, 1, 1, 110, 5),
            ("A", day(5), 1, 1, 1, 10, 5),
            ("A", day(6), None, 1, 1, 10, 5),
        ],
        BAR,
    )
    rows = merge_vendor_bars(feed, pages).orderBy("date").collect()
    assert [(r.date.day, r.close, r.source) for r in rows] == [
        (1, 50, "page"), (2, 100, "feed"), (3, 110, "page"), (4, 0, "feed"), (5, 10, "page"),
    ]
    changes = [r.chg for r in rows]
    assert changes[:2] == [0.0, 7.0] and round(changes[2], 9) == 10.0 and changes[3:] == [8.0, None]


def test_missing_ranges_span_days_without_trading(spark):
    full = [("A", day(n)) for n in (1, 2, 5, 8, 9)]
    bars = spark.createDataFrame(full + [("B", day(1)), ("B", day(5))], "code string, date date")
    listed = spark.createDataFrame(
        [("A", day(1)), ("B", day(2)), ("C", day(6)), ("D", day(10))], "code string, listing_date date"
    )
    found = {(r.code, r.from_date.day, r.to_date.day, r.missing_days) for r in missing_ranges(bars, listed).collect()}
    assert found == {("B", 2, 2, 1), ("B", 8, 9, 2), ("C", 8, 9, 2)}
    assert missing_ranges(bars.limit(0), listed).count() == 0
