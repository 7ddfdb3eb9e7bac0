"""Loads into stored tables: files in any split and order, base dates, concurrent writers, reloads."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from marketpanel.operators import indicators, rules
from marketpanel.plans import landed, loads, screens
from marketpanel.plans.common import Inputs
from marketpanel.plans.stores import store_for
from marketpanel.sources.store import TableStore
from marketpanel.streaming import loaders

DAY = dt.date(2024, 1, 1)


@pytest.fixture()
def fresh_store(spark, tmp_path):
    previous = spark.conf.get("spark.marketpanel.store")
    spark.conf.set("spark.marketpanel.store", str(tmp_path / "store"))
    yield
    spark.conf.set("spark.marketpanel.store", previous)


@pytest.fixture()
def split_feed(spark, sf_small, tmp_path):
    """The small feed's rows dealt at random over three files, so that runs cross them."""
    feed = Inputs(spark, sf_small).table("price_feed")
    feed.withColumn("part", F.floor(F.rand(3) * 3)).repartition(1).write.partitionBy("part").parquet(str(tmp_path / "parts"))
    return sorted((tmp_path / "parts").glob("part=*/*.parquet")), feed


def same(a, b):
    return a.count() == b.count() > 0 and a.exceptAll(b).count() == 0


def test_files_streamed_one_by_one_equal_one_load(spark, sf_small, tmp_path, fresh_store, split_feed):
    landing = tmp_path / "landing" / "price_feed.parquet"
    landing.mkdir(parents=True)
    for k, file in enumerate(split_feed[0]):
        shutil.copyfile(file, landing / f"{k}.parquet")
    streamed = loaders.price_feed_stream_upsert(spark, str(landing.parent))
    assert same(streamed, Inputs(spark, sf_small).bars())


@pytest.mark.parametrize("files_per_batch, merges", [(None, 1), (1, 3)])
@pytest.mark.parametrize(
    "name, stream, stored, columns, sql",
    [
        ("price_feed", loaders.stream_price_feed, "daily_price", loads.BAR_COLUMNS, loads.DAILY_PRICE_LOAD_SQL),
        ("investor_flows", loaders.stream_investor_flows, "daily_agent", loads.AGENT_COLUMNS, loads.INVESTOR_FLOW_LOAD_SQL),
    ],
)
def test_a_backlog_of_files_is_merged_once(
    spark, sf_small, tmp_path, monkeypatch, name, stream, stored, columns, sql, files_per_batch, merges
):
    Inputs(spark, sf_small).table(name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    merged = []
    merge_rows = loaders.merge_rows
    monkeypatch.setattr(loaders, "merge_rows", lambda *args: merged.append(1) or merge_rows(*args))
    store = TableStore(spark, str(tmp_path / "store"))
    stream(spark, loaders.landed_files(str(tmp_path), name), store, files_per_batch)
    assert len(merged) == merges
    assert assert_same_rows(store.read(stored).select(*columns), sql, sf_small)


def test_a_merge_shuffles_deliveries_once(spark, sf_small, tmp_path, monkeypatch):
    plans = []
    merge = TableStore.merge

    def planned(store, name, merged, *args, **kwargs):
        rows = merged(store.read(name) if store.exists(name) else None)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        merge(store, name, merged, *args, **kwargs)

    monkeypatch.setattr(TableStore, "merge", planned)
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        loads.load_daily_price(store, Inputs(spark, sf_small).table("price_feed"))
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]


def test_stored_deliveries_are_moved_and_sorted_once(spark, sf_small, tmp_path, monkeypatch):
    plans = []
    frame = type(spark.range(1))
    sort = frame.sortWithinPartitions

    def planned(rows, *columns):
        plans.append(sort(rows, *columns)._jdf.queryExecution().executedPlan().toString())
        return sort(rows, *columns)

    monkeypatch.setattr(frame, "sortWithinPartitions", planned)
    landed.merge_rows(TableStore(spark, str(tmp_path / "store")), landed.PRICES, Inputs(spark, sf_small).table("price_feed"))
    assert [(plan.count("Exchange "), plan.count("Sort [")) for plan in plans] == [(1, 1)]


def test_files_landing_between_loads_equal_one_load(spark, sf_small, tmp_path, fresh_store, split_feed):
    landing = tmp_path / "landing" / "price_feed.parquet"
    landing.mkdir(parents=True)
    for k, file in enumerate(split_feed[0]):
        shutil.copyfile(file, landing / f"{k}.parquet")
        loaded = loads.daily_price_load(spark, str(landing.parent))
    assert same(loaded, Inputs(spark, sf_small).bars())


@pytest.mark.parametrize("name, load", [("price_feed", loads.daily_price_load), ("investor_flows", loads.investor_flow_load)])
def test_files_that_land_late_with_older_times_are_loaded(spark, sf_small, tmp_path, fresh_store, name, load):
    landing = tmp_path / "landing" / f"{name}.parquet"
    rows = Inputs(spark, sf_small).table(name)
    for part in ("trade_date >= '2026-07-01'", "trade_date < '2026-07-01'"):
        first = set(landing.glob("*.parquet"))
        rows.where(part).coalesce(1).write.mode("append").parquet(str(landing))
        for file in set(landing.glob("*.parquet")) - first if first else ():
            os.utime(file, (1_700_000_000, 1_700_000_000))
        loaded = load(spark, str(landing.parent))
    sql = loads.DAILY_PRICE_LOAD_SQL if name == "price_feed" else loads.INVESTOR_FLOW_LOAD_SQL
    assert assert_same_rows(loaded, sql, sf_small)


def prices_of_some_runs(spark, folder):
    feed = Inputs(spark, folder).table("price_feed")
    loads.load_daily_price(store_for(spark, folder), feed.where("run_id % 3 = 1"))


@pytest.mark.parametrize(
    "name, load, stream, sql",
    [
        ("price_feed", loads.daily_price_load, loaders.price_feed_stream_upsert, loads.DAILY_PRICE_LOAD_SQL),
        ("investor_flows", loads.investor_flow_load, loaders.investor_flow_stream_pivot, loads.INVESTOR_FLOW_LOAD_SQL),
    ],
)
def test_no_order_of_loads_loses_rows(spark, sf_small, tmp_path, fresh_store, name, load, stream, sql):
    """Streams, loads of some runs, earlier base dates and late files in turn: a last load or stream has all rows."""
    folder = str(tmp_path / "landing")
    parts = Inputs(spark, sf_small).table(name).withColumn("part", F.floor(F.rand(5) * 4)).cache()
    Inputs(spark, sf_small).table("listing_snapshots").write.parquet(f"{folder}/listing_snapshots.parquet")
    flags = {"company": False, "price": name == "price_feed", "investor": name != "price_feed"}
    base = lambda day: loads.daily_load_run(spark, folder, day, **flags)
    some_runs = [lambda: prices_of_some_runs(spark, folder)] if flags["price"] else []
    steps = [
        [lambda: stream(spark, folder), lambda: base("2026-10-30")],
        [*some_runs, lambda: stream(spark, folder), lambda: base("2026-12-01"), lambda: base("2026-06-30")],
        [lambda: load(spark, folder), lambda: base("2026-11-30")],
        [*some_runs, lambda: base("2026-12-10")],
    ]
    for part, actions in enumerate(steps):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        for action in actions:
            action()
    assert assert_same_rows(stream(spark, folder), sql, sf_small)
    base("2026-12-10")
    assert assert_same_rows(load(spark, folder), sql, sf_small)


def test_a_load_reads_new_files_and_recent_rows_only(spark, sf_small, tmp_path, fresh_store):
    folder = str(tmp_path / "landing")
    feed = Inputs(spark, sf_small).table("price_feed")
    old, new = feed.where("trade_date < '2026-12-01'"), feed.where("trade_date >= '2026-12-01'")
    old.coalesce(1).write.parquet(f"{folder}/price_feed.parquet")
    loads.daily_price_load(spark, folder)
    new.coalesce(1).write.mode("append").parquet(f"{folder}/price_feed.parquet")
    src, store = Inputs(spark, folder), store_for(spark, folder)
    files = landed.file_list(spark, f"{folder}/price_feed.parquet")
    taken = landed.rows_to_load(store, landed.PRICES, src, files)
    last = old.agg(F.max("trade_date")).first()[0]
    assert taken.count() == 2 * new.count() + old.where(F.col("trade_date") == last).count()
    assert taken.distinct().count() < feed.count() / 10


def test_a_read_of_one_code_skips_row_groups(spark, tmp_path):
    rows = spark.range(400_000).selectExpr("cast(id % 400 as string) code", "date'2024-01-01' date", "id v", "'2024-01' month")
    spark.sparkContext._jsc.hadoopConfiguration().set("parquet.block.size", "65536")
    store = TableStore(spark, str(tmp_path / "store"))
    try:
        store.merge("t", lambda _: rows, ["month"], [], sort_by=["code"])
    finally:
        spark.sparkContext._jsc.hadoopConfiguration().unset("parquet.block.size")
    one = store.read("t").where("code = '77'")
    assert len(one.collect()) == 1000
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 1000 <= scan.metrics().apply("numOutputRows").value() < 100_000


def test_streams_from_an_empty_store(spark, sf_small, fresh_store):
    assert assert_same_rows(loaders.investor_flow_stream_pivot(spark, sf_small), loads.INVESTOR_FLOW_LOAD_SQL, sf_small)


def test_load_run_for_an_earlier_base_date(spark, sf_small, fresh_store):
    sizes = lambda day: {r.task: r.row_count for r in loads.daily_load_run(spark, sf_small, day).collect()}
    early = sizes("2026-06-30")
    late = sizes("2026-12-30")
    assert early["price"] < late["price"] and early["investor"] < late["investor"]
    assert early["price"] == Inputs(spark, sf_small).bars().where("date <= '2026-06-30'").count()
    assert sizes("2026-06-30") == early and sizes("2026-12-30") == late


def test_a_commit_between_read_and_publish_is_kept(spark, tmp_path):
    schema = "k string, v long"
    one, two = (TableStore(spark, str(tmp_path / "store")) for _ in range(2))
    one.upsert("t", spark.createDataFrame([("a", 1)], schema), ["k"], ["v"])
    write, calls = one._write_version, []

    def interrupted(*args):
        if not calls:
            calls.append(1)
            two.upsert("t", spark.createDataFrame([("b", 2)], schema), ["k"], ["v"])
        return write(*args)

    one._write_version = interrupted
    one.upsert("t", spark.createDataFrame([("c", 3)], schema), ["k"], ["v"])
    assert sorted(map(tuple, two.read("t").collect())) == [("a", 1), ("b", 2), ("c", 3)]


def test_watch_reload_repeats(spark, sf_small, fresh_store):
    first = loads.watch_history_reload(spark, sf_small).collect()
    assert assert_same_rows(loads.watch_history_reload(spark, sf_small), loads.WATCH_HISTORY_RELOAD_SQL, sf_small) == len(first)


def test_rsi_keeps_its_value_while_prices_stand_still(spark):
    closes = [100 + (k * 7) % 13 for k in range(100)] + [104] * 2400
    rows = [("a", DAY + dt.timedelta(days=k), c) for k, c in enumerate(closes)]
    got = indicators.rsi(spark.createDataFrame(rows, "code string, date date, close long")).orderBy("date").collect()
    moves = [b - a for a, b in zip(closes, closes[1:])]
    gains, losses = [max(m, 0) for m in moves], [max(-m, 0) for m in moves]
    g, l, g0, l0 = sum(gains[:14]) / 14, sum(losses[:14]) / 14, 0.0, 0.0
    rsi = lambda g, l: 100.0 if l == 0 else 100 - 100 / (1 + g / l)
    for k in range(1, len(closes)):
        g0, l0 = g0 + (gains[k - 1] - g0) / 14, l0 + (losses[k - 1] - l0) / 14
        if k > 14:
            g, l = g + (gains[k - 1] - g) / 14, l + (losses[k - 1] - l) / 14
        assert got[k].rsi_sma == (pytest.approx(rsi(g, l)) if k >= 14 else None)
        assert got[k].rsi_zero == (pytest.approx(rsi(g0, l0)) if k >= 13 else None)


def test_no_order_is_sent_while_one_waits_for_its_fill(spark):
    # halted on days 1 to 3: the entry of day 0 fills on day 4, so the exits before it don't count
    rows = [("a", DAY + dt.timedelta(days=k), *([0] * 3 if 1 <= k <= 3 else [10] * 3), 10, 0 if 1 <= k <= 3 else 5) for k in range(8)]
    bars = spark.createDataFrame(rows, "code string, date date, open long, high long, low long, close long, volume long")
    preset = rules.Preset("t", 1000.0, 0.001, "long_only", fixed_size=10)
    day = lambda k: F.col("date") == F.lit(DAY + dt.timedelta(days=k))
    ledger = rules.trade_ledger(rules.candidate_orders(bars, day(0), day(2) | day(5), preset), preset).collect()
    assert [(r.status, (r.entry_date - DAY).days, (r.exit_date - DAY).days) for r in ledger] == [("closed", 4, 6)]


def test_report_history_runs_on_its_dates_only(spark, sf_small, fresh_store):
    history = screens.leader_report_history(spark, sf_small, days=3)
    assert history.select("as_of").distinct().count() == 3
