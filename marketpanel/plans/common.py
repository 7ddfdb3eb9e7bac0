"""Shared inputs of the jobs: landed tables and the keyed tables derived from them.

Each job takes ``(spark, data_dir)``: the folder holding the landed Parquet
tables. The derived tables are lazy DataFrames; Catalyst pushes each job's own
date and code filters through them down to the Parquet scans.

The ``*_SQL`` constants state the same derived tables in plain SQL over views
named like the landed tables; the jobs' reference queries build on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import loads
from marketpanel.sources.tables import read_table

DEFAULT_DAY = dt.date(2026, 12, 30)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


class Inputs:
    """Landed tables of one data folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def bars(self) -> DataFrame:
        """Bars: the daily price table, one row per ``(code, date)``.

        By default Bars are derived from the landed feed, so a job's result depends
        on the landed files alone. With ``spark.marketpanel.bars=stored`` jobs read
        the stored ``daily_price`` table kept up to date by the loads instead, which
        saves re-reducing the whole feed in every job.
        """
        if self.spark.conf.get("spark.marketpanel.bars", "feed") == "stored":
            from marketpanel.plans.stores import store_for

            store = store_for(self.spark, self.data_dir)
            if store.exists("daily_price"):
                return store.read("daily_price").select("code", "date", *loads.BAR_VALUES)
        return loads.latest_bar_per_key(self.table("price_feed"))

    def bars_double(self) -> DataFrame:
        return loads.bars_with_double_chg(self.bars())

    def company_info(self, base_date: dt.date = DEFAULT_DAY) -> DataFrame:
        return loads.company_info(self.table("listing_snapshots"), base_date)

    def latest_flows(self) -> DataFrame:
        return loads.latest_flows(self.table("investor_flows"))

    def agent(self) -> DataFrame:
        """daily_agent: twelve net-purchase columns per complete code-day."""
        return loads.pivot_investors(self.table("investor_flows"))


# Bars in SQL: complete deliveries, last one per (code, trade_date) wins.
def bars_sql(source: str = "price_feed") -> str:
    return BARS_SQL.replace("FROM price_feed", f"FROM {source}")


BARS_SQL = """
SELECT code, trade_date AS date, open, high, low, close, volume, CAST(chg AS DECIMAL(20,5)) AS chg
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY code, trade_date
    ORDER BY received_at DESC, run_id DESC, volume DESC, traded_value DESC NULLS LAST,
             open DESC, high DESC, low DESC, close DESC, chg DESC) AS rn
  FROM price_feed
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND chg IS NOT NULL
) WHERE rn = 1
"""

# Latest delivery per (code, trade_date, investor).
LATEST_FLOWS_SQL = """
SELECT code, trade_date, investor, sell_value, buy_value, net_buy, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY code, trade_date, investor ORDER BY received_at DESC) AS rn
  FROM investor_flows
) WHERE rn = 1
"""

AGENT_SQL = f"""
SELECT * FROM (
  SELECT code, trade_date AS date,
    max(CASE WHEN investor = '금융투자' THEN net_buy END) AS kt,
    max(CASE WHEN investor = '보험' THEN net_buy END) AS bh,
    max(CASE WHEN investor = '투신' THEN net_buy END) AS ts,
    max(CASE WHEN investor = '사모' THEN net_buy END) AS sm,
    max(CASE WHEN investor = '은행' THEN net_buy END) AS bk,
    max(CASE WHEN investor = '기타금융' THEN net_buy END) AS ek,
    max(CASE WHEN investor = '연기금 등' THEN net_buy END) AS yk,
    max(CASE WHEN investor = '기타법인' THEN net_buy END) AS eb,
    max(CASE WHEN investor = '개인' THEN net_buy END) AS pe,
    max(CASE WHEN investor = '외국인' THEN net_buy END) AS fr,
    max(CASE WHEN investor = '기타외국인' THEN net_buy END) AS ef,
    max(CASE WHEN investor = '전체' THEN net_buy END) AS tot
  FROM ({LATEST_FLOWS_SQL}) GROUP BY code, trade_date
) WHERE kt IS NOT NULL AND bh IS NOT NULL AND ts IS NOT NULL AND sm IS NOT NULL AND bk IS NOT NULL
  AND ek IS NOT NULL AND yk IS NOT NULL AND eb IS NOT NULL AND pe IS NOT NULL AND fr IS NOT NULL
  AND ef IS NOT NULL AND tot IS NOT NULL
"""


def company_info_sql(base_date: str = "2026-12-30") -> str:
    return f"""
SELECT code, name, market, snapshot_date AS last_update FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY snapshot_date DESC) AS rn
  FROM listing_snapshots
  WHERE snapshot_date <= DATE '{base_date}' AND market IN ('KOSPI', 'KOSDAQ')
) WHERE rn = 1
"""
