"""Compare a Spark result with a DuckDB reference query over the same landed tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

LANDED = ["listing_snapshots", "price_feed", "investor_flows", "market_cap", "index_price", "price_pages", "load_runs"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _same(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-6) -> int:
    got_pdf = spark_df.toPandas()
    want_pdf = duck(sql, data_dir)
    columns = list(got_pdf.columns)
    assert sorted(columns) == sorted(want_pdf.columns), (columns, list(want_pdf.columns))
    got = sorted(rows_of(got_pdf, columns), key=_key)
    want = sorted(rows_of(want_pdf, columns), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert _same(a, b, rel), f"column {c}: spark {a!r} vs reference {b!r} in rows {g} / {w}"
    return len(got)
