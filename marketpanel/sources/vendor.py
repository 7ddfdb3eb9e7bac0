"""Vendor bar deliveries in their own layouts, conformed to the bar schema.

Vendors deliver the same daily bars under different column names, date formats
and change units. A :class:`BarLayout` states one layout; :func:`conform_bars`
renames, casts (ANSI casts, so malformed numbers fail the job instead of turning
into NULLs), adds a constant code when the layout has none, converts the change
to percent and keeps an inclusive date range. Batches of several layouts or
pages are then concatenated with :func:`union_batches`, duplicates kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_FIELDS = ["code", "date", "open", "high", "low", "close", "volume", "traded_value", "chg"]


@dataclass(frozen=True)
class BarLayout:
    """Column names of one vendor layout (standard field -> vendor column).

    ``chg_unit`` is 'percent' or 'fraction'; ``date_format`` is a Spark pattern,
    or None for native dates and timestamps.
    """

    name: str
    columns: dict[str, str] = field(default_factory=dict)
    chg_unit: str = "percent"
    date_format: str | None = None


# Korean exchange-data layout: 날짜 date, 시가 open, 고가 high, 저가 low, 종가 close,
# 거래량 volume, 거래대금 traded value, 등락률 change rate in percent.
KRX_LAYOUT = BarLayout(
    "krx",
    {"date": "날짜", "open": "시가", "high": "고가", "low": "저가", "close": "종가",
     "volume": "거래량", "traded_value": "거래대금", "chg": "등락률"},
    "percent",
)

# English reader layout: Date, Code, Open, High, Low, Close, Volume, Change as a fraction.
READER_LAYOUT = BarLayout(
    "reader",
    {"date": "Date", "code": "Code", "open": "Open", "high": "High", "low": "Low", "close": "Close",
     "volume": "Volume", "chg": "Change"},
    "fraction",
)


def parse_dates(c: Column | str, fmt: str | None = "yyyyMMdd", strict: bool = True) -> Column:
    """Text to date: strict (fails on bad input under ANSI) or lenient (NULL on bad input)."""
    c = F.col(c) if isinstance(c, str) else c
    if fmt is None:
        return c.cast("date") if strict else c.try_cast("date")
    return F.to_date(c, fmt) if strict else F.try_to_date(c, fmt)


def format_dates(c: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """Date to text, e.g. 'yyyyMMdd' for keys or 'yyyy-MM-dd' for labels."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, fmt)


def whole(value: Column, name: str) -> Column:
    """``value`` as a whole number; one with decimals fails the job, so none are lost unseen."""
    number = value.cast("long")
    broken = F.raise_error(F.concat(F.lit(f"{name} has decimals: "), value.cast("string")))
    return F.when(value.isNull() | (value.cast("double") == number), number).otherwise(broken)


def conform_bars(
    df: DataFrame,
    layout: BarLayout,
    code: str | None = None,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
) -> DataFrame:
    """``(code, date, open, high, low, close, volume, traded_value, chg)`` from a vendor layout."""
    cols = layout.columns

    def pick(name: str, kind: str) -> Column:
        if name not in cols:
            return F.lit(None).cast(kind)
        value = F.col(cols[name])
        return whole(value, cols[name]) if kind == "long" else value.cast(kind)

    if "code" in cols:
        code_col = F.col(cols["code"]).cast("string")
    elif code is not None:
        code_col = F.lit(code)
    else:
        raise ValueError(f"layout {layout.name!r} has no code column; pass code=")
    date_col = parse_dates(F.col(cols["date"]), layout.date_format)
    chg = pick("chg", "double")
    if layout.chg_unit == "fraction":
        chg = chg * 100
    out = df.select(
        code_col.alias("code"), date_col.alias("date"),
        *[pick(c, "long").alias(c) for c in ("open", "high", "low", "close", "volume", "traded_value")],
        chg.alias("chg"),
    )
    if from_date is not None:
        out = out.where(F.col("date") >= F.lit(from_date))
    if to_date is not None:
        out = out.where(F.col("date") <= F.lit(to_date))
    return out


def cast_ohlcv(df: DataFrame, columns: tuple[str, ...] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    """Prices and volume as double; under ANSI a malformed value fails the job rather than nulling."""
    return df.select(*[F.col(c).cast("double").alias(c) if c in columns else F.col(c) for c in df.columns])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns become NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
