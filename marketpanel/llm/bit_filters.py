"""Filters of hashed values, small enough to send to every task.

A filter has 16 bits for each value, up to ``2 ** MOST_BITS`` (32 MB), kept in rows of 32,768
bits. It lets every value through that it was built from, and a few others: a join or a grouping
must follow. With more values than bits, more rows pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.session import keep_table

LEAST_BITS, MOST_BITS = 16, 28


def bits_for(values: int) -> int:
    return min(max((16 * values).bit_length(), LEAST_BITS), MOST_BITS)


def bit_of(value: Column, bits: int) -> Column:
    """The value's bit, from 1 on, in a filter of ``2 ** bits`` bits."""
    return F.pmod(F.xxhash64(value), F.lit(1 << bits)) + 1


def bitmaps(set_bits: DataFrame, path: str) -> DataFrame:
    """The filter with the bits in column ``bit``, stored at ``path``."""
    rows = set_bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")
    )
    return keep_table(rows, path)


def mark_set_bit(rows: DataFrame, bit: Column, stored: DataFrame, name: str) -> DataFrame:
    """The rows with a boolean column ``name``: whether the filter has ``bit``."""
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(F.col("_bitmap"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    parts = F.broadcast(stored.toDF("_part", "_bitmap"))  # never over 2 ** MOST_BITS bits
    return rows.join(parts, F.bitmap_bucket_number(bit) == F.col("_part"), "left").select(
        "*", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)).alias(name)
    ).drop("_part", "_bitmap")


def passing(rows: DataFrame, column: str, wanted: DataFrame, path: str) -> DataFrame:
    """The rows whose ``column`` may be in the single column of ``wanted``, without a shuffle."""
    bits = bits_for(wanted.count())
    stored = bitmaps(wanted.select(bit_of(F.col(wanted.columns[0]), bits).alias("bit")), path)
    return mark_set_bit(rows, bit_of(F.col(column), bits), stored, "_passes").where("_passes").drop("_passes")
