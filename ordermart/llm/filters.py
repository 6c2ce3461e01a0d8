"""Filters of a fixed size that tell which rows can be left out of a shuffle.

A filter is a table of bitmaps: at most 16 MB, however many values went
into it. A fuller filter lets more rows through and never loses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def bit_of(value: str | Column, seed: int = 0) -> Column:
    """The bit, counted from 1, that stands for a value."""
    return F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(FILTER_BITS)) + 1


def filter_of(bits: DataFrame) -> DataFrame:
    """The filter with all bits of the column `bit` set."""
    grouped = bits.groupBy(F.bitmap_bucket_number("bit").alias("row"))
    return grouped.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))


def with_flag(df: DataFrame, bits: DataFrame, name: str, value: str | Column, seed: int = 0) -> DataFrame:
    """Add the boolean column `name`: whether the filter has the bit of `value`."""
    rows = F.broadcast(bits.select(F.col("row").alias("_row"), F.col("bits").alias("_bits")))
    joined = df.withColumn("_bit", bit_of(value, seed)).withColumn("_row", F.bitmap_bucket_number("_bit")).join(rows, "_row", "left")
    position = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")), F.lit(0)) == 1
    return joined.withColumn(name, found).drop("_row", "_bits", "_bit")
