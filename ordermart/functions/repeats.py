"""Packed tables: a row with the column ``repeats`` stands for that many equal rows.

An item appears in the fact once per directory match and spelling of its
warehouse, and these grow with the products. Packed, the fact has one row
per item, so joins, shuffles and stored files grow with the items alone.

A packed text holds its values with their numbers of repeats in place of
the joined text, which is far longer where rows repeat often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATS = "repeats"
#: A list of values to be joined by a separator, each as often as its copies say.
PACKED_TEXT = "struct<separator:string,parts:array<struct<value:string,copies:int>>>"


def repeats(df: DataFrame) -> Column:
    """How many rows each row of `df` stands for: 1 unless `df` is packed."""
    return F.coalesce(F.col(REPEATS), F.lit(1)) if REPEATS in df.columns else F.lit(1)


def copy_numbers(count: str) -> str:
    """SQL for an array with as many numbers as `count` says, to explode: a range costs far less than an array of equal values."""
    return f"if({count} > 0, sequence(1, {count}), null)"


def text_of(column: str) -> str:
    """SQL for the text that the packed text `column` stands for."""
    every = f"transform({column}.parts, v -> concat(repeat(concat(v.value, {column}.separator), v.copies - 1), v.value))"
    return f"array_join({every}, {column}.separator)"


def packed_texts(df: DataFrame) -> list[str]:
    """The columns of `df` that hold packed texts."""
    return [name for name, kind in df.dtypes if kind == PACKED_TEXT]


def with_texts(df: DataFrame) -> DataFrame:
    """`df` with its packed texts written out."""
    return df.withColumns({c: F.expr(text_of(f"`{c}`")) for c in packed_texts(df)})


def unpacked(df: DataFrame) -> DataFrame:
    """Every row that `df` stands for, with its texts written out."""
    if REPEATS not in df.columns:
        return with_texts(df)
    columns = [c for c in df.columns if c != REPEATS]
    copies = F.expr(copy_numbers(f"coalesce({REPEATS}, 1)"))
    return with_texts(df).select(*columns, F.explode(copies).alias("_copy")).select(*columns)


def row_count(df: DataFrame) -> int:
    """The number of rows that `df` stands for."""
    return df.agg(F.sum(repeats(df).cast("bigint"))).first()[0] or 0
