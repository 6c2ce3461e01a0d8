"""High-water marks and the strictly-newer filter of incremental builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_literal(mark) -> Column:
    """A literal for a mark; zone-less timestamps stay zone-less whatever the session zone."""
    if isinstance(mark, dt.datetime):
        return F.lit(mark.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(mark)


def high_water_mark(df: DataFrame | None, column: str):
    """Greatest value of `column`, or None for a missing or empty table.

    Only this one value reaches the driver; Spark computes it with a
    partial max per task.
    """
    if df is None:
        return None
    return df.agg(F.max(column).alias("m")).first()["m"]


def newer_than(source: DataFrame, target: DataFrame | None, source_col: str, target_col: str) -> DataFrame:
    """Source rows strictly newer than the target's mark; every row on a first build.

    An existing but empty target counts as a first build. NULL values never
    pass a mark. The mark is a literal, so Catalyst pushes the comparison
    down to the scan (Parquet row-group statistics or the JDBC WHERE clause).
    """
    mark = high_water_mark(target, target_col)
    if mark is None:
        return source
    return source.where(F.col(source_col) > mark_literal(mark))
