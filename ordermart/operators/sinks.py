"""Write-side operators: schema conformance, insert-or-ignore, upsert and dated merge.

Each is a pure function from DataFrames to the rows to store, so the same
logic serves a batch job, a stream's micro-batch and a test. Keys are
compared with equi-joins (left-anti / union), which Spark runs as shuffle
or broadcast joins depending on measured sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def conform_to_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Coerce `batch` to `schema`, matching columns by name, in the schema's order.

    A value that cannot be read as the declared type fails the whole batch
    (whatever the session's ANSI setting); it never becomes NULL. Columns
    the batch lacks are NULL; columns the schema lacks are dropped.
    """
    present = {c.lower(): c for c in batch.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f"`{src}`")
        if batch.schema[src].dataType == f.dataType:
            cols.append(raw.alias(f.name))
            continue
        typed = raw.try_cast(f.dataType)
        message = F.concat(F.lit(f"cannot read column {f.name} as {f.dataType.simpleString()}: "),
                           raw.cast("string"))
        cols.append(F.when(raw.isNotNull() & typed.isNull(), F.raise_error(message))
                    .otherwise(typed).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose key is not among `keys[key]`, in `df`'s column order."""
    other = keys.select(F.col(key).alias("_other_key"))
    return df.join(other, F.col(key) == F.col("_other_key"), "left_anti")


def insert_or_ignore(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of `batch` to append: one per key, only keys not yet stored (the stored row wins)."""
    fresh = batch.dropDuplicates([key])
    if target is None:
        return fresh
    return without_keys(fresh, target, key)


def insert_new_keys(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """`insert_or_ignore` for a small batch against a large stored table.

    Instead of shuffling every stored key to meet the batch, the batch's
    keys select the stored keys they collide with in one scan of the key
    column (Spark broadcasts them if they are few enough); only that small
    set is then removed from the batch.
    """
    fresh = batch.dropDuplicates([key])
    if target is None:
        return fresh
    batch_keys = fresh.select(key).distinct()
    stored = target.select(key).join(batch_keys, key, "left_semi")
    return without_keys(fresh, stored, key)


def upsert_by_key(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """New table state: stored rows whose key is not in the batch, plus every batch row."""
    if target is None:
        return batch
    return without_keys(target, batch, key).unionByName(batch)


def recent_since(as_of: str | dt.date, days: int) -> dt.date:
    """First date of the look-back range of a dated merge."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    return day - dt.timedelta(days=days)


def merge_recent(target: DataFrame | None, batch: DataFrame, key: str, date_col: str,
                 as_of: str | dt.date, days: int = 7, batch_keys: DataFrame | None = None) -> DataFrame:
    """Merge where only target rows dated on or after `as_of - days` can be matched and replaced.

    Older and undated target rows are never matched, so a batch row whose
    key is stored with such a date is inserted next to it. `batch_keys`
    holds the batch's keys where a cheaper table than the batch has them.
    """
    if target is None:
        return batch
    since = F.lit(recent_since(as_of, days))
    matchable = F.coalesce(F.col(date_col) >= since, F.lit(False))
    recent = target.where(matchable)
    rest = target.where(~matchable)
    kept = without_keys(recent, batch if batch_keys is None else batch_keys, key)
    return rest.unionByName(kept).unionByName(batch)


def matched_recent_keys(target: DataFrame, batch: DataFrame, key: str, date_col: str,
                        as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Keys of matchable target rows that the batch would replace."""
    since = F.lit(recent_since(as_of, days))
    recent = target.where(F.col(date_col) >= since).select(key)
    return recent.join(batch.select(key).distinct(), key, "left_semi")


def replace_table(store, name: str, df: DataFrame) -> DataFrame:
    """Replace a stored table's whole contents in one atomic commit; returns the stored rows."""
    return store.replace(name, df)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a model queryable by name (``spark.sql``) without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
