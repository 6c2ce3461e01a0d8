"""Catch up the fact by replaying the incremental refresh one purchase day at a time.

A naive replay runs a full Spark refresh per day: hundreds of jobs each
re-reading the items. Instead the fact rows of half a year are built in one
distributed job (the dimensions are the same for every day), stored as one
partition for each purchase day, and shown by one catalog statement. A
stopped backfill resumes from the stored mark: days already stored are
never built again.

The per-day merge of the refresh can only replace stored rows whose key
is also in the day's batch. Staged items hold one row per id, so a
pending id is never stored under another day; this is checked once up
front, and if stored keys do collide the replay falls back to a real
merge per day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.concurrency import run_concurrently
from ordermart.operators.incremental import high_water_mark
from ordermart.plans import core
from ordermart.plans.core import Dimensions
from ordermart.plans.jobs import store_fact_refresh
from ordermart.storage import TableStore

FACT = "fct_order_item"
DAY = "_day"
# Days that are built in one job; a stopped backfill keeps the ranges before.
RANGE_DAYS = 180


def backfill_by_day(store: TableStore, items: DataFrame, dims: Dimensions) -> DataFrame:
    """Replay the fact refresh for each pending purchase day, oldest first; returns the fact."""
    target = store.read(FACT)
    mark = high_water_mark(target, "purchased_at")
    pending = items.where(F.col("purchase_date").isNotNull())
    if mark is not None:
        pending = pending.where(F.col("purchase_date") > F.lit(mark))
    first = _first_day(pending)
    if first is None:
        return target if target is not None else store.replace(FACT, core.packed_fact(pending, dims))
    if target is not None and not pending.select("id_order_item").join(
            store.read(FACT, packed=True).select("id_order_item"), "id_order_item", "left_semi").isEmpty():
        return _replay_with_merges(store, items, dims, mark)

    dims = _stored_dimensions(store, dims)
    pending = store.replace("backfill_items", pending.repartitionByRange("purchase_date"))
    while first is not None:
        end = first + dt.timedelta(days=RANGE_DAYS - 1)
        _store_days(store, pending.where(F.col("purchase_date").between(first, end)), dims)
        first = _first_day(pending.where(F.col("purchase_date") > F.lit(end)))
    return store.read(FACT)


def _stored_dimensions(store: TableStore, dims: Dimensions) -> Dimensions:
    """The dimensions as tables, so that the ranges of days don't build them again and again."""
    names = [f.name for f in fields(dims)]
    stored = run_concurrently([lambda n=n: store.replace(f"backfill_{n}", getattr(dims, n)) for n in names])
    return Dimensions(**dict(zip(names, stored, strict=True)))


def _first_day(items: DataFrame) -> dt.date | None:
    return items.agg(F.min("purchase_date")).first()[0]


def _store_days(store: TableStore, pending: DataFrame, dims: Dimensions) -> None:
    """Build the fact of some days in one job and store each day as one partition."""
    days = sorted(r[0] for r in pending.select("purchase_date").distinct().collect())
    number = F.array_position(F.array(*[F.lit(d) for d in days]), F.col("purchased_at")) - 1
    batch = core.packed_fact(pending, dims, core.find_hot_keys(pending)).withColumn(DAY, number)
    # Rebalancing keeps a small day in one file and splits a large one.
    store.append_parts(FACT, batch.hint("rebalance", DAY), DAY, len(days))


def _replay_with_merges(store: TableStore, items: DataFrame, dims: Dimensions, mark) -> DataFrame:
    dated = items.where(F.col("purchase_date").isNotNull())
    if mark is not None:
        dated = dated.where(F.col("purchase_date") > F.lit(mark))
    days = sorted(r[0] for r in dated.select("purchase_date").distinct().collect())
    for day in days:
        as_of = (day + dt.timedelta(days=1)).isoformat()
        store_fact_refresh(store, items.where(F.col("purchase_date") == F.lit(day)), dims, as_of)
    return store.read(FACT)
