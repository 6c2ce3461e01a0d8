"""Incremental refreshes of the core models.

Each refresh keeps only source rows strictly newer than the stored
model's high-water mark, builds the model from them and merges the
result into the stored state. The result can differ from a full build:
rows that arrive with a date at or before the mark are never picked up
(see `lost_late_items`), and a full build recovers them.

All functions return the new state as a DataFrame; storing it is the
caller's choice (see `ordermart.plans.jobs`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.incremental import high_water_mark, mark_literal, newer_than
from ordermart.operators.sinks import merge_recent, upsert_by_key
from ordermart.plans import core
from ordermart.plans.core import Dimensions

FACT_LOOKBACK_DAYS = 7


def refresh_dim_customer(target: DataFrame | None, people: DataFrame) -> DataFrame:
    """Add or replace customers registered after the latest stored registration date."""
    batch = core.dim_customer(newer_than(people, target, "start_date", "registration_date"))
    return upsert_by_key(target, batch, "id_customer")


def refresh_dim_manager(target: DataFrame | None, people: DataFrame, departments: DataFrame) -> DataFrame:
    """Add or replace managers who started after the latest stored start date."""
    batch = core.dim_manager(newer_than(people, target, "start_date", "start_date"), departments)
    return upsert_by_key(target, batch, "id_manager")


def refresh_dim_product(target: DataFrame | None, products: DataFrame) -> DataFrame:
    """Add or replace products updated after the latest stored update date."""
    batch = core.dim_product(newer_than(products, target, "updated_at", "updated_at"))
    return upsert_by_key(target, batch, "id_product")


def refresh_dim_status_log(target: DataFrame | None, logs: DataFrame, per_item: bool = False) -> DataFrame:
    """Newer events reduced to one latest event per item, upserted on the event id.

    An item with newer events keeps its stored row and gains a second one,
    whose shipping time sees only the newer events. With ``per_item`` the
    dimension stays one row per item instead (see
    `refresh_dim_status_log_per_item`).
    """
    if per_item:
        return refresh_dim_status_log_per_item(target, logs)
    batch = core.dim_status_log(newer_than(logs, target, "status_timestamp", "status_timestamp"))
    return upsert_by_key(target, batch, "id_status")


def newer_status_rows(target: DataFrame | None, logs: DataFrame) -> DataFrame:
    """Rows of the status dimension for items with an event newer than the stored ones.

    An item has such an event exactly when its latest event is one.
    """
    rows, mark = core.dim_status_log(logs), high_water_mark(target, "status_timestamp")
    return rows if mark is None else rows.where(F.col("status_timestamp") > mark_literal(mark))


def refresh_dim_status_log_per_item(target: DataFrame | None, logs: DataFrame) -> DataFrame:
    """Status dimension that stays one row per item: items with newer events are replaced."""
    return upsert_by_key(target, newer_status_rows(target, logs), "id_order_item")


STATUS_COLUMNS = ["id_order_item", "id_status", "status", "status_timestamp", "shipped_at"]


def read_status_dimension(store, table: str = "dim_status_log") -> DataFrame | None:
    """The stored per-item status dimension: for each item, the row of its newest segment.

    Refreshes append only the recomputed rows of touched items, so an item
    can appear in several segments; the newest one wins. The aggregate is
    keyed by item id, the key the fact joins on.
    """
    if store.segment_count(table) <= 1:
        return store.read(table)
    rows = store.read_with_segment(table)
    latest = rows.groupBy("id_order_item").agg(
        F.max_by(F.struct(*STATUS_COLUMNS[1:]), F.col("seg")).alias("r"))
    return latest.select("id_order_item", *[F.col(f"r.{c}").alias(c) for c in STATUS_COLUMNS[1:]])


def store_status_refresh(store, logs: DataFrame) -> None:
    """Refresh the stored per-item status dimension in place.

    A first build stores the whole dimension. Afterwards only the items
    touched by events newer than the stored mark are recomputed from their
    whole history and appended as one segment; nothing is written when no
    item is touched. `compact_status_dimension` joins the segments when you
    call it.
    """
    table = "dim_status_log"
    current = read_status_dimension(store)
    if current is None:
        store.replace(table, core.dim_status_log(logs))
    else:
        store.append_if_any(table, newer_status_rows(current, logs))


def compact_status_dimension(store, table: str = "dim_status_log") -> None:
    """Rewrite the stored dimension with one row per item, so that readers needn't look for the newest."""
    if store.segment_count(table) > 1:
        store.replace(table, read_status_dimension(store, table))


def newer_items(target: DataFrame | None, items: DataFrame) -> DataFrame:
    """Staged items purchased after the latest stored purchase date."""
    return newer_than(items, target, "purchase_date", "purchased_at")


def fact_batch(newer: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows for the staged items in `newer`."""
    return core.fct_order_item(newer, dims, core.find_hot_keys(newer))


def refresh_fct_order_item(target: DataFrame | None, items: DataFrame, dims: Dimensions,
                           as_of: str | dt.date) -> DataFrame:
    """New fact: newer items built and merged on the item id within a seven-day window."""
    newer = newer_items(target, items)
    return merge_recent(target, fact_batch(newer, dims), "id_order_item", "purchased_at", as_of,
                        FACT_LOOKBACK_DAYS, newer)


def lost_late_items(items: DataFrame, fact: DataFrame, mark) -> DataFrame:
    """Staged items the incremental fact never loaded, with the reason.

    'late' when the item's purchase date is at or before the mark the
    refresh used, 'undated' when it has none.
    """
    missing = items.join(fact.select("id_order_item").distinct(), "id_order_item", "left_anti")
    reason = (F.when(F.col("purchase_date").isNull(), F.lit("undated"))
              .when(F.col("purchase_date") <= mark_literal(mark), F.lit("late")))
    return missing.select("id_order_item", "purchase_date", reason.alias("reason"))
