"""Edits, deletions and late entries of order items, applied to the stored items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators.sinks import insert_or_ignore, upsert_by_key
from ordermart.storage import TableStore

OPERATIONS = ["insert", "update", "delete"]
ITEMS, REJECTED = "synced_order_items", "rejected_item_changes"


def first_items(store: TableStore, items: DataFrame) -> None:
    """Store order items as they were before all changes, unless some are stored."""
    if not store.exists(ITEMS):
        never = F.struct(F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("bigint").alias("id_change"))
        store.replace(ITEMS, items.select(*schemas.ORDER_ITEMS.names, never.alias("change"), F.lit(False).alias("deleted")))


def apply_changes(store: TableStore, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to the stored items and return the items that exist.

    Each item keeps the stamp of its last change, deleted ones too, and only a
    later change replaces it. So batches may come in any order, and repeating
    one, also after a stop, changes nothing. Changes of another operation or
    without a time are stored apart.
    """
    valid = F.coalesce(F.col("operation").isin(*OPERATIONS) & F.col("changed_at").isNotNull(), F.lit(False))
    store.append_if_any(REJECTED, insert_or_ignore(store.read(REJECTED), changes.where(~valid), "id_change"))

    stored = store.read(ITEMS)
    row = F.struct(F.struct("changed_at", "id_change").alias("change"), (F.col("operation") == "delete").alias("deleted"),
                   *[c for c in schemas.ORDER_ITEMS.names if c != "id_order_item"])
    latest = changes.where(valid).groupBy("id_order_item").agg(F.max(row).alias("r")).select("id_order_item", "r.*")
    stamps = stored.where("change.changed_at is not null").select("id_order_item", F.col("change").alias("stamp"))
    newer = latest.join(stamps, "id_order_item", "left").where("stamp is null or change > stamp").select(*stored.columns)
    return store.replace(ITEMS, upsert_by_key(stored, newer, "id_order_item")).where("not deleted").select(*schemas.ORDER_ITEMS.names)
