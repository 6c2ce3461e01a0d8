"""Alerts for order items that are not shipped in time, kept by a stream.

Items and status events arrive as two feeds. For each item the stream
keeps when it is due and when it was settled (shipped or cancelled). An
alert is raised once the feeds have moved past the due time, whether or not
anything more arrives for this item. An alert that was raised stays in the
stored table; events that arrive later tell whether the item is late, or was
settled in time and only reported late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.incremental import mark_literal
from ordermart.storage import TableStore
from ordermart.streaming.feeds import start

LIMIT_HOURS = 72
SETTLING_STATUSES = ["Shipped", "Cancelled"]
#: A state store that keeps the items on disk, not in memory; set it as spark.sql.streaming.stateStore.providerClass.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_ALERT = "id_order_item bigint, due_at timestamp_ntz, heard_at timestamp_ntz, settled_at timestamp_ntz"


def arrivals(items: DataFrame, logs: DataFrame, limit_hours: int) -> DataFrame:
    """Both feeds as one: items with their due time, settling events with their arrival and the time of settlement."""
    none = F.lit(None).cast("timestamp_ntz")
    entered = items.select(
        "id_order_item", F.col("entered_at").alias("arrived_at"), (F.col("entered_at") + F.expr(f"interval {int(limit_hours)} hours")).alias("due_at"),
        none.alias("heard_at"), none.alias("settled_at"))
    settles = F.col("status").isin(SETTLING_STATUSES)
    events = logs.select(
        "id_order_item", F.col("received_at").alias("arrived_at"), none.alias("due_at"),
        F.when(settles, F.col("received_at")).alias("heard_at"), F.when(settles, F.col("status_timestamp")).alias("settled_at"))
    return entered.unionAll(events).where("id_order_item is not null and arrived_at is not null")


def known_times() -> list[F.Column]:
    """Per item: when it is due, when a settling event first arrived, and when it was settled.

    They only ever get earlier, so rows may repeat and come in any order.
    """
    return [F.min(c).alias(c) for c in ("due_at", "heard_at", "settled_at")]


def overdue_shipments_stream(items: DataFrame, logs: DataFrame, store: TableStore, table: str, checkpoint: str,
                             limit_hours: int = LIMIT_HOURS, delay: str = "0 seconds", available_now: bool = True) -> StreamingQuery:
    """Keep the alerts for items not settled within `limit_hours` of their entry in `table`; read them with `alerts`.

    `items` (id_order_item, entered_at) and `logs` (id_order_item, status,
    status_timestamp, received_at) arrive at entered_at and received_at.
    Alerts wait until the feeds are `delay` past the due time, for rows that
    are read out of order; rows read later still correct them. Each
    micro-batch appends the items that it changed to ``<table>_items``, where
    those that have become due are looked up by time, and then each change of
    an alert to `table`. A replayed micro-batch appends the same rows again,
    which changes nothing.
    """
    watched = f"{table}_items"
    per_item = arrivals(items, logs, limit_hours).groupBy("id_order_item").agg(*known_times(), F.max("arrived_at").alias("seen_at"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        store.append_if_any(watched, changed.withColumn("batch", F.lit(batch_id).cast("bigint")))
        known = store.read(watched)
        if known is None:
            return
        past = F.max("seen_at") - F.expr(f"interval {delay}")
        times = known.groupBy((F.col("batch") < batch_id).alias("before")).agg(past.alias("past")).collect()
        now, before = max(r["past"] for r in times), max((r["past"] for r in times if r["before"]), default=None)
        passed = F.lit(False) if before is None else F.col("due_at") <= mark_literal(before)
        due = known.where((F.col("due_at") <= mark_literal(now)) & ((F.col("batch") == batch_id) | ~passed))
        late = F.col("heard_at").isNull() | (F.col("heard_at") > F.col("due_at"))
        # An alert raised before is also told of a settling event that had arrived in time but was read late.
        store.append_if_any(table, due.groupBy("id_order_item").agg(*known_times()).where(late | passed))

    return start(per_item, checkpoint, handle, "update", available_now)


def alerts(store: TableStore, table: str) -> DataFrame:
    """Every alert ever raised: 'open', 'late' once the item is settled, or 'withdrawn' if it had been settled in time."""
    stored = store.read(table)
    changes = stored if stored is not None else store.spark.createDataFrame([], _ALERT)
    latest = changes.groupBy("id_order_item").agg(*known_times()).where("heard_at is null or heard_at > due_at")
    state = F.when(F.col("settled_at").isNull(), "open").when(F.col("settled_at") <= F.col("due_at"), "withdrawn").otherwise("late")
    return latest.select("id_order_item", "due_at", "settled_at", state.alias("state"))
