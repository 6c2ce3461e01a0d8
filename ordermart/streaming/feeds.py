"""Structured Streaming jobs over the order-item and status feeds.

Every job checkpoints its progress (and any aggregation state) in a
folder under the store, and every sink is idempotent: a micro-batch that
is replayed after a restart either finds its rows already committed or
commits them once. Sinks write through `TableStore`, so a reader never
sees half a micro-batch.

* `ingest_items_stream` appends items whose id is not stored yet; the
  stored table itself is the de-duplication state, so no state store
  grows with the number of ids.
* `latest_status_stream` keeps one row per item with the latest event
  and last shipping time; the aggregation is a max, so repeated and
  late events are harmless and nothing is dropped. Each micro-batch
  appends only the rows of the items it changed.
* `daily_sales_stream` and `quality_counts_stream` count each item once
  (stream de-duplication on the id) and keep small running aggregates.
* `fact_enrichment_stream` joins each new item to fixed dimensions and
  appends fact rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart import schemas
from ordermart.functions.expressions import line_total, sales
from ordermart.operators.sinks import insert_new_keys
from ordermart.plans import core, staging
from ordermart.plans.core import Dimensions
from ordermart.storage import TableStore


def read_stream(spark: SparkSession, path: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of Parquet files (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[source])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
          output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Hand each micro-batch to `handler`, either until the source is read or once a minute for good."""
    writer = df.writeStream.foreachBatch(handler).outputMode(output_mode).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- raw item ingest ---------------------------------------------------------------
def ingest_items_stream(items: DataFrame, store: TableStore, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append newly arriving items to `table`, once per id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn(schemas.LOAD_STAMP, F.current_timestamp().cast("timestamp_ntz"))
        fresh = insert_new_keys(store.read(table), stamped, "id_order_item")
        store.append_if_any(table, fresh)

    return start(items, checkpoint, handle, available_now=available_now)


# -- latest status per item ------------------------------------------------------------
def latest_status_stream(logs: DataFrame, store: TableStore, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep `table` at one row per item: latest event and last time it shipped."""
    latest = core.latest_event_per_item(staging.stg_status_logs(logs))

    def handle(changed: DataFrame, batch_id: int) -> None:
        # Update mode hands over the full current row of every item the
        # batch changed; only those rows are appended, and readers keep the
        # newest row per item (`refresh.read_status_dimension`). A replayed batch
        # appends the same rows again, which changes nothing. Compaction is
        # left to `refresh.compact_status_dimension`.
        store.append_if_any(table, changed)

    return start(latest, checkpoint, handle, output_mode="update", available_now=available_now)


# -- running daily sales -------------------------------------------------------------
def daily_sales_stream(items: DataFrame, store: TableStore, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running item count and line-total sum per purchase date, each item counted once."""
    staged = staging.stg_order_items(items).dropDuplicates(["id_order_item"])
    totals = staged.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("total_items"),
        sales(line_total(F.col("quantity"), F.col("price"), F.col("discount"))).alias("total_sales"),
    )

    def handle(result: DataFrame, batch_id: int) -> None:
        store.replace(table, result)

    return start(totals, checkpoint, handle, output_mode="complete", available_now=available_now)


# -- running rule violations ------------------------------------------------------------
NOT_NULL_COLUMNS = ["id_order", "id_product", "id_customer", "id_manager", "price",
                    "purchase_date", "payment_method", "shipping_method"]


def violation_counts() -> list[tuple[str, F.Column]]:
    """(rule name, count of violating items) for each order-item rule the stream tracks."""
    pay, ship = F.col("payment_method"), F.col("shipping_method")
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL_COLUMNS]
    rules.append(("accepted_values:payment_method", pay.isNotNull() & ~pay.isin(*schemas.PAYMENT_METHODS)))
    rules.append(("accepted_values:shipping_method", ship.isNotNull() & ~ship.isin(*schemas.SHIPPING_METHODS)))
    rules.append(("non_negative:quantity", F.col("quantity") < 0))
    return [(name, F.count_if(pred).alias(name)) for name, pred in rules]


def quality_counts_stream(items: DataFrame, store: TableStore, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running counts of items violating each order-item rule, each item counted once."""
    staged = staging.stg_order_items(items).dropDuplicates(["id_order_item"])
    rules = violation_counts()
    counts = staged.agg(*[expr for _, expr in rules])
    names = [name for name, _ in rules]

    def handle(result: DataFrame, batch_id: int) -> None:
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        rows = result.selectExpr(f"stack({len(names)}, {stack}) as (rule, failures)")
        store.replace(table, rows.select("rule", F.col("failures").cast("bigint")))

    return start(counts, checkpoint, handle, output_mode="complete", available_now=available_now)


# -- fact enrichment ----------------------------------------------------------------------
def fact_enrichment_stream(items: DataFrame, dims: Dimensions, store: TableStore, table: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Enrich each new item with the fixed dimensions and append its fact rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = staging.stg_order_items(batch).dropDuplicates(["id_order_item"])
        stored = store.read(table, packed=True)
        if stored is not None:
            staged = insert_new_keys(stored.select("id_order_item"), staged, "id_order_item")
        store.append_if_any(table, core.packed_fact(staged, dims, core.find_hot_keys(batch)))

    return start(items, checkpoint, handle, available_now=available_now)
