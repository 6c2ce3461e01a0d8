"""Ready-to-run queries over a folder of source tables.

Each function takes a SparkSession and the folder holding the source
tables (``order_items.parquet``, ``status_logs.parquet``, ...), builds what
it needs from scratch and returns a lazy DataFrame. Queries that must
store a table write it below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas, storage
from ordermart.functions.repeats import unpacked
from ordermart.operators import hierarchy, quality, quarantine, sketches
from ordermart.plans import backfill, build, changes, core, history, jobs, marts, patterns, predictive, refresh, staging
from ordermart.plans.core import Dimensions
from ordermart.sources.tables import SourceTables, read_source, stamp_load_time
from ordermart.streaming import feeds, shipments


def _staged(spark: SparkSession, base_dir: str):
    return build.staged(SourceTables(spark, base_dir))


# -- staging views ------------------------------------------------------
def stg_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order items, one row per item: missing quantity as 0, price in whole units."""
    return staging.stg_order_items(SourceTables(spark, base_dir).order_items)


def stg_status_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed status events, every row kept, timestamps zone-less."""
    return staging.stg_status_logs(SourceTables(spark, base_dir).status_logs)


def stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed products with missing stock as 0."""
    return staging.stg_products(SourceTables(spark, base_dir).products)


def stg_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed people with a missing supervisor as 0 and the free-text department dropped."""
    return staging.stg_people(SourceTables(spark, base_dir).people)


def stg_geo_directory(spark: SparkSession, base_dir: str,
                      load_ts: str = build.DEFAULT_LOAD_TS) -> DataFrame:
    """City directory with renamed columns, zip codes as text and the load stamp."""
    geo = stamp_load_time(SourceTables(spark, base_dir).geo_directory, load_ts)
    return staging.stg_geo_directory(geo)


def stg_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department seed with renamed columns."""
    return staging.stg_departments(SourceTables(spark, base_dir).departments)


# -- dimensions -----------------------------------------------------------
def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers: people whose role is exactly 'customer'."""
    return core.dim_customer(_staged(spark, base_dir).people)


def dim_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments with their head manager."""
    return core.dim_department(_staged(spark, base_dir).departments)


def dim_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    """Managers and top managers with the department they report into."""
    stg = _staged(spark, base_dir)
    return core.dim_manager(stg.people, stg.departments)


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct product attribute rows in ascending id order."""
    return core.in_key_order(core.dim_product(_staged(spark, base_dir).products), "id_product")


def dim_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse attribute sets joined to every directory row of their city, in id order."""
    stg = _staged(spark, base_dir)
    return core.in_key_order(core.dim_warehouse(stg.products, stg.geo_directory), "id_warehouse")


def dim_status_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest status event per order item with the time it last shipped."""
    return core.dim_status_log(_staged(spark, base_dir).status_logs)


def _hot(spark: SparkSession, base_dir: str) -> core.HotKeys:
    return core.find_hot_keys(SourceTables(spark, base_dir).read("order_items"))


def fct_order_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full build of the fact, stored as a table for the reports and read back."""
    fact = build.packed_fact(_staged(spark, base_dir), hot=_hot(spark, base_dir))
    store = storage.fresh_store(spark, "fct-order-item")
    return store.replace("fct_order_item", fact)


# -- reports --------------------------------------------------------------
def _fact_dims_hot(spark: SparkSession, base_dir: str):
    stg, hot = _staged(spark, base_dir), _hot(spark, base_dir)
    dims = build.dimensions(stg)
    return build.packed_fact(stg, dims, hot), dims, hot


def _fact_and_dims(spark: SparkSession, base_dir: str):
    return _fact_dims_hot(spark, base_dir)[:2]


def agg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-order summary of the items that did not fail."""
    return marts.agg_orders(_fact_and_dims(spark, base_dir)[0])


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item count and sales per day of month and month, years merged."""
    return marts.daily_sales(_fact_and_dims(spark, base_dir)[0])


def best_day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item count and sales per weekday, best-selling weekday first."""
    return marts.best_day_of_week(_fact_and_dims(spark, base_dir)[0])


def top_products_by_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item count, sales and attributes per product name, most-sold first."""
    fact, dims = _fact_and_dims(spark, base_dir)
    return marts.top_products_by_orders(fact, dims.product)


def unsuccessful_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancelled, returned and failed items per product name, most declines first."""
    fact, dims, hot = _fact_dims_hot(spark, base_dir)
    return marts.unsuccessful_items(fact, dims.product, dims.manager, hot)


def not_in_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item whose product shows no stock, for restocking follow-up."""
    fact, dims, hot = _fact_dims_hot(spark, base_dir)
    return unpacked(marts.not_in_stock(fact, dims.product, dims.manager, hot))


def stats_by_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manager scorecard with the sales rank inside the department."""
    fact, dims = _fact_and_dims(spark, base_dir)
    return marts.stats_by_manager(fact, dims.manager)


def stats_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department scorecard with head and manager head count, best first."""
    fact, dims = _fact_and_dims(spark, base_dir)
    return marts.stats_by_department(fact, dims.manager, dims.department)


def sales_by_calendar_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item counts by outcome and sales per calendar purchase date."""
    return marts.sales_by_calendar_date(_fact_and_dims(spark, base_dir)[0])


def monthly_department_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and sales per calendar month and department."""
    return marts.monthly_department_sales(_fact_and_dims(spark, base_dir)[0])


def customer_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, items, sales, first and last purchase date."""
    return marts.customer_sales_summary(_fact_and_dims(spark, base_dir)[0])


def sales_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and sales per stocking warehouse with the regions of its city."""
    fact, dims = _fact_and_dims(spark, base_dir)
    return marts.sales_by_warehouse(fact, dims.warehouse)


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes of each order item, showing items whose status feed loops."""
    return marts.status_transition_counts(_staged(spark, base_dir).status_logs)


def shipping_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from purchase to shipping per warehouse and shipping method."""
    stg = _staged(spark, base_dir)
    return marts.shipping_times(stg.order_items, stg.products, core.dim_status_log(stg.status_logs), _hot(spark, base_dir).products)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names that customers buy in the same order, for bundles and placement."""
    stg = _staged(spark, base_dir)
    return marts.products_bought_together(stg.order_items, stg.products, _hot(spark, base_dir).products)


def restated_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales as known at the month's close and now, for a shop that records entry times."""
    items, logs = read_source(spark, base_dir, "clean_order_items"), read_source(spark, base_dir, "clean_status_logs")
    entered = staging.stg_order_items(items).join(items.select("id_order_item", "entered_at"), "id_order_item")
    return marts.restated_monthly_sales(entered, logs)


def sync_item_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after the source's edits, deletions and late entries of order items."""
    src, store = SourceTables(spark, base_dir), storage.fresh_store(spark, "item-changes")
    changes.first_items(store, src.order_items)
    items = changes.apply_changes(store, src.read("order_item_changes"))
    stg = build.staged(src)
    stg.order_items = staging.stg_order_items(items)
    return store.replace("fct_order_item", build.packed_fact(stg, hot=core.find_hot_keys(items)))


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and sales by department, warehouse and month with all subtotals."""
    return marts.sales_cube(_fact_and_dims(spark, base_dir)[0])


def warehouse_at_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each item's warehouse was, and who led it, on the day of purchase."""
    stg = _staged(spark, base_dir)
    versions = history.versions(history.observations(stg.products))
    return history.warehouse_at_purchase(stg.order_items, stg.products, versions, _hot(spark, base_dir).products)


def delivery_time_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long customers of each warehouse wait for delivery, open items included."""
    stg = _staged(spark, base_dir)
    return marts.delivery_time_curves(stg.order_items, stg.status_logs, core.dim_product(stg.products), _hot(spark, base_dir).products)


def common_status_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths through the statuses that at least one in a hundred items follow."""
    return patterns.common_status_paths(SourceTables(spark, base_dir).status_logs.dropDuplicates(["id_status"]))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers come back in the months after their first purchase."""
    return patterns.customer_cohorts(SourceTables(spark, base_dir).order_items)


# -- data quality ---------------------------------------------------------
def _staging_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    stg = _staged(spark, base_dir)
    return {"stg_order_items": stg.order_items, "stg_status_logs": stg.status_logs,
            "stg_products": stg.products, "stg_people": stg.people,
            "stg_geo_directory": stg.geo_directory, "stg_departments": stg.departments}


def _staging_check(spark: SparkSession, base_dir: str, check: str) -> DataFrame:
    rules = quality.rules_of(quality.STAGING_MODELS, [check])
    report = quality.evaluate(rules, _staging_tables(spark, base_dir))
    return report.select("model", "column_name", "failures")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts for every not-null rule declared on the staging views."""
    return _staging_check(spark, base_dir, quality.NOT_NULL)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated-value counts for every uniqueness rule declared on the staging views."""
    return _staging_check(spark, base_dir, quality.UNIQUE)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of distinct values outside the allowed lists on the staging views."""
    return _staging_check(spark, base_dir, quality.ACCEPTED_VALUES)


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan-reference counts for every relationship rule declared on the staging views."""
    return _staging_check(spark, base_dir, quality.RELATIONSHIPS)


def check_non_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative-value counts for every non-negative rule (staging, fact and reports).

    The fact is stored once and both reports read the stored copy.
    """
    stg = _staged(spark, base_dir)
    store = storage.fresh_store(spark, "check-non-negative")
    store.replace("fct_order_item", build.packed_fact(stg, hot=_hot(spark, base_dir)))
    fact = store.read("fct_order_item", packed=True)
    tables = {"stg_order_items": stg.order_items, "fct_order_item": fact,
              "agg_orders": marts.agg_orders(fact), "best_day_of_week": marts.best_day_of_week(fact)}
    rules = quality.rules_of(None, [quality.NON_NEGATIVE])
    return quality.evaluate(rules, tables).select("model", "column_name", "failures")


def check_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of non-positive or missing prices for every positive rule."""
    stg = _staged(spark, base_dir)
    tables = {"stg_products": stg.products, "dim_product": core.dim_product(stg.products)}
    rules = quality.rules_of(None, [quality.POSITIVE])
    return quality.evaluate(rules, tables).select("model", "column_name", "failures")


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that break a staging rule, with the rules; good and bad rows are stored apart."""
    return quarantine.quarantine(storage.fresh_store(spark, "quarantine"), _staging_tables(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole declared rule set over a full build: one row per rule."""
    store = storage.fresh_store(spark, "quality-report")
    return jobs.quality_report(SourceTables(spark, base_dir), store, build.DEFAULT_LOAD_TS)


def full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and store all 21 models from the raw tables; row counts and failed rules."""
    store = storage.fresh_store(spark, "full-rebuild")
    return jobs.full_rebuild(spark, SourceTables(spark, base_dir), store, build.DEFAULT_LOAD_TS)


def backfill_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catch up an empty fact day by day, oldest purchase day first."""
    stg = _staged(spark, base_dir)
    store = storage.fresh_store(spark, "backfill-by-day")
    return backfill.backfill_by_day(store, stg.order_items, build.dimensions(stg))


# -- hierarchy and sketches -------------------------------------------------------
def manager_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each manager's top supervisor and chain length (NULL for cyclic chains)."""
    return hierarchy.manager_chain(_staged(spark, base_dir).people, schemas.MANAGER_ROLES)


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per calendar month (HyperLogLog++)."""
    return sketches.approx_distinct_customers_by_month(SourceTables(spark, base_dir).order_items)


def distinct_customers_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers from any month to any later one, out of stored daily sketches."""
    days = sketches.add_customer_days(storage.fresh_store(spark, "customer-days"), SourceTables(spark, base_dir).read("order_items"))
    return sketches.distinct_customers_between_months(days)


def approx_item_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line totals per payment method."""
    return sketches.approx_item_total_quantiles(_staged(spark, base_dir).order_items)


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products in at least 1% of the items, with estimated counts (frequent-items sketch)."""
    return sketches.approx_top_products(SourceTables(spark, base_dir).order_items)


# -- streams ---------------------------------------------------------------------------
def _table_glob(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parque[t]"


def _stream_store(spark: SparkSession, label: str):
    store = storage.fresh_store(spark, label)
    return store, f"{store.root}/_streams/{label}"


def stream_ingest_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append order items arriving as a stream to the raw item table, once per id."""
    store, ckpt = _stream_store(spark, "stream-ingest")
    items = feeds.read_stream(spark, _table_glob(base_dir, "order_items"), "order_items")
    feeds.run_to_end(feeds.ingest_items_stream(items, store, "raw_order_items", ckpt))
    return store.read("raw_order_items")


def stream_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest status per item kept up to date from the status feed read as a stream."""
    store, ckpt = _stream_store(spark, "stream-status")
    logs = feeds.read_stream(spark, _table_glob(base_dir, "status_logs"), "status_logs")
    feeds.run_to_end(feeds.latest_status_stream(logs, store, "dim_status_log", ckpt))
    return refresh.read_status_dimension(store)


def stream_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running item counts and sales per purchase date from the item feed read as a stream."""
    store, ckpt = _stream_store(spark, "stream-sales")
    items = feeds.read_stream(spark, _table_glob(base_dir, "order_items"), "order_items")
    feeds.run_to_end(feeds.daily_sales_stream(items, store, "daily_sales_by_date", ckpt))
    return store.read("daily_sales_by_date")


def stream_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of order-item rule violations over the item feed read as a stream."""
    store, ckpt = _stream_store(spark, "stream-quality")
    items = feeds.read_stream(spark, _table_glob(base_dir, "order_items"), "order_items")
    feeds.run_to_end(feeds.quality_counts_stream(items, store, "item_rule_counts", ckpt))
    return store.read("item_rule_counts")


def stream_fact_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows appended for order items arriving as a stream, against fixed dimensions."""
    store, ckpt = _stream_store(spark, "stream-fact")
    stg = _staged(spark, base_dir)
    dims = build.dimensions(stg)
    fixed = Dimensions(
        manager=store.replace("dim_manager", dims.manager),
        department=store.replace("dim_department", dims.department),
        product=store.replace("dim_product", dims.product),
        warehouse=store.replace("dim_warehouse", dims.warehouse),
        customer=store.replace("dim_customer", dims.customer),
        status=store.replace("dim_status_log", dims.status),
    )
    items = feeds.read_stream(spark, _table_glob(base_dir, "order_items"), "order_items")
    feeds.run_to_end(feeds.fact_enrichment_stream(items, fixed, store, "fct_order_item", ckpt))
    return store.read("fct_order_item")


def stream_overdue_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for items of the clean shop that weren't shipped within three days, from both feeds read as streams."""
    store, ckpt = _stream_store(spark, "stream-overdue")
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", shipments.STATE_STORE)
    items, logs = (feeds.read_stream(session, _table_glob(base_dir, name), name) for name in ("clean_order_items", "clean_status_logs"))
    feeds.run_to_end(shipments.overdue_shipments_stream(items, logs, store, "shipment_alerts", ckpt))
    return shipments.alerts(store, "shipment_alerts")


# -- predictive reports ----------------------------------------------------------------
def item_decline_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each open order item ends cancelled or returned."""
    stg = _staged(spark, base_dir)
    return predictive.item_decline_risk(stg.order_items, stg.status_logs, stg.products, stg.people, _hot(spark, base_dir))


def daily_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item counts per product name for each of the 14 days after the data ends."""
    stg = _staged(spark, base_dir)
    return predictive.daily_demand_forecast(stg.order_items, stg.products)


def stale_open_items(spark: SparkSession, base_dir: str, stale_days: int = 14) -> DataFrame:
    """Open items per manager and how many are older than `stale_days` at the last purchase date."""
    fact = _fact_and_dims(spark, base_dir)[0]
    as_of = SourceTables(spark, base_dir).read("order_items").agg(F.max("purchase_date")).first()[0]
    return marts.stale_open_items(fact, as_of, stale_days)


def stock_cover_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of stock left per product name at the forecast demand of the next 14 days."""
    stg = _staged(spark, base_dir)
    forecast = predictive.daily_demand_forecast(stg.order_items, stg.products)
    return predictive.stock_cover_days(core.dim_product(stg.products), forecast)
