"""Approximate aggregates backed by mergeable sketches.

Each sketch is built per task and merged on the reduce side, so memory
per task is fixed by the sketch size, not by the data: HyperLogLog++ for
distinct counts, a quantile summary for percentiles and a frequent-items
sketch for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.expressions import line_total
from ordermart.storage import TableStore

# Relative standard deviation of the distinct-count sketch (1% keeps every
# month comfortably within 5% of the exact count).
DISTINCT_RSD = 0.01
# Registers of the stored daily sketches, as a power of two: a standard error
# of about 0.7%, in 16 KB a day at most.
STORED_LOG_REGISTERS = 14
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Heavy hitters: products in at least SUPPORT of the items are reported,
# none below HALF_SUPPORT; the sketch tracks TRACKED items.
SUPPORT = 0.01
HALF_SUPPORT = 0.005
TRACKED = 10000
TOP_CANDIDATES = 400


def approx_distinct_customers_by_month(items: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per calendar month, with the exact item count."""
    dated = items.where(F.col("purchase_date").isNotNull())
    return dated.groupBy(
        F.year("purchase_date").cast("bigint").alias("purchase_year"),
        F.month("purchase_date").cast("bigint").alias("purchase_month"),
    ).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.approx_count_distinct("id_customer", DISTINCT_RSD).cast("double").alias("est_customers"),
    )


def approx_item_total_quantiles(items: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per payment method."""
    totals = items.select(
        "payment_method",
        line_total(F.col("quantity"), F.col("price"), F.col("discount")).alias("total"),
    ).where(F.col("total").isNotNull())
    qs = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = totals.groupBy("payment_method").agg(F.count(F.lit(1)).alias("n_items"), qs.alias("q"))
    return agg.select(
        "payment_method", "n_items",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_products(items: DataFrame) -> DataFrame:
    """Products sold most often, with estimated item counts.

    A frequent-items sketch over the product ids yields candidates with
    estimated counts; those above the midpoint between the two support
    levels are reported. The item total N comes from the same pass.
    """
    top = items.agg(
        F.expr(f"approx_top_k(id_product, {TOP_CANDIDATES}, {TRACKED})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    threshold = (SUPPORT + HALF_SUPPORT) / 2
    exploded = top.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").cast("bigint").alias("id_product"),
        F.col("t.count").cast("double").alias("est_items"))
    return exploded.where(F.col("id_product").isNotNull()
                          & (F.col("est_items") >= F.col("n") * threshold)).select("id_product", "est_items")


def add_customer_days(store: TableStore, items: DataFrame, table: str = "customer_days") -> DataFrame:
    """Add the customers of `items` to the stored sketches, one for each purchase date; returns them all.

    Stored items aren't read again: the new items' sketches are merged into
    the stored ones. Adding the same items again changes no estimate.
    """
    new = items.where("purchase_date is not null and id_customer is not null").groupBy("purchase_date").agg(
        F.hll_sketch_agg("id_customer", F.lit(STORED_LOG_REGISTERS)).alias("customers"))
    stored = store.read(table)
    if stored is not None:
        new = stored.unionByName(new).groupBy("purchase_date").agg(F.hll_union_agg("customers").alias("customers"))
    return store.replace(table, new)


def distinct_customers(days: DataFrame, first: str, last: str) -> float:
    """Estimated number of different customers who bought from the date `first` to `last`, from stored daily sketches."""
    wanted = days.where(F.col("purchase_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return float(wanted.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0)


def distinct_customers_between_months(days: DataFrame) -> DataFrame:
    """Estimated number of different customers for each pair of months with sales, from stored daily sketches.

    Each month's sketch joins the running one of every month it can follow,
    so a pair costs one merge, however many months lie between.
    """
    months = days.groupBy(F.trunc("purchase_date", "month").alias("last_month")).agg(F.hll_union_agg("customers").alias("customers"))
    earliest = months.agg(F.min("last_month").alias("earliest"))
    starts = F.explode(F.expr("sequence(earliest, last_month, interval 1 month)"))
    pairs = months.join(F.broadcast(earliest)).withColumn("first_month", starts)  # one row is joined to each month
    pairs = pairs.join(months.select(F.col("last_month").alias("first_month")), "first_month", "left_semi")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = pairs.withColumn("est_customers", F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double"))
    return merged.select("first_month", "last_month", "est_customers")
