"""Analytics reports over the order-item fact.

Where a report joins the fact to a dimension only to group by it, the
fact is aggregated first (partial aggregation runs before the shuffle)
and only the per-key partial results meet the dimension. The join then
touches one row per product or manager instead of one per item, and a
hot key costs one partial row per map task.

The fact may be packed; the rows of `not_in_stock` are then packed too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.expressions import (
    SALES_TYPE, SCORECARD_COLUMNS, count_items, count_rows, count_where, joined_list, line_total, rollup_scorecard, sales, scorecard,
    weekday_name,
)
from ordermart.functions.joins import salted_left_join
from ordermart.functions.repeats import REPEATS, repeats, with_texts
from ordermart.operators.linkage import nearest_names
from ordermart.plans.core import HotKeys

FAILED_FOR_ORDERS = ["Error", "Cancelled", "Returned"]


def agg_orders(fact: DataFrame) -> DataFrame:
    """Per-order summary of the items that did not fail."""
    return with_texts(packed_agg_orders(fact))


def packed_agg_orders(fact: DataFrame) -> DataFrame:
    """`agg_orders` with its lists as packed texts."""
    copies = repeats(fact)
    kept = fact.where(F.col("status").isNotNull() & ~F.col("status").isin(*FAILED_FOR_ORDERS))
    listed = ["manager_name", "department", "status"]
    return kept.groupBy("id_order").agg(
        count_items(copies).alias("num_of_items"),
        F.min("customer_name").alias("customer_name"),
        F.min("phone_num").alias("phone_num"),
        joined_list("manager_name", ", ", "id_order_item", copies, listed).alias("manager"),
        joined_list("department", "/", "id_order_item", copies, listed).alias("department"),
        joined_list("status", "/", "id_order_item", copies, listed).alias("status"),
        sales(F.col("total") * copies).alias("total_for_order"),
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Item count and sales per day of month and month, years merged."""
    copies = repeats(fact)
    return fact.groupBy(
        F.dayofmonth("purchased_at").cast("bigint").alias("purchased_day"),
        F.month("purchased_at").cast("bigint").alias("purchased_month"),
    ).agg(count_rows(copies).alias("total_items"), sales(F.col("total") * copies).alias("total_sales"))


def best_day_of_week(fact: DataFrame) -> DataFrame:
    """Item count and sales per weekday of purchase, best-selling weekday first."""
    copies = repeats(fact)
    return (
        fact.groupBy(weekday_name(F.col("purchased_at")).alias("purchased_day_of_week"))
        .agg(count_rows(copies).alias("total_items"), sales(F.col("total") * copies).alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("purchased_day_of_week"))
    )


def top_products_by_orders(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Item count, sales and attributes per product name, most-sold name first, no limit."""
    copies = repeats(fact)
    per_product = fact.groupBy("id_product").agg(
        count_rows(copies).alias("n"),
        sales(F.col("total") * copies).alias("s"),
        F.min("department").alias("dep"),
    )
    attrs = product.select("id_product", "name", "description", "color")
    joined = per_product.join(attrs, "id_product", "left")
    return (
        joined.groupBy(F.col("name").alias("product_name"))
        .agg(
            F.sum("n").cast("bigint").alias("total_orders"),
            sales(F.col("s")).alias("total_sales"),
            F.min("description").alias("description"),
            F.min("color").alias("color"),
            F.min("dep").alias("department"),
        )
        .orderBy(F.col("total_orders").desc(), F.col("product_name"))
    )


def _with_product_and_manager(items: DataFrame, products: DataFrame, managers: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Fact rows with columns of their product and manager; rows of `hot` ids are spread over several tasks."""
    with_product = salted_left_join(items, products, "id_product", hot and hot.products, "id_order_item")
    return salted_left_join(with_product, managers, "id_manager", hot and hot.managers, "id_order_item")


def unsuccessful_items(fact: DataFrame, product: DataFrame, manager: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Cancelled, returned and failed items per product name, most declines first."""
    return with_texts(packed_unsuccessful_items(fact, product, manager, hot))


def packed_unsuccessful_items(fact: DataFrame, product: DataFrame, manager: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """`unsuccessful_items` with its lists as packed texts, so that sorting doesn't move the long ones.

    The status filter runs before the joins, so only failed items are
    joined; the lists follow ascending item id.
    """
    copies = repeats(fact)
    failed = fact.where(F.col("status").isin(*schemas.UNSUCCESSFUL_STATUSES))
    attrs = product.select("id_product", F.col("name").alias("_product_name"),
                           F.col("description").alias("_description"), F.col("color").alias("_color"))
    phones = manager.select("id_manager", F.col("phone_num").alias("_manager_phone"))
    joined = _with_product_and_manager(failed, attrs, phones, hot)
    listed = ["status", "manager_name", "_manager_phone"]
    return (
        joined.groupBy(F.col("_product_name").alias("product_name"))
        .agg(
            count_items(copies).alias("num_of_declines"),
            joined_list("status", ", ", "id_order_item", copies, listed).alias("status"),
            F.min("_description").alias("description"),
            F.min("_color").alias("color"),
            joined_list("manager_name", ", ", "id_order_item", copies, listed).alias("manager"),
            joined_list("_manager_phone", ", ", "id_order_item", copies, listed).alias("manager_phone"),
            F.min("department").alias("department"),
            sales(F.col("total") * copies).alias("total_loss"),
        )
        .orderBy(F.col("num_of_declines").desc(), F.col("product_name"))
    )


def not_in_stock(fact: DataFrame, product: DataFrame, manager: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Every item whose product shows no stock, for restocking follow-up; repeats kept."""
    empty = fact.where(F.col("left_in_stock") == 0)
    attrs = product.select("id_product", F.col("name").alias("product_name"), "description")
    phones = manager.select("id_manager", F.col("phone_num").alias("manager_phone"))
    joined = _with_product_and_manager(empty, attrs, phones, hot)
    return joined.select("id_order", "id_manager", "product_name", "description", "manager_name",
                         "manager_phone", "department", "status", *[c for c in fact.columns if c == REPEATS])


def stats_by_manager(fact: DataFrame, manager: DataFrame) -> DataFrame:
    """Manager scorecard with the sales rank inside the department."""
    copies = repeats(fact)
    per_manager = fact.groupBy("id_manager").agg(
        F.min("manager_name").alias("manager_name"),
        F.min("department").alias("department"),
        *scorecard(copies),
    )
    dims = manager.select("id_manager", "phone_num", "id_head", "start_date")
    joined = per_manager.join(dims, "id_manager", "left")
    # A manager id stored twice in the dimension repeats its items, as a row-level join would.
    rolled = joined.groupBy("id_manager").agg(
        F.min("manager_name").alias("manager_name"),
        F.min("department").alias("department"),
        F.min("phone_num").alias("phone_num"),
        F.min("id_head").alias("head_manager"),
        F.min("start_date").alias("start_date"),
        *rollup_scorecard(),
    )
    rank_window = Window.partitionBy("department").orderBy(F.col("total_sales").desc_nulls_last())
    return rolled.select(
        F.rank().over(rank_window).cast("bigint").alias("rating_by_sales_in_dep"),
        "id_manager", "manager_name", "department", "phone_num", "head_manager", "start_date",
        *SCORECARD_COLUMNS,
    )


def stats_by_department(fact: DataFrame, manager: DataFrame, department: DataFrame) -> DataFrame:
    """Department scorecard with head and manager head count, best department first."""
    copies = repeats(fact)
    per_manager = fact.groupBy("department", "id_manager").agg(*scorecard(copies))
    head_count = (manager.where(F.col("id_department").isNotNull())
                  .groupBy("id_department").agg(F.count(F.lit(1)).alias("_managers")))
    mgr = manager.select("id_manager", F.col("id_department").alias("_mgr_dept"))
    heads = department.select(F.col("id_department").alias("_dept_id"), F.col("head_manager").alias("_head"))
    joined = (
        per_manager.join(mgr, "id_manager", "left")
        .join(heads, F.col("_mgr_dept") == F.col("_dept_id"), "left")
        .join(head_count, F.col("_mgr_dept") == head_count["id_department"], "left")
    )
    return (
        joined.groupBy("department")
        .agg(F.max("_head").alias("head_manager"),
             F.max("_managers").cast("bigint").alias("managers_per_dep"),
             *rollup_scorecard())
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("department"))
    )


def sales_by_calendar_date(fact: DataFrame) -> DataFrame:
    """Item counts by outcome and sales per calendar purchase date, years kept apart."""
    copies = repeats(fact)
    st = F.col("status")
    return fact.groupBy("purchased_at").agg(
        count_rows(copies).alias("total_items"),
        sales(F.col("total") * copies).alias("total_sales"),
        count_where(st.isin(*schemas.SUCCESSFUL_STATUSES), copies).alias("successful_items"),
        count_where(st.isin(*schemas.UNSUCCESSFUL_STATUSES), copies).alias("unsuccessful_items"),
    )


def monthly_department_sales(fact: DataFrame) -> DataFrame:
    """Items and sales per calendar month and department."""
    copies = repeats(fact)
    return fact.groupBy(
        F.year("purchased_at").cast("bigint").alias("purchase_year"),
        F.month("purchased_at").cast("bigint").alias("purchase_month"),
        "department",
    ).agg(count_rows(copies).alias("total_items"), sales(F.col("total") * copies).alias("total_sales"))


def customer_sales_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, items, sales and first and last purchase date.

    Distinct orders are counted after a pre-aggregation per
    (customer, order), so the hot wholesale customer contributes one
    partial row per order instead of a set of all its orders in one task.
    """
    copies = repeats(fact)
    per_order = fact.groupBy("id_customer", "id_order").agg(
        F.min("customer_name").alias("_name"),
        count_rows(copies).alias("_items"),
        sales(F.col("total") * copies).alias("_sales"),
        F.min("purchased_at").alias("_first"),
        F.max("purchased_at").alias("_last"),
    )
    return per_order.groupBy("id_customer").agg(
        F.min("_name").alias("customer_name"),
        F.count("id_order").alias("num_orders"),
        F.sum("_items").cast("bigint").alias("num_items"),
        F.sum("_sales").cast(SALES_TYPE).alias("total_sales"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
    )


def sales_by_warehouse(fact: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Items and sales per stocking warehouse with the regions its city resolves to."""
    copies = repeats(fact)
    per_wh = fact.groupBy("id_warehouse").agg(
        count_rows(copies).alias("total_items"), sales(F.col("total") * copies).alias("total_sales"))
    regions = (
        warehouse.where(F.col("region_name").isNotNull())
        .select("id_warehouse", "region_name").distinct()
        .groupBy("id_warehouse")
        .agg(F.array_join(F.sort_array(F.collect_list("region_name")), ", ").alias("regions"))
    )
    return per_wh.join(regions, "id_warehouse", "left").select(
        "id_warehouse", "total_items", "total_sales", "regions")


OPEN_STATUSES = ["Pending", "Shipped"]


def stale_open_items(fact: DataFrame, as_of, stale_days: int = 14) -> DataFrame:
    """Per manager: items still open (Pending or Shipped) and how many are older than `stale_days`.

    ``as_of`` is the day the age is measured from; items purchased on or
    before ``as_of - stale_days`` count as stale. Most stale first.
    """
    copies = repeats(fact)
    open_items = fact.where(F.col("status").isin(*OPEN_STATUSES))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), stale_days)
    return (
        open_items.groupBy("id_manager")
        .agg(F.min("manager_name").alias("manager_name"),
             F.min("department").alias("department"),
             count_rows(copies).alias("open_items"),
             count_where(F.col("purchased_at") <= cutoff, copies).alias("stale_items"),
             F.min("purchased_at").alias("oldest_open_purchase"))
        .orderBy(F.col("stale_items").desc(), F.col("id_manager"))
    )


def _event_order() -> Column:
    """Sort key of status events: missing times first, ties by event id."""
    return F.struct(F.col("status_timestamp").isNotNull().alias("timed"), "status_timestamp", "id_status")


def status_transition_counts(logs: DataFrame) -> DataFrame:
    """How often each item moves from one status to another, and how often that repeats an earlier status.

    An item's events are first ordered within each day, then day after day,
    so the item whose feed loops is spread over as many groups as it has days.
    """
    events = logs.dropDuplicates(["id_status"]).select("id_order_item", "status", _event_order().alias("at"))
    key = ["id_order_item", F.to_date("at.status_timestamp")]
    in_day = Window.partitionBy(*key).orderBy("at")
    steps = events.withColumn("previous", F.lag(F.struct("status")).over(in_day))
    within = steps.where("previous is not null").select(
        "id_order_item", F.col("previous.status").alias("from_status"), F.col("status").alias("to_status"), "at")

    days = events.groupBy("id_order_item", F.to_date("at.status_timestamp").alias("day")).agg(
        F.min(F.struct("at", "status")).alias("first"), F.max(F.struct("at", "status")).alias("last"))
    by_day = Window.partitionBy("id_order_item").orderBy(F.col("day").asc_nulls_first())
    between = days.withColumn("previous", F.lag("last").over(by_day)).where("previous is not null").select(
        "id_order_item", F.col("previous.status").alias("from_status"), F.col("first.status").alias("to_status"), "first.at")

    counts = within.unionByName(between).groupBy("id_order_item", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.min("at").alias("at"))
    # A status is new only at its first event, unless the item began with it.
    item, reached = Window.partitionBy("id_order_item"), Window.partitionBy("id_order_item", "to_status")
    began = F.min(F.struct("at", "from_status")).over(item)["from_status"]
    new = (F.col("at") == F.min("at").over(reached)) & ~F.col("to_status").eqNullSafe(began)
    return counts.select("id_order_item", "from_status", "to_status", "transitions",
                         (F.col("transitions") - new.cast("bigint")).alias("loops"))


def shipping_times(items: DataFrame, product: DataFrame, status: DataFrame, hot_products: list | None = None) -> DataFrame:
    """Days from purchase to shipping per warehouse and shipping method: counts, median and 90th percentile."""
    shipped = items.select("id_order_item", "id_product", "shipping_method", "purchase_date").join(
        status.select("id_order_item", "shipped_at"), "id_order_item", "left")
    located = salted_left_join(shipped, product.select("id_product", "id_warehouse").distinct(), "id_product",
                               hot_products, spread_by="id_order_item")
    days = located.withColumn("days", F.datediff(F.col("shipped_at").cast("date"), "purchase_date"))
    at_share = lambda p: F.expr(f"percentile_disc({p}) within group (order by days)").cast("int")
    return days.groupBy("id_warehouse", "shipping_method").agg(
        F.count(F.lit(1)).alias("num_items"), F.count("days").alias("shipped_items"),
        at_share(0.5).alias("median_days"), at_share(0.9).alias("p90_days"))


def products_bought_together(items: DataFrame, product: DataFrame, hot_products: list | None = None) -> DataFrame:
    """Every pair of product names that some order contains together, with its lift.

    A lift above 1 means that the two are bought together more often than
    their own order counts would suggest.
    """
    names = product.where(F.col("name").isNotNull()).select("id_product", "name").distinct()
    named = salted_left_join(items.where(F.col("id_order").isNotNull()).select("id_order_item", "id_order", "id_product"),
                             names, "id_product", hot_products, spread_by="id_order_item")
    baskets = named.where(F.col("name").isNotNull()).select("id_order", "name").distinct()
    per_name = baskets.groupBy("name").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = F.lit(baskets.select("id_order").distinct().count())
    a, b = baskets.withColumnRenamed("name", "product_a"), baskets.withColumnRenamed("name", "product_b")
    pairs = a.join(b, "id_order").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("num_orders"))
    counted = (pairs.join(per_name.toDF("product_a", "orders_a"), "product_a")
               .join(per_name.toDF("product_b", "orders_b"), "product_b"))
    lift = F.col("num_orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "num_orders", "orders_a", "orders_b", lift.alias("lift"))


def restated_monthly_sales(items: DataFrame, logs: DataFrame) -> DataFrame:
    """Each purchase month's sales as known when the month closed and as known now.

    `items` are staged order items with `entered_at`, `logs` staged status
    events with `received_at`: when each reached the source. Events are
    reduced per item and month of receipt before they meet the items.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    latest = F.max(F.struct(_event_order().alias("at"), "status"))
    known = logs.groupBy("id_order_item", month("received_at").alias("received")).agg(latest.alias("latest"))
    sold = items.select("id_order_item", month("purchase_date").alias("month"), month("entered_at").alias("entered"), "quantity",
                        line_total(F.col("quantity"), F.col("price"), F.col("discount")).alias("total"))
    at_close = F.when(F.col("received") <= F.col("month"), F.col("latest"))
    states = sold.join(known, "id_order_item", "left").groupBy("id_order_item", "month", "entered", "quantity", "total").agg(
        F.max(at_close)["status"].alias("closed_status"), F.max("latest")["status"].alias("current_status"))
    counts = lambda status: F.coalesce((F.col("quantity") != 0) & ~F.col(status).isin(*FAILED_FOR_ORDERS), F.lit(False))
    states = states.select("month", "total", counts("current_status").alias("current"),
                           (counts("closed_status") & (F.col("entered") <= F.col("month"))).alias("closed"))
    amount = lambda flag: F.coalesce(sales(F.when(F.col(flag), F.col("total"))), F.lit(0)).cast(SALES_TYPE)
    return states.groupBy("month").agg(
        F.count_if("closed").alias("closed_items"), amount("closed").alias("closed_sales"),
        F.count_if("current").alias("current_items"), amount("current").alias("current_sales"),
        F.count_if(F.expr("current and not closed")).alias("gained_items"),
        F.count_if(F.expr("closed and not current")).alias("lost_items"))


def sales_cube(fact: DataFrame) -> DataFrame:
    """Items and sales by department, warehouse and month, with every subtotal.

    The all_* columns tell a total over a dimension from that dimension's NULL.
    The fact is summed once at the finest level, and the cube adds up the sums.
    """
    copies = repeats(fact)
    dimensions = ["department", "id_warehouse", "month"]
    finest = fact.withColumn("month", F.trunc("purchased_at", "month")).groupBy(*dimensions).agg(
        count_rows(copies).alias("items"), sales(F.col("total") * copies).alias("sales"))
    flags = {"all_departments": "department", "all_warehouses": "id_warehouse", "all_months": "month"}
    return finest.cube(*dimensions).agg(
        *[(F.grouping(c) == 1).alias(flag) for flag, c in flags.items()],
        F.sum("items").alias("total_items"), F.sum("sales").cast(SALES_TYPE).alias("total_sales"))


ENDING_STATUSES = ["Delivered", "Cancelled"]


def delivery_time_curves(items: DataFrame, logs: DataFrame, product: DataFrame, hot_products: dict | None = None) -> DataFrame:
    """Per warehouse, the share of items still waiting after so many days (Kaplan-Meier estimate).

    Items without an end wait until the last event of the whole feed; they
    and cancelled ones count as waiting up to their day, and not after it.
    """
    ending = F.struct("status_timestamp", (F.col("status") != "Delivered").alias("cancelled"))
    ends = logs.where(F.col("status").isin(*ENDING_STATUSES) & F.col("status_timestamp").isNotNull()).groupBy("id_order_item").agg(F.min(ending).alias("end"))
    heard = F.lit(logs.agg(F.max("status_timestamp")).first()[0]).cast("timestamp_ntz")
    waited = items.select("id_order_item", "id_product", "purchase_date").join(ends, "id_order_item", "left").select(
        "id_order_item", "id_product", F.datediff(F.coalesce("end.status_timestamp", heard).cast("date"), "purchase_date").alias("days"),
        F.coalesce(~F.col("end.cancelled"), F.lit(False)).alias("arrived")).where("days >= 0")
    located = salted_left_join(waited, product.select("id_product", "id_warehouse").distinct(), "id_product", hot_products, "id_order_item")
    per_day = located.groupBy("id_warehouse", "days").agg(F.count(F.lit(1)).alias("items"), F.count_if("arrived").alias("delivered"))
    site = Window.partitionBy("id_warehouse")
    at_risk = F.sum("items").over(site.orderBy(F.desc("days")))
    curve = per_day.withColumn("at_risk", at_risk).where("delivered > 0")
    waiting = F.product(1 - F.col("delivered") / F.col("at_risk")).over(site.orderBy("days"))
    return curve.select("id_warehouse", "days", "at_risk", "delivered", waiting.alias("still_waiting"))


def match_warehouse_cities(products: DataFrame, geo: DataFrame) -> DataFrame:
    """The directory city that is probably meant by each warehouse city that isn't in the directory as spelt."""
    cities = products.where("warehouse_city is not null").groupBy("warehouse_city").agg(F.count(F.lit(1)).alias("num_products"))
    directory = geo.select(F.col("city").alias("name")).distinct()
    unknown = cities.join(directory, cities["warehouse_city"] == directory["name"], "left_anti")
    found = nearest_names(unknown.select(F.col("warehouse_city").alias("name")), directory)
    return unknown.join(found, unknown["warehouse_city"] == found["name"]).select(
        "warehouse_city", F.col("match").alias("matched_city"), "edits", "num_products")
