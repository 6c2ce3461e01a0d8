"""What changes and what repeats: breaks in a warehouse's share of sales, routes through the statuses, returning customers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.storage import use_checkpoint_dir

#: Share of the items, as one in so many, that must follow a path for it to be reported.
ONE_IN = 100
#: Cost of one more break, in logarithms of the number of days.
BREAK_COST = 3


# -- routes through the statuses -----------------------------------------------
def status_routes(logs: DataFrame) -> DataFrame:
    """How many items (column items) took each route: their statuses in the order in which they first had them."""
    order = F.struct(F.col("status_timestamp").isNotNull().alias("timed"), "status_timestamp", "id_status")
    first = logs.where("status is not null").groupBy("id_order_item", "status").agg(F.min(order).alias("first"))
    steps = first.groupBy("id_order_item").agg(F.sort_array(F.collect_list(F.struct("first", "status")))["status"].alias("route"))
    return steps.groupBy("route").agg(F.count(F.lit(1)).alias("items"))


def common_status_paths(logs: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Every path through the statuses that at least one in `one_in` items follow, with or without others between.

    Paths grow by one status at a time, and only common ones grow on: what
    follows a rare path is rare too. Each pass keeps, for every common path,
    the routes that hold it and what is left of them.
    """
    use_checkpoint_dir(logs.sparkSession)
    routes = status_routes(logs).checkpoint()
    total = routes.agg(F.sum("items")).first()[0] or 0
    grown = routes.select(F.array().cast("array<string>").alias("path"), F.col("route").alias("rest"), "items")
    found = None
    while True:
        steps = grown.select("path", "rest", "items", F.posexplode("rest").alias("at", "status"))
        longer = steps.select(F.concat("path", F.array("status")).alias("path"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "items")
        common = longer.groupBy("path").agg(F.sum("items").alias("num_items")).where(F.col("num_items") * one_in >= total).checkpoint()
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            break
        grown = longer.join(common, "path", "left_semi").checkpoint()
    return found.select(F.array_join("path", " > ").alias("path"), F.size("path").alias("num_statuses"), "num_items", (F.col("num_items") / total).alias("share"))


# -- returning customers ---------------------------------------------------------
def customer_cohorts(items: DataFrame) -> DataFrame:
    """Per month of the first purchase and months since then: customers who bought, their items, and their share of the cohort."""
    months = items.where("id_customer is not null and purchase_date is not null").groupBy(
        "id_customer", F.trunc("purchase_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("items"))
    since = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("id_customer")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = since.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("num_customers"), F.sum("items").alias("num_items"))
    started = F.first("num_customers").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return counts.withColumn("retention", F.col("num_customers") / started)


# -- breaks in the share of sales ---------------------------------------------------
def best_breaks(sold: np.ndarray, total: np.ndarray) -> list[int]:
    """Where to cut a series of days so that each run has a share of its own, at the least cost.

    A run costs the surprise of its items at the run's own share, and each
    cut BREAK_COST * ln(days). For each day in turn, the best cuts before it
    follow from those of the days before.
    """
    n = len(sold)
    own, every = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (sold, total))
    cost, cuts, last = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        x, t = own[end] - own[:end], every[end] - every[:end]
        run = -x * np.log(np.where(x > 0, x, 1) / np.where(x > 0, t, 1))
        run[1:] += cost[1:end] + BREAK_COST * np.log(n)
        used = cuts[:end] + (np.arange(end) > 0)
        near = np.flatnonzero(run <= run.min() + 1e-9)
        start = near[used[near].argmin()]
        cost[end], cuts[end], last[end] = run[start], used[start], start
    found, at = [], last[n]
    while at > 0:
        found.append(int(at))
        at = last[at]
    return found[::-1]


def sales_breaks(sold: DataFrame) -> DataFrame:
    """Days on which a warehouse's share of all sales changed lastingly; `sold` has a row (id_warehouse, day) for each item.

    Growth and season move all warehouses alike and leave their shares as
    they are. Items are counted per warehouse and day first, so a task holds
    one number for each day, however large the warehouse.
    """
    daily = sold.where("id_warehouse is not null and day is not null").groupBy("id_warehouse", "day").agg(F.count(F.lit(1)).alias("items"))
    totals = {r["day"]: r["items"] for r in daily.groupBy("day").agg(F.sum("items").alias("items")).orderBy("day").collect()}  # a row for each day
    days, total = list(totals), np.array(list(totals.values()))

    def breaks(rows: pa.Table) -> pa.Table:
        own = dict(zip(rows["day"].to_pylist(), rows["items"].to_pylist(), strict=True))
        items = np.array([own.get(d, 0) for d in days])
        edges = [0, *best_breaks(items, total), len(days)]
        shares = [items[a:b].sum() / total[a:b].sum() for a, b in zip(edges, edges[1:], strict=False)]
        return pa.table({
            "id_warehouse": pa.array([rows["id_warehouse"][0].as_py()] * (len(edges) - 2), pa.int64()),
            "break_date": pa.array([days[i] for i in edges[1:-1]], pa.date32()),
            "share_before": pa.array(shares[:-1], pa.float64()), "share_after": pa.array(shares[1:], pa.float64())})

    return daily.groupBy("id_warehouse").applyInArrow(breaks, "id_warehouse long, break_date date, share_before double, share_after double")
