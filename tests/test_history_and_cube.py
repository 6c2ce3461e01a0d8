"""Warehouses at purchase, delivery curves, the sales cube and stored customer sketches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart import queries, storage
from ordermart.operators import sketches
from ordermart.plans import history, marts
from tests.conftest import as_bag

D = dt.date


def test_version_in_force_by_hand(spark):
    versions = [(1, "A", "x", 5, D(2024, 1, 10), D(2024, 2, 1)), (1, "B", None, None, D(2024, 2, 1), None), (2, "C", "y", 6, D(2024, 1, 1), D(2024, 1, 5))]
    past = spark.createDataFrame(versions, "id_warehouse long, city string, address string, id_responsible long, valid_from date, valid_to date")
    asked = [(1, D(2024, 1, 9)), (1, D(2024, 1, 10)), (1, D(2024, 1, 31)), (1, D(2024, 2, 1)), (1, D(2025, 1, 1)), (2, D(2024, 1, 5)), (3, D(2024, 1, 5))]
    found = history.in_force(spark.createDataFrame(asked, "id_warehouse long, day date"), past)
    cities = {(r["id_warehouse"], r["day"]): r["found"] and r["found"]["city"] for r in found.collect()}
    assert cities == dict(zip(asked, [None, "A", "A", "B", "B", None, None], strict=True))


def test_delivery_curve_by_hand(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    items = spark.createDataFrame([(i, 1, day(0).date()) for i in range(1, 7)] + [(7, 1, None), (8, 9, day(5).date())], "id_order_item long, id_product long, purchase_date date")
    events = [(1, "Delivered", day(2)), (2, "Cancelled", day(2)), (2, "Delivered", day(3)), (3, "Cancelled", day(4)), (3, "Delivered", day(4)),
              (4, "Delivered", day(6)), (4, "Delivered", None), (6, "Shipped", day(8)), (7, "Delivered", day(1)), (8, "Delivered", day(4))]
    logs = spark.createDataFrame(events, "id_order_item long, status string, status_timestamp timestamp_ntz")
    product = spark.createDataFrame([(1, 40)], "id_product long, id_warehouse long")
    found = [tuple(r) for r in marts.delivery_time_curves(items, logs, product).orderBy("days").collect()]
    # Item 2 leaves after 2 days; items 5 and 6 still wait after 8.
    assert [r[:4] for r in found] == [(40, 2, 6, 1), (40, 4, 4, 1), (40, 6, 3, 1)]
    assert [round(r[4], 9) for r in found] == [round(x, 9) for x in (5 / 6, 5 / 6 * 3 / 4, 5 / 6 * 3 / 4 * 2 / 3)]


def test_sales_cube_adds_up(spark):
    rows = [("A", 1, D(2024, 1, 3), "1.50"), ("A", 1, D(2024, 1, 9), "2.50"), ("A", None, D(2024, 2, 1), None), (None, 1, D(2024, 2, 2), "4.00"),
            (None, 1, None, "5.00"), (None, 1, None, "5.00"), ("a ", 2, D(2023, 1, 1), None)]
    fact = spark.createDataFrame([(d, w, m, t and Decimal(t)) for d, w, m, t in rows], "department string, id_warehouse long, purchased_at date, total decimal(14,2)")
    want = defaultdict(lambda: [0, None])
    for department, site, bought, total in rows:
        for choice in range(8):
            over = [bool(choice >> i & 1) for i in range(3)]
            values = [None if o else v for o, v in zip(over, (department, site, bought and bought.replace(day=1)), strict=True)]
            sums = want[(*values, *over)]
            sums[0] += 1
            sums[1] = sums[1] if total is None else (sums[1] or 0) + Decimal(total)
    found = marts.sales_cube(fact)
    assert as_bag(found.collect()) == as_bag([(*k, *v) for k, v in want.items()])
    assert found.schema["total_sales"].dataType.simpleString() == "decimal(24,2)"
    assert marts.sales_cube(fact.where("false")).collect() == []


def test_customer_days_grow_without_their_old_items(spark):
    store = storage.fresh_store(spark, "test-customer-days")
    items = spark.range(40000).select((F.col("id") % 30000).alias("id_customer"), F.expr("date_add(date'2024-01-30', cast(id % 4 as int))").alias("purchase_date"))
    odd = spark.createDataFrame([(None, D(2024, 1, 30)), (1, None)], "id_customer long, purchase_date date")
    for part in (0, 1, 0):
        days = sketches.add_customer_days(store, items.where(F.col("id_customer") % 2 == part).unionByName(odd))
    assert days.count() == days.select("purchase_date").distinct().count() == 4
    assert abs(sketches.distinct_customers(days, "2024-01-01", "2024-12-31") - 30000) < 1500
    one_day = items.where("purchase_date = date'2024-01-31'").select("id_customer").distinct().count()
    assert abs(sketches.distinct_customers(days, "2024-01-31", "2024-01-31") - one_day) < 0.05 * one_day
    assert sketches.distinct_customers(days, "2023-01-01", "2023-12-31") == 0
