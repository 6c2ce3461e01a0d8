"""Customers who are registered more than once, and their purchases under one id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.joins import hot_keys, salted_left_join
from ordermart.operators.linkage import same_people
from ordermart.storage import TableStore


def merge_duplicates(store: TableStore, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Store the customers with one row for each person, and the items under that row's id.

    `customers` are rows of the customer dimension, `items` order items, one
    row each. Returns the registrations that belong to a person with several:
    id_customer, id_master (the smallest of the person's ids, which stays) and
    num_items, the items bought under id_customer until now.
    """
    groups = same_people(customers.select(F.col("id_customer").alias("id"), "name", F.col("phone_num").alias("phone")))
    masters = store.replace("customer_masters", groups.select(F.col("id").alias("id_customer"), F.col("master").alias("id_master")))
    merged = masters.where("id_customer <> id_master")
    store.replace("dim_customer", customers.join(merged, "id_customer", "left_anti"))
    moved = salted_left_join(items, merged, "id_customer", hot_keys(items, ["id_customer"])["id_customer"], "id_order_item")
    store.replace("order_items", moved.withColumn("id_customer", F.coalesce("id_master", "id_customer")).select(*items.columns))
    bought = items.groupBy("id_customer").agg(F.count(F.lit(1)).alias("num_items"))
    return masters.join(bought, "id_customer", "left").select("id_customer", "id_master", F.coalesce("num_items", F.lit(0)).alias("num_items"))
