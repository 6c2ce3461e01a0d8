"""Staging views: rename, cast and default NULLs; every row is kept.

They are lazy DataFrames, so Catalyst inlines them into whatever reads
them and prunes the columns nobody uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.expressions import whole_units


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Typed order items: a missing quantity becomes 0 and the price is rounded to whole units."""
    return raw.select(
        F.col("id_order_item").cast("bigint"),
        F.col("id_order").cast("bigint"),
        F.col("id_product").cast("bigint"),
        F.col("id_customer").cast("bigint"),
        F.col("id_manager").cast("bigint"),
        F.coalesce(F.col("quantity").cast("int"), F.lit(0)).alias("quantity"),
        whole_units(F.col("price")).alias("price"),
        F.col("purchase_date").cast("date"),
        F.col("payment_method"),
        F.col("shipping_method"),
        F.col("discount").cast("int"),
    )


def stg_status_logs(raw: DataFrame) -> DataFrame:
    """Typed status events; timestamps stay zone-less."""
    return raw.select(
        F.col("id_order_item").cast("bigint"),
        F.col("id_status").cast("bigint"),
        F.col("status"),
        F.col("status_timestamp").cast("timestamp_ntz"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Typed products; missing stock becomes 0 and the list price stays a decimal."""
    return raw.select(
        F.col("id").cast("bigint").alias("id_product"),
        F.col("id_warehouse").cast("bigint"),
        "warehouse_city",
        "warehouse_address",
        F.col("responsible_warehouse").cast("bigint"),
        "name",
        "color",
        "category",
        F.col("price").cast("decimal(10,2)"),
        "description",
        F.coalesce(F.col("left_in_stock").cast("int"), F.lit(0)).alias("left_in_stock"),
        F.col("updated_at").cast("date"),
    )


def stg_people(raw: DataFrame) -> DataFrame:
    """Typed people; a missing supervisor becomes 0 and the free-text department is dropped."""
    return raw.select(
        F.col("id_person").cast("bigint"),
        "role",
        "name",
        "phone_num",
        F.coalesce(F.col("manager_id").cast("bigint"), F.lit(0).cast("bigint")).alias("id_manager"),
        F.col("head").cast("bigint"),
        F.col("start_date").cast("date"),
    )


def stg_geo_directory(raw: DataFrame) -> DataFrame:
    """City directory with renamed columns, zip code as text and the load stamp as loaded_at."""
    return raw.select(
        F.col("city").alias("city_name"),
        F.col("region").alias("region_name"),
        F.col("zip_code").cast("string"),
        "area_type",
        "population_class",
        "timezone",
        "geo_zone",
        F.col("processed_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def stg_departments(raw: DataFrame) -> DataFrame:
    """Department seed with renamed columns."""
    return raw.select(
        F.col("id").cast("bigint").alias("id_department"),
        "name",
        F.col("head_id").cast("bigint").alias("id_head"),
    )
