"""Core models: six dimensions and the order-item fact, full builds.

Join strategy. The fact is the only large join. Items and the status
dimension are both keyed by ``id_order_item``; the status dimension is a
plain aggregation (no window), so its hot items are pre-aggregated on
the map side. The small dimensions are pre-joined among themselves
(manager with department, product with warehouse) so the fact side
meets each key only once. Spark picks each join's form by the measured
size of its sides. Managers are looked up last: they are few beside
customers and products, so by then Spark mostly knows that it can
broadcast them, and their texts pass no shuffle. Product, customer and manager ids that hold a large
share of the items are found up front with a frequent-items sketch and
salted (`salted_left_join`), so the best-selling product, the wholesale
customer or the busiest manager never fills a single
shuffle partition. AQE skew splitting remains on as a second line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.expressions import line_total
from ordermart.functions.joins import hot_keys, salted_left_join
from ordermart.functions.repeats import REPEATS, unpacked


def dim_customer(people: DataFrame) -> DataFrame:
    """Staged people whose role is exactly 'customer'."""
    return people.where(F.col("role") == schemas.CUSTOMER_ROLE).select(
        F.col("id_person").alias("id_customer"),
        "name",
        "phone_num",
        F.col("start_date").alias("registration_date"),
    )


def dim_department(departments: DataFrame) -> DataFrame:
    """Departments with their head manager."""
    return departments.select("id_department", "name", F.col("id_head").alias("head_manager"))


def dim_manager(people: DataFrame, departments: DataFrame) -> DataFrame:
    """Managers and top managers with the department whose head is their head.

    The department is matched on the raw ``head`` before a head of 0 is
    replaced by the person's own id, so such a person has no department.
    """
    managers = people.where(F.col("role").isin(*schemas.MANAGER_ROLES))
    heads = departments.select(F.col("id_department"), F.col("id_head").alias("_dept_head"))
    joined = managers.join(heads, managers["head"] == heads["_dept_head"], "left")
    return joined.select(
        F.col("id_person").alias("id_manager"),
        "id_department",
        "name",
        "phone_num",
        F.when(F.col("head") == 0, F.col("id_person")).otherwise(F.col("head")).alias("id_head"),
        "start_date",
    )


PRODUCT_COLUMNS = ["id_product", "id_warehouse", "name", "category", "color", "price",
                   "description", "left_in_stock", "updated_at"]


def in_key_order(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key` ascending, the order dimensions are stored in."""
    return df.orderBy(F.col(key).asc_nulls_last())


def dim_product(products: DataFrame) -> DataFrame:
    """Distinct product attribute rows (stored in ascending id order, see `in_key_order`)."""
    return products.select(*PRODUCT_COLUMNS).distinct()


WAREHOUSE_COLUMNS = ["id_warehouse", "address", "id_responsible", "city_name", "region_name",
                     "geo_zone", "timezone", "population_class", "zip_code"]


def dim_warehouse(products: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct warehouse attribute sets joined to every directory row with the same city text.

    Stored in ascending warehouse id order, see `in_key_order`.
    """
    sites = products.select("id_warehouse", "warehouse_city", "warehouse_address",
                            "responsible_warehouse").distinct()
    cities = geo.select("city_name", "region_name", "geo_zone", "timezone",
                        "population_class", "zip_code")
    joined = sites.join(cities, sites["warehouse_city"] == cities["city_name"], "left")
    return joined.select(
        "id_warehouse",
        F.col("warehouse_address").alias("address"),
        F.col("responsible_warehouse").alias("id_responsible"),
        "city_name", "region_name", "geo_zone", "timezone", "population_class", "zip_code",
    )


def latest_event_per_item(logs: DataFrame) -> DataFrame:
    """One row per item: its latest event and the time it last shipped.

    Latest means greatest timestamp, NULL timestamps below all others,
    ties to the greater event id. It is a max over a struct rather than a
    ranked window, so Spark aggregates partially before the shuffle and
    an item with a huge event history never lands whole in one task.
    """
    ts = F.col("status_timestamp")
    ranked = F.struct(ts.isNotNull().alias("has_ts"), ts.alias("ts"),
                      F.col("id_status").alias("id_status"), F.col("status").alias("status"))
    agg = logs.groupBy("id_order_item").agg(
        F.max(ranked).alias("latest"),
        F.max(F.when(F.col("status") == "Shipped", ts)).alias("shipped_at"),
    )
    return agg.select(
        "id_order_item",
        F.col("latest.id_status").alias("id_status"),
        F.col("latest.status").alias("status"),
        F.col("latest.ts").alias("status_timestamp"),
        "shipped_at",
    )


def dim_status_log(logs: DataFrame) -> DataFrame:
    """Latest status event per order item, with the time it last shipped."""
    return latest_event_per_item(logs)


@dataclass
class Dimensions:
    """The dimensions the fact reads."""

    manager: DataFrame
    department: DataFrame
    product: DataFrame
    warehouse: DataFrame
    customer: DataFrame
    status: DataFrame


@dataclass
class HotKeys:
    """Product, customer and manager ids that hold a large share of the items, with the parts to split each into."""

    products: dict
    customers: dict
    managers: dict


def find_hot_keys(raw_items: DataFrame) -> HotKeys:
    """Hot product, customer and manager ids of an item source (one sketch pass per key column)."""
    found = hot_keys(raw_items, ["id_product", "id_customer", "id_manager"])
    return HotKeys(products=found["id_product"], customers=found["id_customer"], managers=found["id_manager"])


def fct_order_item(items: DataFrame, dims: Dimensions, hot: HotKeys | None = None) -> DataFrame:
    """Each staged item enriched with its dimensions and its line total.

    Every join is a left equi-join, so no item is lost. The warehouse join
    selects nothing but repeats an item once per directory match of its
    product's warehouse, exactly as the model defines. With ``hot`` keys,
    the product, customer and manager joins salt those keys so that their
    items spread over all shuffle partitions instead of filling one.
    """
    return unpacked(packed_fact(items, dims, hot))


def packed_fact(items: DataFrame, dims: Dimensions, hot: HotKeys | None = None) -> DataFrame:
    """`fct_order_item` with equal rows as one, and their number in the column ``repeats``."""
    status = dims.status.select(
        "id_order_item", F.col("status").alias("_latest_status"), F.col("shipped_at").cast("date").alias("_shipped_on"))
    managers = dims.manager.select("id_manager", F.col("name").alias("manager_name"), "id_department")
    departments = dims.department.select("id_department", F.col("name").alias("department"))
    manager_dept = managers.join(departments, "id_department", "left").drop("id_department")
    warehouses = dims.warehouse.groupBy(F.col("id_warehouse").alias("_wh")).agg(F.count(F.lit(1)).cast("int").alias("_matches"))
    products = dims.product.select("id_product", "id_warehouse", "left_in_stock")
    product_site = products.join(warehouses, products["id_warehouse"] == warehouses["_wh"], "left").drop("_wh")
    customers = dims.customer.select("id_customer", F.col("name").alias("customer_name"), "phone_num")

    with_status = items.join(status, "id_order_item", "left")
    with_product = salted_left_join(with_status, product_site, "id_product", hot and hot.products,
                                    spread_by="id_order_item")
    with_customer = salted_left_join(with_product, customers, "id_customer", hot and hot.customers,
                                     spread_by="id_order_item")
    enriched = salted_left_join(with_customer, manager_dept, "id_manager", hot and hot.managers,
                                spread_by="id_order_item")
    return enriched.select(
        "id_order_item", "id_order", "id_product", "id_customer", "id_manager", "id_warehouse",
        "customer_name", "phone_num", "manager_name", "department", "quantity", "price",
        F.col("purchase_date").alias("purchased_at"),
        F.col("_shipped_on").alias("shipped_at"),
        F.when(F.col("quantity") == 0, F.lit("Error")).otherwise(F.col("_latest_status")).alias("status"),
        "payment_method", "shipping_method", "discount", "left_in_stock",
        line_total(F.col("quantity"), F.col("price"), F.col("discount")).alias("total"),
        F.coalesce("_matches", F.lit(1)).alias(REPEATS),
    )


@dataclass
class Staged:
    """The six staging views."""

    order_items: DataFrame
    status_logs: DataFrame
    products: DataFrame
    people: DataFrame
    geo_directory: DataFrame
    departments: DataFrame


def build_dimensions(stg: Staged) -> Dimensions:
    """Full builds of all six dimensions from the staging views."""
    return Dimensions(
        manager=dim_manager(stg.people, stg.departments),
        department=dim_department(stg.departments),
        product=dim_product(stg.products),
        warehouse=dim_warehouse(stg.products, stg.geo_directory),
        customer=dim_customer(stg.people),
        status=dim_status_log(stg.status_logs),
    )
