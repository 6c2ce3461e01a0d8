"""Declared schemas of the raw tables and the value lists the rules check.

Declaring every raw schema up front saves an inference pass over the
sources, keeps zip codes as text (leading zeros survive) and makes a
malformed value fail the load instead of silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(), "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(),
    "DECIMAL(10,2)": DecimalType(10, 2), "DECIMAL(14,2)": DecimalType(14, 2),
    "DECIMAL(24,2)": DecimalType(24, 2),
}


def schema_of(ddl: str) -> StructType:
    """Build a StructType from 'name TYPE, ...' text without needing a Spark session."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip().upper()], True))
    return StructType(fields)


# Source tables as the loaders receive them.
ORDER_ITEMS = schema_of(
    "id_order_item BIGINT, id_order BIGINT, id_product BIGINT, id_customer BIGINT, "
    "id_manager BIGINT, quantity INT, price DECIMAL(10,2), purchase_date DATE, "
    "payment_method STRING, shipping_method STRING, discount INT"
)
STATUS_LOGS = schema_of(
    "id_order_item BIGINT, id_status BIGINT, status STRING, status_timestamp TIMESTAMP_NTZ"
)
PRODUCTS = schema_of(
    "id BIGINT, id_warehouse BIGINT, warehouse_city STRING, warehouse_address STRING, "
    "responsible_warehouse BIGINT, name STRING, color STRING, category STRING, "
    "description STRING, price DECIMAL(10,2), left_in_stock INT, updated_at DATE"
)
PEOPLE = schema_of(
    "id_person BIGINT, role STRING, name STRING, phone_num STRING, manager_id BIGINT, "
    "head BIGINT, department STRING, start_date DATE"
)
GEO_DIRECTORY = schema_of(
    "city STRING, region STRING, zip_code STRING, area_type STRING, "
    "population_class STRING, timezone STRING, geo_zone STRING"
)
DEPARTMENTS = schema_of("id BIGINT, name STRING, head_id BIGINT")

SOURCE_SCHEMAS: dict[str, StructType] = {
    "order_items": ORDER_ITEMS,
    "status_logs": STATUS_LOGS,
    "products": PRODUCTS,
    "people": PEOPLE,
    "geo_directory": GEO_DIRECTORY,
    "departments": DEPARTMENTS,
    # Changes made to order items after their extract: the item's whole row after each.
    "order_item_changes": StructType(
        list(schema_of("id_change BIGINT, operation STRING, changed_at TIMESTAMP_NTZ").fields) + list(ORDER_ITEMS.fields)),
    # The feeds of a shop that also records when each row reached the source.
    "clean_order_items": StructType(list(ORDER_ITEMS.fields) + [StructField("entered_at", TimestampNTZType(), True)]),
    "clean_status_logs": StructType(list(STATUS_LOGS.fields) + [StructField("received_at", TimestampNTZType(), True)]),
}

# Key of each source that is loaded incrementally by id.
SOURCE_KEYS: dict[str, str] = {
    "order_items": "id_order_item",
    "products": "id",
    "people": "id_person",
}

LOAD_STAMP = "processed_at"


def with_load_stamp(schema: StructType) -> StructType:
    """The stored raw schema: the source columns plus the load stamp."""
    return StructType(list(schema.fields) + [StructField(LOAD_STAMP, TimestampNTZType(), True)])


# Allowed values of the accepted-values rules, exact text.
DEPARTMENT_NAMES = ["Electronics", "Furniture"]
PAYMENT_METHODS = ["Credit Card", "PayPal", "Cash", "Bank Transfer"]
SHIPPING_METHODS = ["Express", "Standard", "Pickup"]
CATEGORIES = ["Electronics", "Furniture", "Office Supplies", "Appliances"]
EVENT_STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled", "Returned"]
FACT_STATUSES = EVENT_STATUSES + ["Error"]

# Roles the dimensions filter on, exact text.
CUSTOMER_ROLE = "customer"
MANAGER_ROLES = ["manager", "top-manager"]

# Outcome groups used by the scorecards and reports.
SUCCESSFUL_STATUSES = ["Shipped", "Delivered"]
UNSUCCESSFUL_STATUSES = ["Cancelled", "Returned", "Error"]
