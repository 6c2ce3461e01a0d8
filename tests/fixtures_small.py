"""A tiny hand-made retail data set with worked-out expected results.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from ordermart import schemas

D = dt.date
T = dt.datetime


def small_tables() -> dict[str, list[tuple]]:
    return {
        "departments": [(1, "Electronics", 101), (2, "Furniture", 102)],
        "people": [
            (101, "top-manager", "Ann Top", "555-0101", None, 101, "Electronics", D(2020, 1, 1)),
            (102, "top-manager", "Bob Top", "555-0102", None, 0, "Furniture", D(2020, 1, 2)),
            (103, "manager", "Cy Mid", "555-0103", 101, 101, "Electronics", D(2021, 5, 1)),
            (201, "customer", "Dee Buyer", "555-0201", None, None, None, D(2023, 3, 1)),
        ],
        "products": [
            (1, 1, "Alpha", "1 Depot Road", 101, "desk", "oak", "Furniture", "A desk",
             Decimal("10.50"), None, D(2023, 1, 1)),
            (2, 2, "Beta", "2 Depot Road", 101, "desk", "pine", "Furniture", "Another desk",
             Decimal("20.00"), 5, D(2023, 1, 2)),
        ],
        "geo_directory": [("Alpha", "North", "01234", "urban", "large", "UTC+01:00", "Z1")],
        "order_items": [
            (1, 1, 1, 201, 103, 2, Decimal("10.50"), D(2024, 1, 1), "Credit Card", "Express", 10),
            (2, 1, 2, 201, 101, None, Decimal("20.00"), D(2024, 1, 1), "Credit Card", "Express", 5),
            (3, 2, 2, 201, 102, 1, Decimal("20.49"), D(2025, 1, 1), "PayPal", "Pickup", None),
            (4, 3, 1, 201, 103, 1, Decimal("10.50"), D(2025, 1, 1), "Cash", "Standard", 0),
        ],
        "status_logs": [
            (1, 11, "Pending", T(2024, 1, 1, 9)),
            (1, 12, "Shipped", T(2024, 1, 2, 9)),
            (1, 13, "Delivered", T(2024, 1, 3, 9)),
            (2, 21, "Pending", T(2024, 1, 1, 10)),
            (3, 31, "Cancelled", T(2025, 1, 1, 10)),
        ],
    }


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write the rows as ``<folder>/<name>.parquet`` with the declared schemas."""
    folder = folder or tempfile.mkdtemp(prefix="ordermart-small-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
