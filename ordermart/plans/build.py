"""Wiring of the full build: source tables -> staging -> dimensions -> fact.

Used by the one-off queries and by the full rebuild; the scheduled jobs
read stored tables instead (see `ordermart.plans.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.plans import core, staging
from ordermart.plans.core import Dimensions, Staged
from ordermart.sources.tables import SourceTables, stamp_load_time

DEFAULT_LOAD_TS = "2025-01-01 00:00:00"


def staged(src: SourceTables, load_ts: str = DEFAULT_LOAD_TS) -> Staged:
    """The six staging views over the raw tables as loaded."""
    return Staged(
        order_items=staging.stg_order_items(src.order_items),
        status_logs=staging.stg_status_logs(src.status_logs),
        products=staging.stg_products(src.products),
        people=staging.stg_people(src.people),
        geo_directory=staging.stg_geo_directory(stamp_load_time(src.geo_directory, load_ts)),
        departments=staging.stg_departments(src.departments),
    )


def dimensions(stg: Staged) -> Dimensions:
    """Full builds of the six dimensions the fact reads."""
    return core.build_dimensions(stg)


def fact(stg: Staged, dims: Dimensions | None = None, hot: core.HotKeys | None = None) -> DataFrame:
    """Full build of the order-item fact."""
    return core.fct_order_item(stg.order_items, dims or dimensions(stg), hot)


def packed_fact(stg: Staged, dims: Dimensions | None = None, hot: core.HotKeys | None = None) -> DataFrame:
    """Full build of the order-item fact, packed."""
    return core.packed_fact(stg.order_items, dims or dimensions(stg), hot)
