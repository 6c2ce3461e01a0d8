"""Shared fixtures: a local Spark session, the data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

TABLES = ["order_items", "status_logs", "products", "people", "geo_directory", "departments"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordermart-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ordermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


def normalise(value):
    """Bring Spark and DuckDB values to one comparable form."""
    if isinstance(value, Decimal):
        return ("dec", str(value.normalize()) if value == value.to_integral() else str(value.quantize(Decimal("0.01"))))
    if isinstance(value, float):
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return ("v", value)


def as_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(base_dir: str, sql: str, extra_views: dict | None = None):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base_dir}/{t}.parquet')")
    for name, rel_sql in (extra_views or {}).items():
        con.execute(f"create view {name} as {rel_sql}")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same_rows(spark_df, base_dir: str, sql: str):
    cols, expected = duckdb_rows(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = spark_df.collect()
    bag_got, bag_exp = as_bag(got), as_bag(expected)
    missing = bag_exp - bag_got
    extra = bag_got - bag_exp
    assert not missing and not extra, (
        f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
