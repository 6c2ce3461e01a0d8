"""Readers for the source tables and the load helpers around them.

Every reader applies the declared schema, so Spark neither infers types
nor reads more columns than a plan needs: filters and projections placed
on the returned DataFrame reach the scan (Parquet ``PushedFilters`` and
``ReadSchema``, or the WHERE clause Spark sends over JDBC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart import schemas


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read source table `name` from ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(f"{base_dir}/{name}.parquet")


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key; rows sharing a key are copies of each other (overlapping extracts)."""
    return df.dropDuplicates([key])


def stamp_load_time(df: DataFrame, load_ts: str) -> DataFrame:
    """Add the load stamp, one value for the whole batch, as a zone-less timestamp."""
    return df.withColumn(schemas.LOAD_STAMP, F.lit(load_ts).cast("timestamp_ntz"))


class SourceTables:
    """The six raw tables as loaded, read from a folder of Parquet files.

    Order items are collapsed to one row per id, as the id-keyed loader
    stores them; every other table keeps all of its rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base_dir, name)

    @property
    def order_items(self) -> DataFrame:
        return one_row_per_key(self.read("order_items"), "id_order_item")

    @property
    def status_logs(self) -> DataFrame:
        return self.read("status_logs")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def people(self) -> DataFrame:
        return self.read("people")

    @property
    def geo_directory(self) -> DataFrame:
        return self.read("geo_directory")

    @property
    def departments(self) -> DataFrame:
        return self.read("departments")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame with the given schema (a missing table reads as this)."""
    return spark.createDataFrame([], schema)
