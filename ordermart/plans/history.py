"""History of each warehouse's city, address and lead, from their dated copies on products, and its use on past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.joins import salted_left_join
from ordermart.storage import TableStore

VALUES = ["city", "address", "id_responsible"]


def observations(products: DataFrame) -> DataFrame:
    """What staged products show of each warehouse and day; where rows disagree, the greatest product id counts."""
    shown = F.struct("id_product", F.col("warehouse_city").alias("city"), F.col("warehouse_address").alias("address"),
                     F.col("responsible_warehouse").alias("id_responsible"))
    dated = products.where(F.col("id_warehouse").isNotNull() & F.col("updated_at").isNotNull())
    return dated.groupBy("id_warehouse", F.col("updated_at").alias("day")).agg(F.max(shown).alias("shown"))


def versions(observed: DataFrame) -> DataFrame:
    """One row for each run of days with the same values, valid until the next one begins."""
    by_day = Window.partitionBy("id_warehouse").orderBy("day")
    rows = observed.select("id_warehouse", "day", F.struct(*[f"shown.{c}" for c in VALUES]).alias("shown"))
    starts = rows.withColumn("before", F.lag("shown").over(by_day)).where(~F.col("shown").eqNullSafe(F.col("before")))
    return starts.select("id_warehouse", "shown.*", F.col("day").alias("valid_from"),
                         F.lead("day").over(by_day).alias("valid_to"))


def refresh_warehouse_history(store: TableStore, new_products: DataFrame) -> DataFrame:
    """Add new products to the stored history and return it.

    Their dates may lie before stored ones, so the daily observations are
    stored too, and versions are derived from them. Adding the same products
    again changes nothing, so a stopped refresh can be repeated.
    """
    observed, stored = observations(new_products), store.read("warehouse_observations")
    if stored is not None:
        observed = stored.unionByName(observed).groupBy("id_warehouse", "day").agg(F.max("shown").alias("shown"))
    return store.replace("dim_warehouse_history", versions(store.replace("warehouse_observations", observed)))


def in_force(asked: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of `asked` (id_warehouse, day; no row twice) with the version of `history` that was valid on that day.

    Questions and versions are put in one order per warehouse, and each
    question takes the last version before it. Days before the first version
    have none.
    """
    version = F.struct(*VALUES, "valid_from", "valid_to")
    both = history.select("id_warehouse", F.col("valid_from").alias("day"), version.alias("version")).unionByName(
        asked.select("id_warehouse", "day"), allowMissingColumns=True)
    so_far = Window.partitionBy("id_warehouse").orderBy("day", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("found", F.last("version", ignorenulls=True).over(so_far)).where("version is null")
    ended = F.col("found.valid_to") <= F.col("day")
    return found.select("id_warehouse", "day", F.when(F.coalesce(ended, F.lit(False)), None).otherwise(F.col("found")).alias("found"))


def warehouse_at_purchase(items: DataFrame, products: DataFrame, history: DataFrame, hot_products: dict | None = None) -> DataFrame:
    """Each staged item with the city, address and lead that its warehouse had on the day of purchase.

    Versions are looked up once per warehouse and day, not per item, so a
    warehouse with most of the sales is no burden.
    """
    sites = products.select("id_product", "id_warehouse")
    sold = salted_left_join(items.select("id_order_item", "purchase_date", "id_product"), sites, "id_product", hot_products, "id_order_item")
    days = sold.select("id_warehouse", F.col("purchase_date").alias("day")).where("id_warehouse is not null and day is not null").distinct()
    found = in_force(days, history).withColumnRenamed("day", "purchase_date")
    return sold.join(found, ["id_warehouse", "purchase_date"], "left").select(
        "id_order_item", "purchase_date", "id_warehouse", *[f"found.{c}" for c in VALUES], "found.valid_from")
