"""Forward-looking reports: decline risk of open items and daily demand per product name.

Both are built from the same staged tables as the other reports and run
as distributed Spark jobs: the risk model is an MLlib pipeline trained
with distributed logistic regression, and the demand forecast is a set
of windowed aggregates per product name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.joins import salted_left_join
from ordermart.plans import core
from ordermart.plans.core import HotKeys
from ordermart.storage import fresh_store

DECLINED = ["cancelled", "returned"]
OPEN = ["pending", "shipped"]
CATEGORICAL = ["payment", "shipping", "category"]
NUMERIC = ["quantity", "price", "discount", "has_discount", "list_price", "stock", "order_size",
           "tenure_days", "purchase_dow", "shipped"]


def _norm(col: str) -> F.Column:
    """Case- and space-insensitive form of a free-text code, 'unknown' when missing."""
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def decline_features(items: DataFrame, logs: DataFrame, products: DataFrame, people: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """One row per staged item: its latest status, a label when final, and model features."""
    latest = core.latest_event_per_item(logs).select(
        "id_order_item", F.lower(F.trim(F.col("status"))).alias("last_status"))
    shipped = logs.groupBy("id_order_item").agg(
        F.max((F.lower(F.trim(F.col("status"))) == "shipped").cast("double")).alias("shipped"))
    latest = latest.join(shipped, "id_order_item")
    order_size = items.groupBy("id_order").agg(F.count(F.lit(1)).alias("order_size"))
    prod = products.select("id_product", F.col("category").alias("_category"),
                           F.col("price").cast("double").alias("list_price"),
                           F.col("left_in_stock").cast("double").alias("stock"))
    customers = people.select(F.col("id_person").alias("id_customer"), F.col("start_date").alias("_registered"))
    sized = items.join(latest, "id_order_item", "left").join(order_size, "id_order", "left")
    rows = salted_left_join(salted_left_join(sized, prod, "id_product", hot and hot.products, "id_order_item"),
                            customers, "id_customer", hot and hot.customers, "id_order_item")
    return rows.select(
        "id_order_item", "id_order", "last_status",
        F.when(F.col("last_status").isin(*DECLINED), 1.0)
        .when(F.col("last_status") == "delivered", 0.0).alias("label"),
        F.coalesce(F.col("shipped"), F.lit(0.0)).alias("shipped"),
        _norm("payment_method").alias("payment"),
        _norm("shipping_method").alias("shipping"),
        _norm("_category").alias("category"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.col("price").cast("double"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("discount").cast("double"), F.lit(0.0)).alias("discount"),
        (F.coalesce(F.col("discount"), F.lit(0)) != 0).cast("double").alias("has_discount"),
        F.coalesce(F.col("list_price"), F.lit(0.0)).alias("list_price"),
        F.coalesce(F.col("stock"), F.lit(0.0)).alias("stock"),
        F.coalesce(F.col("order_size").cast("double"), F.lit(1.0)).alias("order_size"),
        F.coalesce(F.datediff("purchase_date", "_registered"), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.dayofweek("purchase_date"), F.lit(0)).cast("double").alias("purchase_dow"),
    )


def decline_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            standardization=True)
    return Pipeline(stages=indexers + [encoder, assembler, lr])


def train_decline_model(features: DataFrame):
    """Fit the pipeline on items whose final status is known (declined or delivered).

    An item counts once for each stage it went through: as it stood before
    shipping, and again as shipped if it got that far. So the model learns
    each stage's own rate.
    """
    return decline_pipeline().fit(by_stage(features.where(F.col("label").isNotNull())))


def by_stage(features: DataFrame) -> DataFrame:
    """One row for each item and stage reached: 0 before shipping, 1 shipped."""
    return features.withColumn("shipped", F.explode(F.when(F.col("shipped") == 1, F.array(F.lit(0.0), F.lit(1.0))).otherwise(F.array(F.lit(0.0)))))


def item_decline_risk(items: DataFrame, logs: DataFrame, products: DataFrame, people: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Chance that each open item (latest status pending or shipped) ends cancelled or returned.

    Without any item whose end is known there is nothing to learn from, and the chance is NULL.
    """
    # Stored once: learning and scoring read the features many times over.
    store = fresh_store(items.sparkSession, "decline-risk")
    features = store.replace("features", decline_features(items, logs, products, people, hot))
    open_items = features.where(F.col("last_status").isin(*OPEN))
    if features.where(F.col("label").isNotNull()).isEmpty():
        return open_items.select("id_order_item", "id_order", F.col("last_status").alias("current_status"), F.lit(None).cast("double").alias("decline_risk"))
    model = train_decline_model(features)
    scored = model.transform(open_items)
    return scored.select(
        "id_order_item", "id_order", F.col("last_status").alias("current_status"),
        vector_to_array("probability")[1].alias("decline_risk"),
    )


# -- demand forecast --------------------------------------------------------------------
HORIZON_DAYS = 14
RECENT_DAYS = 28
HALF_LIFE_DAYS = 182
# Evidence (items) at which the recent rate and a name's own weekday
# profile get half the weight; below it they lean on the longer rate and
# on the all-names weekday profile.
LEVEL_SHRINK_ITEMS = 300.0
PROFILE_SHRINK_ITEMS = 500.0


def daily_demand_forecast(items: DataFrame, products: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Item counts per product name for each of the 14 days after the data ends.

    forecast = level x weekday factor. The level blends the name's mean
    daily count over the last 28 days with its mean over the whole history
    (days without sales count as 0), trusting the recent rate more the more
    items it rests on. In the history a sale counts half for every half
    year of age. Without dated items there are no days to forecast. The weekday factor is the name's share of sales on that
    weekday, shrunk towards the all-names profile for thin histories. Every
    product name has a forecast, also one that was never sold. Items are
    counted per product and day before they meet the names.
    """
    names = products.select("id_product", F.col("name").alias("product_name")).where(F.col("product_name").isNotNull())
    dated = items.where(F.col("purchase_date").isNotNull())
    first_day, data_end = dated.agg(F.min("purchase_date"), F.max("purchase_date")).first()
    if first_day is None:
        return names.select("product_name", F.lit(None).cast("date").alias("forecast_date"), F.lit(0.0).alias("forecast_items")).where("false")
    last_day = last_day or data_end
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    history_days = (1 - decay ** ((last_day - first_day).days + 1)) / (1 - decay)
    recent_from = last_day - dt.timedelta(days=RECENT_DAYS - 1)
    sold = dated.where(F.col("purchase_date") <= F.lit(last_day)).groupBy("id_product", "purchase_date").agg(F.count(F.lit(1)).alias("items"))
    history = sold.join(names, "id_product").select(
        "product_name", F.dayofweek("purchase_date").alias("dow"),
        F.when(F.col("purchase_date") >= F.lit(recent_from), F.col("items")).otherwise(F.lit(0)).alias("recent"),
        (F.col("items") * F.pow(F.lit(decay), F.datediff(F.lit(last_day), "purchase_date"))).alias("weight"))

    per_name_dow = history.groupBy("product_name", "dow").agg(F.sum("recent").alias("recent"), F.sum("weight").alias("dow_items"))
    per_name = names.select("product_name").distinct().join(per_name_dow.groupBy("product_name").agg(
        F.sum("recent").alias("recent_items"), F.sum("dow_items").alias("history_items")), "product_name", "left").na.fill(0)
    overall_dow = per_name_dow.groupBy("dow").agg(F.sum("dow_items").alias("all_dow_items"))
    all_items = overall_dow.agg(F.sum("all_dow_items")).first()[0] or 1.0

    recent_rate = F.col("recent_items") / F.lit(float(RECENT_DAYS))
    long_rate = F.col("history_items") / F.lit(history_days)
    w_level = F.col("recent_items") / (F.col("recent_items") + F.lit(LEVEL_SHRINK_ITEMS))
    horizon = per_name.select(
        "product_name", "history_items",
        (w_level * recent_rate + (1 - w_level) * long_rate).alias("level"),
        F.explode(F.sequence(F.lit(last_day + dt.timedelta(days=1)),
                             F.lit(last_day + dt.timedelta(days=HORIZON_DAYS)))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    with_profile = (horizon.join(per_name_dow.drop("recent"), ["product_name", "dow"], "left")
                    .join(F.broadcast(overall_dow), "dow", "left"))  # seven rows
    pooled = F.coalesce(F.col("all_dow_items"), F.lit(0.0)) * 7.0 / F.lit(float(all_items))
    factor = ((F.coalesce(F.col("dow_items"), F.lit(0.0)) * 7.0 + F.lit(PROFILE_SHRINK_ITEMS) * pooled)
              / (F.col("history_items") + F.lit(PROFILE_SHRINK_ITEMS)))
    return with_profile.select(
        "product_name", "forecast_date",
        (F.col("level") * factor).cast("double").alias("forecast_items"),
    )


def stock_cover_days(product: DataFrame, forecast: DataFrame) -> DataFrame:
    """Days of stock left per product name at the forecast demand, and whether it runs out
    within the forecast horizon. Names with no forecast demand get NULL cover."""
    stock = product.groupBy(F.col("name").alias("product_name")).agg(
        F.sum("left_in_stock").cast("bigint").alias("stock"))
    demand = forecast.groupBy("product_name").agg(F.sum("forecast_items").alias("forecast_14d"))
    joined = stock.join(demand, "product_name", "left").where(F.col("product_name").isNotNull())
    daily = F.col("forecast_14d") / F.lit(float(HORIZON_DAYS))
    cover = F.when(daily > 0, F.greatest(F.col("stock"), F.lit(0)) / daily)
    return joined.select(
        "product_name", "stock",
        F.coalesce(F.col("forecast_14d"), F.lit(0.0)).alias("forecast_14d"),
        cover.alias("cover_days"),
        F.coalesce(cover < F.lit(float(HORIZON_DAYS)), F.lit(False)).alias("stock_out_risk"),
    )
