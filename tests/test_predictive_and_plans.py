"""Held-out accuracy of the predictive reports, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ordermart import queries
from ordermart.operators.incremental import newer_than
from ordermart.plans import build, predictive
from ordermart.sources.tables import SourceTables


def test_forecast_beats_the_long_run_mean_on_held_out_days(spark, sf01):
    stg = build.staged(SourceTables(spark, sf01))
    last = stg.order_items.agg(F.max("purchase_date")).first()[0]
    cut = last - dt.timedelta(days=14)
    forecast = predictive.daily_demand_forecast(stg.order_items, stg.products, last_day=cut)
    names = stg.products.select("id_product", F.col("name").alias("product_name"))
    actual = (stg.order_items.where((F.col("purchase_date") > F.lit(cut)) & (F.col("purchase_date") <= F.lit(last)))
              .join(names, "id_product").groupBy("product_name", F.col("purchase_date").alias("forecast_date"))
              .agg(F.count(F.lit(1)).alias("actual")))
    history = (stg.order_items.where(F.col("purchase_date") <= F.lit(cut)).join(names, "id_product")
               .groupBy("product_name").agg((F.count(F.lit(1)) / F.lit(float(
                   (cut - stg.order_items.agg(F.min("purchase_date")).first()[0]).days + 1))).alias("mean")))
    scored = (forecast.join(actual, ["product_name", "forecast_date"], "left").join(history, "product_name", "left")
              .select(F.coalesce("actual", F.lit(0)).alias("a"), "forecast_items", F.coalesce("mean", F.lit(0.0)).alias("m")))
    # Squared errors: absolute ones favour forecasting too little where most days have no sale.
    errs = scored.agg(F.avg((F.col("a") - F.col("forecast_items")) ** 2).alias("ours"),
                      F.avg((F.col("a") - F.col("m")) ** 2).alias("naive")).first()
    assert forecast.select("forecast_date").distinct().count() == 14
    assert errs["ours"] < errs["naive"]


def test_decline_risk_follows_each_stage_on_held_out_items(spark, sf01):
    stg = build.staged(SourceTables(spark, sf01))
    feats = predictive.decline_features(stg.order_items, stg.status_logs, stg.products, stg.people)
    labelled = feats.where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    scores = predictive.train_decline_model(train).transform(predictive.by_stage(test))
    rates = scores.groupBy("shipped").agg(F.avg("label").alias("real"), F.avg(vector_to_array("probability")[1]).alias("mean")).collect()
    assert len(rates) == 2 and all(abs(r["real"] - r["mean"]) < 0.03 for r in rates)
    scored = queries.item_decline_risk(spark, sf01)
    assert scored.where("decline_risk < 0 or decline_risk > 1").count() == 0
    assert scored.select("current_status").distinct().count() <= 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_the_fact_and_reports(spark, sf01):
    for name in ["fct_order_item", "stats_by_department", "agg_orders", "dim_status_log"]:
        plan = _plan(getattr(queries, name)(spark, sf01))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_mark_filter_reaches_the_parquet_scan(spark, sf01):
    items = SourceTables(spark, sf01).read("order_items")
    target = items.where("id_order_item < 100")
    plan = _plan(newer_than(items, target, "purchase_date", "purchase_date"))
    assert "PushedFilters: [IsNotNull(purchase_date), GreaterThan(purchase_date" in plan


def test_status_dimension_aggregates_partially_before_the_shuffle(spark, sf01):
    # A ranked window would send every event of one item to one task; the
    # aggregate reduces each task's events per item before they are shuffled.
    plan = _plan(queries.dim_status_log(spark, sf01))
    assert "Window" not in plan
    assert "partial_max" in plan


LAZY_QUERIES = [
    "dim_manager", "dim_warehouse", "dim_status_log", "agg_orders", "daily_sales", "best_day_of_week",
    "top_products_by_orders", "unsuccessful_items", "not_in_stock", "stats_by_manager",
    "stats_by_department", "sales_by_calendar_date", "monthly_department_sales",
    "customer_sales_summary", "sales_by_warehouse", "approx_top_products", "daily_demand_forecast",
    "stale_open_items", "stock_cover_days", "check_relationships", "check_unique",
]


def test_no_cartesian_or_nested_loop_joins(spark, sf001):
    for name in LAZY_QUERIES:
        plan = _plan(getattr(queries, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_fact_salts_hot_keys_in_an_equi_join(spark, sf01):
    from ordermart.plans import core

    stg = build.staged(SourceTables(spark, sf01))
    hot = core.find_hot_keys(SourceTables(spark, sf01).read("order_items"))
    assert hot.products and hot.customers
    plan = _plan(core.fct_order_item(stg.order_items, build.dimensions(stg), hot))
    assert "_salt" in plan and "BroadcastNestedLoopJoin" not in plan


def test_predictions_without_anything_to_learn_from(spark, sf001):
    stg = build.staged(SourceTables(spark, sf001))
    none = stg.order_items.where("false")
    assert predictive.item_decline_risk(none, stg.status_logs, stg.products, stg.people).collect() == []
    assert predictive.daily_demand_forecast(none, stg.products).collect() == []
    pending = stg.status_logs.where("status = 'Pending'")
    risks = predictive.item_decline_risk(stg.order_items, pending, stg.products, stg.people).collect()
    assert risks and all(r["decline_risk"] is None for r in risks)
    assert predictive.stock_cover_days(stg.products, predictive.daily_demand_forecast(none, stg.products)).where("stock_out_risk").count() == 0


def test_decline_risk_is_scored_from_stored_features(spark, sf001):
    stg = build.staged(SourceTables(spark, sf001))
    read = predictive.item_decline_risk(stg.order_items, stg.status_logs, stg.products, stg.people).inputFiles()
    assert read and not [f for f in read if sf001 in f]
