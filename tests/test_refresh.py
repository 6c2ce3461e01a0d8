"""Incremental refreshes: two batches, replays, and the rows a date mark loses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermart import storage
from ordermart.operators.incremental import high_water_mark, newer_than
from ordermart.plans import backfill, build, core, jobs, refresh
from ordermart.sources.tables import SourceTables
from tests.conftest import as_bag


def test_newer_than_is_strict_and_skips_nulls(spark):
    src = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (3, None)], "k bigint, d date")
    assert newer_than(src, None, "d", "d").count() == 3
    target = src.where("k = 1")
    assert [r["k"] for r in newer_than(src, target, "d", "d").collect()] == [2]
    assert newer_than(src, target.where("false"), "d", "d").count() == 3


def test_customer_refresh_two_batches_and_replay(spark, sf01):
    people = build.staged(SourceTables(spark, sf01)).people
    first = core.dim_customer(people.where(F.col("start_date") <= F.lit(dt.date(2020, 1, 1))))
    once = refresh.refresh_dim_customer(first, people)
    twice = refresh.refresh_dim_customer(once, people)
    assert as_bag(once.collect()) == as_bag(twice.collect())
    assert once.count() == core.dim_customer(people).count()


def test_status_refresh_by_event_id_adds_second_rows(spark, sf01):
    logs = build.staged(SourceTables(spark, sf01)).status_logs
    cut = dt.datetime(2024, 6, 1)
    first = core.dim_status_log(logs.where(F.col("status_timestamp") <= F.lit(cut)))
    by_event = refresh.refresh_dim_status_log(first, logs)
    per_item = refresh.refresh_dim_status_log_per_item(first, logs)
    full = core.dim_status_log(logs)
    assert per_item.select("id_order_item").distinct().count() == per_item.count()
    assert by_event.count() > per_item.count()
    # Every item with an event after the cut is recomputed from its whole history.
    touched = logs.where(F.col("status_timestamp") > F.lit(cut)).select("id_order_item").distinct()
    got = per_item.join(touched, "id_order_item", "left_semi")
    want = full.join(touched, "id_order_item", "left_semi")
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_fact_refresh_loses_only_late_and_undated_items(spark, sf01):
    stg = build.staged(SourceTables(spark, sf01))
    dims = build.dimensions(stg)
    store = storage.fresh_store(spark, "test-fact-refresh")
    first_items = stg.order_items.where(F.col("id_order_item") <= 1000000)
    first = store.replace("fct_order_item", core.fct_order_item(first_items, dims))
    mark = high_water_mark(first, "purchased_at")
    jobs.store_fact_refresh(store, stg.order_items, dims, "2025-01-01")
    refreshed = store.read("fct_order_item")
    lost = refresh.lost_late_items(stg.order_items, refreshed, mark)
    assert lost.where(F.col("reason").isNull()).count() == 0
    loaded = refreshed.select("id_order_item").distinct().count()
    assert loaded + lost.count() == stg.order_items.count()
    # Replaying the refresh stores nothing new.
    jobs.store_fact_refresh(store, stg.order_items, dims, "2025-01-01")
    assert store.read("fct_order_item").count() == refreshed.count()


def test_backfill_equals_full_build_of_dated_items_and_resumes(spark, sf001):
    stg = build.staged(SourceTables(spark, sf001))
    dims = build.dimensions(stg)
    full = core.fct_order_item(stg.order_items, dims).where(F.col("purchased_at").isNotNull())
    store = storage.fresh_store(spark, "test-backfill")
    # Stop after the first half of the days, then resume from the stored state.
    half = stg.order_items.where(F.col("purchase_date") <= F.lit(dt.date(2023, 12, 31)))
    backfill.backfill_by_day(store, half, dims)
    done = backfill.backfill_by_day(store, stg.order_items, dims)
    assert as_bag(done.collect()) == as_bag(full.collect())


def test_stored_status_refresh_appends_only_touched_items(spark, sf01):
    logs = build.staged(SourceTables(spark, sf01)).status_logs
    cut = dt.datetime(2024, 6, 1)
    store = storage.fresh_store(spark, "test-status-store")
    refresh.store_status_refresh(store, logs.where(F.col("status_timestamp") <= F.lit(cut)))
    first = store.read("dim_status_log")
    refresh.store_status_refresh(store, logs)
    assert store.segment_count("dim_status_log") == 2
    touched = logs.where(F.col("status_timestamp") > F.lit(cut)).select("id_order_item").distinct().count()
    assert store.read_latest_segment("dim_status_log").count() == touched
    want = refresh.refresh_dim_status_log_per_item(first, logs)
    assert as_bag(refresh.read_status_dimension(store).collect()) == as_bag(want.collect())
    refresh.store_status_refresh(store, logs)
    assert store.segment_count("dim_status_log") == 2


def test_status_refresh_switch_selects_the_per_item_form(spark, sf001):
    logs = build.staged(SourceTables(spark, sf001)).status_logs
    first = core.dim_status_log(logs.where(F.col("status_timestamp") <= F.lit(dt.datetime(2024, 1, 1))))
    switched = refresh.refresh_dim_status_log(first, logs, per_item=True)
    direct = refresh.refresh_dim_status_log_per_item(first, logs)
    assert as_bag(switched.collect()) == as_bag(direct.collect())
