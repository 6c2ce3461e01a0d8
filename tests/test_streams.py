"""Streams fed in several files, stopped and restarted, end as the batch builds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart import storage
from ordermart.plans import build, core, refresh
from ordermart.sources.tables import SourceTables
from ordermart.streaming import feeds
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def feed_dirs(spark, sf001):
    """The item and status tables split into several files, delivered in two rounds."""
    root = tempfile.mkdtemp(prefix="ordermart-feed-")
    src = SourceTables(spark, sf001)
    out = {}
    for name, df, key in (("order_items", src.read("order_items"), "id_order_item"),
                          ("status_logs", src.read("status_logs"), "id_status")):
        first = os.path.join(root, name, "first")
        later = os.path.join(root, name, "later")
        df.where(F.col(key) % 3 != 0).repartition(4).write.parquet(first)
        # Items repeat across rounds, as overlapping extracts do.
        df.where((F.col(key) % 3 == 0) | (F.col(key) % 7 == 0)).repartition(3).write.parquet(later)
        out[name] = (first, later)
    return out


def run_in_two_rounds(spark, feed_dirs, name, start):
    """Run a stream over round one, restart it with round two added, return the store."""
    store = storage.fresh_store(spark, f"test-stream-{name}")
    live = os.path.join(store.root, "_feed")
    ckpt = os.path.join(store.root, "_streams", "q")
    first, later = feed_dirs[name]
    fs_copy(first, os.path.join(live, "a"))
    feeds.run_to_end(start(feeds.read_stream(spark, live + "/*/*.parquet", name, 2), store, ckpt))
    fs_copy(later, os.path.join(live, "b"))
    feeds.run_to_end(start(feeds.read_stream(spark, live + "/*/*.parquet", name, 2), store, ckpt))
    return store


def fs_copy(src: str, dst: str) -> None:
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            with open(os.path.join(src, f), "rb") as a, open(os.path.join(dst, f), "wb") as b:
                b.write(a.read())


def test_item_ingest_once_per_id(spark, sf001, feed_dirs):
    store = run_in_two_rounds(spark, feed_dirs, "order_items",
                              lambda s, st, c: feeds.ingest_items_stream(s, st, "raw", c))
    got = store.read("raw").drop("processed_at")
    want = SourceTables(spark, sf001).order_items
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_latest_status_equals_batch_dimension(spark, sf001, feed_dirs):
    store = run_in_two_rounds(spark, feed_dirs, "status_logs",
                              lambda s, st, c: feeds.latest_status_stream(s, st, "latest", c))
    want = core.dim_status_log(build.staged(SourceTables(spark, sf001)).status_logs)
    got = refresh.read_status_dimension(store, "latest")
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_daily_sales_and_rule_counts(spark, sf001, feed_dirs):
    sales = run_in_two_rounds(spark, feed_dirs, "order_items",
                              lambda s, st, c: feeds.daily_sales_stream(s, st, "sales", c)).read("sales")
    items = build.staged(SourceTables(spark, sf001)).order_items
    want = items.groupBy("purchase_date").agg(
        F.count(F.lit(1)), F.sum((F.col("quantity") * F.col("price") - F.col("discount") * F.lit(0.01).cast("decimal(2,2)"))
                                 .cast("decimal(14,2)")).cast("decimal(24,2)"))
    assert as_bag(sales.collect()) == as_bag(want.collect())

    counts = run_in_two_rounds(spark, feed_dirs, "order_items",
                               lambda s, st, c: feeds.quality_counts_stream(s, st, "counts", c)).read("counts")
    got = {r["rule"]: r["failures"] for r in counts.collect()}
    assert got["not_null:price"] == items.where("price is null").count()
    assert got["non_negative:quantity"] == items.where("quantity < 0").count()
    assert got["accepted_values:shipping_method"] == items.where(
        "shipping_method is not null and shipping_method not in ('Express', 'Standard', 'Pickup')").count()


def test_fact_enrichment_equals_batch_fact(spark, sf001, feed_dirs):
    stg = build.staged(SourceTables(spark, sf001))
    dims = build.dimensions(stg)
    store = run_in_two_rounds(spark, feed_dirs, "order_items",
                              lambda s, st, c: feeds.fact_enrichment_stream(s, dims, st, "fact", c))
    want = core.fct_order_item(stg.order_items, dims)
    assert as_bag(store.read("fact").collect()) == as_bag(want.collect())
