"""Write-side operators and the atomic table store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart import schemas, storage
from ordermart.operators import sinks
from tests.conftest import as_bag


def items(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v string, d date")


def test_insert_or_ignore_keeps_stored_rows_and_is_idempotent(spark):
    target = items(spark, [(1, "old", None), (2, "old", None)])
    batch = items(spark, [(2, "new", None), (3, "new", None), (3, "new", None)])
    added = sinks.insert_or_ignore(target, batch, "k")
    state = target.unionByName(added)
    assert sorted(map(tuple, state.collect())) == [(1, "old", None), (2, "old", None), (3, "new", None)]
    assert sinks.insert_or_ignore(state, batch, "k").count() == 0


def test_upsert_replaces_matching_keys_and_keeps_column_order(spark):
    target = items(spark, [(1, "old", None), (2, "old", None)])
    batch = items(spark, [(2, "new", None), (3, "new", None)])
    state = sinks.upsert_by_key(target, batch, "k")
    assert state.columns == ["k", "v", "d"]
    assert sorted(map(tuple, state.collect())) == [(1, "old", None), (2, "new", None), (3, "new", None)]
    again = sinks.upsert_by_key(state, batch, "k")
    assert as_bag(again.collect()) == as_bag(state.collect())


def test_merge_recent_only_matches_inside_the_window(spark):
    d = dt.date
    target = items(spark, [(1, "recent", d(2024, 6, 30)), (2, "old", d(2024, 1, 1)), (3, "undated", None),
                           (4, "edge", d(2024, 6, 24)), (5, "keep", d(2024, 6, 30))])
    batch = items(spark, [(1, "new", d(2024, 6, 30)), (2, "new", d(2024, 6, 30)),
                          (3, "new", d(2024, 6, 30)), (4, "new", d(2024, 6, 30)), (6, "new", d(2024, 6, 30))])
    merged = sorted((r["k"], r["v"]) for r in sinks.merge_recent(target, batch, "k", "d", "2024-07-01", 7).collect())
    assert merged == [(1, "new"), (2, "new"), (2, "old"), (3, "new"), (3, "undated"), (4, "new"),
                      (5, "keep"), (6, "new")]


def test_conform_to_schema_by_name_and_fails_on_bad_text(spark):
    batch = spark.createDataFrame([("2024-01-31", "12.50", "7")], "purchase_date string, price string, id_order_item string")
    out = sinks.conform_to_schema(batch, schemas.ORDER_ITEMS)
    assert [f.name for f in out.schema.fields] == [f.name for f in schemas.ORDER_ITEMS.fields]
    row = out.first()
    assert (row["id_order_item"], row["price"], row["purchase_date"]) == (7, Decimal("12.50"), dt.date(2024, 1, 31))
    # "12,50" is deliberately malformed text for the test.
    bad = spark.createDataFrame([("12,50",)], "price string")
    with pytest.raises(PySparkException):
        sinks.conform_to_schema(bad, schemas.ORDER_ITEMS).collect()
    empty = sinks.conform_to_schema(spark.createDataFrame([], "price string"), schemas.ORDER_ITEMS)
    assert empty.count() == 0 and empty.schema == schemas.ORDER_ITEMS


def test_store_replace_append_and_partial_write_is_invisible(spark):
    store = storage.fresh_store(spark, "test-store")
    assert store.read("t") is None
    store.replace("t", spark.range(3).withColumn("x", F.lit("a")))
    store.append("t", spark.range(3, 5).withColumn("x", F.lit("b")))
    assert store.count("t") == 5
    assert store.append_if_any("t", spark.range(0).withColumn("x", F.lit("c"))) == 0
    store._write(spark.range(100).withColumn("x", F.lit("z")), store._content("t"), 7)  # as a writer that died
    before = store.read("t")
    assert before.count() == 5
    store.replace("t", spark.range(2).withColumn("x", F.lit("n")))
    assert sorted(r["id"] for r in store.read("t").collect()) == [0, 1]
    assert sorted(r["id"] for r in store.read_latest_segment("t").collect()) == [0, 1]
    assert before.count() == 5  # readers of the replaced rows still find them
    assert spark.table(f"{store.database}.t").count() == 2


def test_publish_view_and_replace_table(spark):
    df = spark.range(4).withColumnRenamed("id", "k")
    sinks.publish_view(df, "four_keys")
    assert spark.sql("select count(*) from four_keys").first()[0] == 4
    store = storage.fresh_store(spark, "test-replace")
    assert sinks.replace_table(store, "t", df).count() == 4


def test_insert_new_keys_equals_insert_or_ignore(spark):
    target = spark.range(0, 1000).selectExpr("id as k", "'old' as v", "cast(null as date) as d")
    batch = spark.range(990, 1010).selectExpr("id as k", "'new' as v", "cast(null as date) as d")
    a = sinks.insert_or_ignore(target, batch, "k")
    b = sinks.insert_new_keys(target, batch, "k")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(r["k"] for r in b.collect()) == list(range(1000, 1010))


def test_salted_join_equals_plain_left_join(spark):
    from ordermart.functions.joins import hot_keys, salted_left_join

    # One key holds half the rows; NULL keys and keys without a match are kept.
    left = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 400)]
                                 + [(None, 0), (999, 1)], "k bigint, x bigint")
    # The right side repeats one key, as a dimension with a duplicated id would.
    right_rows = [(k, f"v{k}") for k in range(1, 400)] + [(1, "again")]
    right = spark.createDataFrame(right_rows, "k bigint, v string")
    hot = hot_keys(left, ["k"])["k"]
    assert 1 in hot and 2 not in hot
    want = left.join(right, "k", "left")
    for split in (hot, {1: 4, 5: 2}, [1, 7]):
        got = salted_left_join(left, right, "k", split, spread_by="x", fanout=7)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_more_partitions_make_smaller_keys_hot(spark):
    from ordermart.functions.joins import hot_keys

    # Key 1 holds 30% of the rows, key 2 0.2%, every other key one row.
    rows = spark.range(10_000).selectExpr("case when id < 3000 then 1 when id < 3020 then 2 else id end as k")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert set(hot_keys(rows, ["k"])["k"]) == {1}
        spark.conf.set("spark.sql.shuffle.partitions", "1000")
        assert hot_keys(rows, ["k"])["k"] == {1: 1024, 2: 4}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
