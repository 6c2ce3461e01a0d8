"""The joins that build the order-item fact. All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from ordermart import storage
from ordermart.plans import core, jobs

ITEMS = ("id_order_item bigint, id_order bigint, id_product bigint, id_customer bigint, id_manager bigint, quantity int, price int, "
         "purchase_date date, payment_method string, shipping_method string, discount int")


@pytest.fixture
def items(spark):
    ids = [(1, 1, 1, 1), (2, None, None, None), (3, 2, 2, 2), (3, 2, 2, 2), (None, 1, 1, 1), (4, 9, 9, 9)]
    rows = [(item, 1, product, customer, manager, 1, 5, None, None, None, 0) for item, product, customer, manager in ids]
    return spark.createDataFrame(rows, ITEMS)


@pytest.fixture
def dims(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    late = dt.datetime(2024, 1, 31, 23, 59, 59)
    return core.Dimensions(
        manager=frame([(1, "Ann", 1), (2, "Bo", None), (2, "Cy", 1), (None, "Nobody", 1)], "id_manager bigint, name string, id_department bigint"),
        department=frame([(1, "Toys")], "id_department bigint, name string"),
        product=frame([(1, 7, 3), (2, None, 0), (None, 7, 1)], "id_product bigint, id_warehouse bigint, left_in_stock int"),
        warehouse=frame([(7,), (7,), (None,)], "id_warehouse bigint"),
        customer=frame([(1, "Di", "1"), (2, None, None), (None, "Nobody", "0")], "id_customer bigint, name string, phone_num string"),
        status=frame([(1, "Shipped", late), (3, None, None), (None, "Lost", late)], "id_order_item bigint, status string, shipped_at timestamp_ntz"),
    )


@pytest.mark.parametrize("hot", [None, core.HotKeys(products={1: 2}, customers={2: 4}, managers={2: 2})])
def test_null_unknown_and_repeated_keys(items, dims, hot):
    columns = ["id_order_item", "id_warehouse", "customer_name", "manager_name", "department", "status", "shipped_at", "left_in_stock"]
    found = core.fct_order_item(items, dims, hot).select(*columns).collect()
    shipped = (1, 7, "Di", "Ann", "Toys", "Shipped", dt.date(2024, 1, 31), 3)
    want = [shipped] * 2 + [(None, 7, "Di", "Ann", "Toys", None, None, 3)] * 2
    want += [(item, None, None, None, None, None, None, None) for item in (2, 4)]
    want += [(3, None, None, "Bo", None, None, None, 0), (3, None, None, "Cy", "Toys", None, None, 0)] * 2
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_managers_are_looked_up_last(items, dims):
    # Their names would otherwise pass the shuffles of the product and customer joins.
    plan = core.packed_fact(items, dims)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[(\w+)#", plan)[1] == "id_manager"


def test_refresh_finds_the_new_items_once(spark, dims, monkeypatch):
    def bought(*rows):
        return spark.createDataFrame([(item, 1, 1, 1, 1, 1, 5, day, None, None, 0) for item, day in rows], ITEMS)

    seen, find = [], core.find_hot_keys
    monkeypatch.setattr(core, "find_hot_keys", lambda items: seen.append((items, items.storageLevel.useDisk)) or find(items))
    old, new = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    store = storage.fresh_store(spark, "refresh")
    jobs.store_fact_refresh(store, bought((1, old)), dims, "2025-01-01")
    jobs.store_fact_refresh(store, bought((1, old), (2, new), (2, new), (3, None), (4, old), (None, new)), dims, "2025-01-01")
    ids = [r["id_order_item"] for r in store.read("fct_order_item", packed=True).collect()]
    assert sorted(ids, key=str) == [1, 2, 2, None]
    assert [kept for _, kept in seen] == [False, True]
    assert not any(items.storageLevel.useDisk for items, _ in seen)
