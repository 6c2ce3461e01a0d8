"""Stale open items and stock cover against brute-force recomputation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from ordermart import queries
from ordermart.plans import build, core, predictive
from ordermart.sources.tables import SourceTables


def test_stale_open_items_by_hand(spark, sf001):
    got = {r["id_manager"]: r for r in queries.stale_open_items(spark, sf001).collect()}
    fact = build.fact(build.staged(SourceTables(spark, sf001))).collect()
    as_of = max(r["purchased_at"] for r in fact if r["purchased_at"] is not None)
    cutoff = as_of - dt.timedelta(days=14)
    want = defaultdict(lambda: [0, 0, None])
    for r in fact:
        if r["status"] in ("Pending", "Shipped"):
            w = want[r["id_manager"]]
            w[0] += 1
            if r["purchased_at"] is not None and r["purchased_at"] <= cutoff:
                w[1] += 1
            if r["purchased_at"] is not None and (w[2] is None or r["purchased_at"] < w[2]):
                w[2] = r["purchased_at"]
    assert set(got) == set(want)
    for k, (n, stale, oldest) in want.items():
        assert (got[k]["open_items"], got[k]["stale_items"], got[k]["oldest_open_purchase"]) == (n, stale, oldest)


def test_stock_cover_by_hand(spark, sf001):
    stg = build.staged(SourceTables(spark, sf001))
    forecast = predictive.daily_demand_forecast(stg.order_items, stg.products).collect()
    products = core.dim_product(stg.products).collect()
    got = {r["product_name"]: r for r in queries.stock_cover_days(spark, sf001).collect()}
    stock, demand = defaultdict(int), defaultdict(float)
    for p in products:
        if p["name"] is not None:
            stock[p["name"]] += p["left_in_stock"]
    for f in forecast:
        demand[f["product_name"]] += f["forecast_items"]
    assert set(got) == set(stock)
    for name, s in stock.items():
        assert got[name]["stock"] == s
        d = demand.get(name, 0.0) / 14
        if d > 0:
            assert abs(got[name]["cover_days"] - max(s, 0) / d) < 1e-6
            assert got[name]["stock_out_risk"] == (max(s, 0) / d < 14)
        else:
            assert got[name]["cover_days"] is None and got[name]["stock_out_risk"] is False
