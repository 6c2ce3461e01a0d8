"""Chains against a step-by-step walk; sketches against exact answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ordermart import queries
from ordermart.operators.hierarchy import resolve_chains
from ordermart.plans import build
from ordermart.sources.tables import SourceTables


def walk(parents: dict[int, int | None], node: int):
    seen, steps, cur = {node}, 0, node
    while parents[cur] is not None:
        cur = parents[cur]
        if cur in seen:
            return None, None
        seen.add(cur)
        steps += 1
    return cur, steps


def test_resolve_chains_matches_a_walk_including_cycles(spark):
    rng = random.Random(7)
    parents: dict[int, int | None] = {}
    for n in range(1, 300):
        parents[n] = None if n < 4 or rng.random() < 0.05 else rng.randrange(1, n)
    # A two-node cycle, a self loop and a chain leading into the cycle.
    parents.update({400: 401, 401: 400, 402: 402, 403: 400, 404: 403})
    edges = spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    got = {r["node"]: (r["top"], r["depth"]) for r in resolve_chains(edges).collect()}
    assert got == {n: walk(parents, n) for n in parents}


def test_manager_chain_on_people(spark, sf01):
    got = {r["id_manager"]: (r["top_id"], r["depth"]) for r in queries.manager_chain(spark, sf01).collect()}
    people = build.staged(SourceTables(spark, sf01)).people
    mgr = {r["id_person"]: r["id_manager"] for r in
           people.where(F.col("role").isin("manager", "top-manager")).collect()}
    parents = {k: (v if v in mgr else None) for k, v in mgr.items()}
    assert got == {k: walk(parents, k) for k in parents}


def test_distinct_customer_estimates_within_five_percent(spark, sf01):
    est = {(r[0], r[1]): r for r in queries.approx_distinct_customers_by_month(spark, sf01).collect()}
    items = SourceTables(spark, sf01).order_items.where(F.col("purchase_date").isNotNull())
    exact = items.groupBy(F.year("purchase_date"), F.month("purchase_date")).agg(
        F.count(F.lit(1)), F.countDistinct("id_customer")).collect()
    assert len(exact) == len(est)
    for y, m, n, c in exact:
        assert est[(y, m)]["n_items"] == n
        assert abs(est[(y, m)]["est_customers"] - c) <= 0.05 * c


def test_quantiles_are_occurring_totals_within_rank_tolerance(spark, sf01):
    items = build.staged(SourceTables(spark, sf01)).order_items
    totals = items.select("payment_method", (F.col("quantity") * F.col("price") - F.col("discount") * 0.01)
                          .cast("decimal(14,2)").alias("t")).where("t is not null").collect()
    groups: dict = {}
    for r in totals:
        groups.setdefault(r["payment_method"], []).append(float(r["t"]))
    for r in queries.approx_item_total_quantiles(spark, sf01).collect():
        values = sorted(groups[r["payment_method"]])
        n = len(values)
        assert r["n_items"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_products_support_bounds(spark, sf01):
    items = SourceTables(spark, sf01).order_items
    n = items.count()
    exact = {r[0]: r[1] for r in items.where("id_product is not null").groupBy("id_product").count().collect()}
    got = {r["id_product"]: r["est_items"] for r in queries.approx_top_products(spark, sf01).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, e in got.items():
        assert abs(e - exact[pid]) <= 0.001 * n
