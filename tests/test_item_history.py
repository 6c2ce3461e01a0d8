"""Status moves, shipping times, baskets, restated months, warehouse history, changes and quarantine,
against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermart import queries, schemas, storage
from ordermart.operators import quality
from ordermart.operators.quarantine import KEYS, quarantine
from ordermart.plans import build, changes, core, history
from ordermart.sources.tables import SourceTables, read_source


@pytest.fixture(scope="module")
def stg(spark, sf001):
    return build.staged(SourceTables(spark, sf001))


def by_item(logs):
    """Each item's events, once each, in order."""
    found = defaultdict(list)
    for r in {r["id_status"]: r for r in logs}.values():
        found[r["id_order_item"]].append(r)
    for events in found.values():
        events.sort(key=lambda r: (r["status_timestamp"] is not None, r["status_timestamp"] or 0, r["id_status"]))
    return found


def test_status_transitions(spark, sf001, stg):
    want, loops = Counter(), Counter()
    for item, events in by_item(stg.status_logs.collect()).items():
        seen = {events[0]["status"]}
        for a, b in zip(events, events[1:]):
            move = item, a["status"], b["status"]
            want[move] += 1
            loops[move] += b["status"] in seen
            seen.add(b["status"])
    got = queries.status_transition_counts(spark, sf001).collect()
    assert {tuple(r[:3]): (r[3], r[4]) for r in got} == {k: (n, loops[k]) for k, n in want.items()}
    assert len(got) == len(want)


def test_shipping_times(spark, sf001, stg):
    shipped = {r["id_order_item"]: r["shipped_at"] for r in core.dim_status_log(stg.status_logs).collect()}
    site = {r["id_product"]: r["id_warehouse"] for r in stg.products.collect()}
    items, days = Counter(), defaultdict(list)
    for r in stg.order_items.collect():
        key = site.get(r["id_product"]), r["shipping_method"]
        items[key] += 1
        if shipped.get(r["id_order_item"]) and r["purchase_date"]:
            days[key].append((shipped[r["id_order_item"]].date() - r["purchase_date"]).days)
    at = lambda d, p: sorted(d)[math.ceil(p * len(d) / 100) - 1] if d else None
    got = {tuple(r[:2]): tuple(r[2:]) for r in queries.shipping_times(spark, sf001).collect()}
    assert got == {k: (n, len(days[k]), at(days[k], 50), at(days[k], 90)) for k, n in items.items()}


def test_products_bought_together(spark, sf001, stg):
    name = {r["id_product"]: r["name"] for r in stg.products.collect()}
    baskets = defaultdict(set)
    for r in stg.order_items.collect():
        if r["id_order"] is not None and name.get(r["id_product"]) is not None:
            baskets[r["id_order"]].add(name[r["id_product"]])
    single = Counter(n for b in baskets.values() for n in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    got = {(r["product_a"], r["product_b"]): r for r in queries.products_bought_together(spark, sf001).collect()}
    assert {k: tuple(r[2:5]) for k, r in got.items()} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    for (a, b), n in pairs.items():
        assert got[a, b]["lift"] == pytest.approx(n * len(baskets) / (single[a] * single[b]))


def test_restated_monthly_sales(spark, sf001):
    events = by_item(read_source(spark, sf001, "clean_status_logs").collect())
    want = defaultdict(lambda: [0] * 6)
    failed = {None, "Cancelled", "Returned"}
    for r in read_source(spark, sf001, "clean_order_items").withColumn("units", F.round("price").cast("int")).collect():
        month = r["purchase_date"].replace(day=1)
        close = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time())
        last = lambda known: (known or [{"status": None}])[-1]["status"]
        now = bool(r["quantity"]) and last(events[r["id_order_item"]]) not in failed
        then = bool(r["quantity"]) and r["entered_at"] < close and last([e for e in events[r["id_order_item"]] if e["received_at"] < close]) not in failed
        cents = r["quantity"] * r["units"] * 100 - r["discount"]
        for i, v in enumerate([then, then * cents, now, now * cents, now and not then, then and not now]):
            want[month][i] += v
    got = {r[0]: [r[1], int(r[2] * 100), r[3], int(r[4] * 100), r[5], r[6]] for r in queries.restated_monthly_sales(spark, sf001).collect()}
    assert got == dict(want)


def test_warehouse_history_in_two_loads(spark, stg):
    seen = defaultdict(dict)
    for r in sorted(stg.products.collect(), key=lambda r: r["id_product"]):
        if r["id_warehouse"] is not None and r["updated_at"] is not None:
            seen[r["id_warehouse"]][r["updated_at"]] = r["warehouse_city"], r["warehouse_address"], r["responsible_warehouse"]
    want = set()
    for site, days in seen.items():
        starts = [d for i, d in enumerate(sorted(days)) if i == 0 or days[d] != days[sorted(days)[i - 1]]]
        want |= {(site, *days[d], d, end) for d, end in zip(starts, starts[1:] + [None])}
    store = storage.fresh_store(spark, "history-test")
    for part in (1, 0, 1):  # the second part first, and once more
        got = history.refresh_warehouse_history(store, stg.products.where(F.col("id_product") % 2 == part)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_changes_in_any_order_and_repeated(spark, sf001):
    src = SourceTables(spark, sf001)
    items, feed = src.order_items, src.read("order_item_changes")
    # Made up for the test: changes that can't be applied.
    one = feed.orderBy("id_change").limit(1)
    feed = feed.union(one.withColumns({"id_change": F.lit(-4).cast("long"), "operation": F.lit("touch")})).union(
        one.withColumns({"id_change": F.lit(-2).cast("long"), "changed_at": F.lit(None).cast("timestamp_ntz")}))
    want = {r["id_order_item"]: tuple(r) for r in items.collect()}
    valid = [r for r in feed.collect() if r["operation"] in changes.OPERATIONS and r["changed_at"]]
    for r in sorted(valid, key=lambda r: (r["changed_at"], r["id_change"])):
        want[r["id_order_item"]] = None if r["operation"] == "delete" else tuple(r[c] for c in schemas.ORDER_ITEMS.names)
    store = storage.fresh_store(spark, "changes-test")
    changes.first_items(store, items)
    for part in (1, 0, 1):
        got = changes.apply_changes(store, feed.where(F.col("id_change") % 2 == part))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted((r for r in want.values() if r), key=lambda r: r[0])
    refused = {r["id_change"] for r in feed.collect()} - {r["id_change"] for r in valid}
    assert sorted(r["id_change"] for r in store.read(changes.REJECTED).collect()) == sorted(refused)


def test_good_rows_pass_every_staging_rule(spark, stg):
    store = storage.fresh_store(spark, "quarantine-test")
    views = {m: getattr(stg, m.removeprefix("stg_")) for m in KEYS}
    found = quarantine(store, views)
    good = {m: store.read(f"good_{m}") for m in KEYS}
    assert quality.evaluate_now(quality.rules_of(quality.STAGING_MODELS), good).where("not passed").count() == 0
    for model, key in KEYS.items():
        bad = found.where(F.col("model") == model).select("row_id").distinct().count()
        assert store.count(f"bad_{model}") == bad
        assert good[model].count() + bad == views[model].select(key).distinct().count()
    assert found.count() == found.distinct().count()
