"""Status paths, returning customers and breaks in sales against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ordermart import queries
from ordermart.plans import patterns
from ordermart.sources.tables import SourceTables
from tests.conftest import as_bag


def test_common_paths_equal_counting_all(spark, sf001):
    events = {r["id_status"]: r for r in SourceTables(spark, sf001).status_logs.collect() if r["status"] is not None}
    routes = defaultdict(list)
    for r in sorted(events.values(), key=lambda r: (r["status_timestamp"] is not None, r["status_timestamp"] or dt.datetime.min, r["id_status"])):
        if r["status"] not in routes[r["id_order_item"]]:
            routes[r["id_order_item"]].append(r["status"])
    counts = Counter(path for route in routes.values() for n in range(1, len(route) + 1) for path in itertools.combinations(route, n))
    want = [(" > ".join(p), len(p), n, n / len(routes)) for p, n in counts.items() if n * 100 >= len(routes)]
    assert as_bag(queries.common_status_paths(spark, sf001).collect()) == as_bag(want)
    assert patterns.common_status_paths(SourceTables(spark, sf001).status_logs.where("false")).collect() == []


def test_cohorts_equal_counting_by_customer(spark, sf001):
    bought = defaultdict(Counter)
    for r in SourceTables(spark, sf001).order_items.collect():
        if r["id_customer"] is not None and r["purchase_date"] is not None:
            bought[r["id_customer"]][r["purchase_date"].year * 12 + r["purchase_date"].month - 1] += 1
    cells = defaultdict(lambda: [0, 0])
    for months in bought.values():
        for month, items in months.items():
            cell = cells[min(months), month - min(months)]
            cell[0] += 1
            cell[1] += items
    want = [(dt.date(m // 12, m % 12 + 1, 1), later, n, items, n / cells[m, 0][0]) for (m, later), (n, items) in cells.items()]
    assert as_bag(queries.customer_cohorts(spark, sf001).collect()) == as_bag(want)


def test_breaks_cost_least_among_all_cuts():
    rng = random.Random(1)
    for _ in range(40):
        n = rng.randint(1, 9)
        total = [rng.randint(50, 400) for _ in range(n)]
        level = [rng.choice([0, 0.1, 0.6]) for _ in range(3)]
        sold = [int(t * level[3 * i // n]) for i, t in enumerate(total)]

        def cost(cuts, sold=sold, total=total, n=n):
            runs = itertools.pairwise([0, *cuts, n])
            sums = [(sum(sold[a:b]), sum(total[a:b])) for a, b in runs]
            return sum(-x * math.log(x / t) for x, t in sums if x) + 3 * math.log(n) * len(cuts)

        every = [c for k in range(n) for c in itertools.combinations(range(1, n), k)]
        assert math.isclose(cost(patterns.best_breaks(np.array(sold), np.array(total))), min(map(cost, every)), abs_tol=1e-6)


def test_a_planted_break_is_found_and_steady_shares_have_none(spark):
    # Sales double over the year and dip at weekends; warehouse 1 loses half of its items to 2 on day 200.
    rows = []
    for day in range(365):
        for i in range(int((40 + day / 9) * (0.5 if day % 7 > 4 else 1))):
            site = i % 4
            rows.append((2 if site == 1 and day >= 200 and i % 8 == 1 else site, dt.date(2023, 1, 1) + dt.timedelta(days=day)))
    sold = spark.createDataFrame([*rows, (None, dt.date(2023, 1, 1)), (1, None)], "id_warehouse long, day date")
    found = {r["id_warehouse"]: r for r in patterns.sales_breaks(sold).collect()}
    assert set(found) == {1, 2}
    assert all(abs((r["break_date"] - dt.date(2023, 7, 20)).days) <= 1 for r in found.values())
    assert found[1]["share_after"] < 0.6 * found[1]["share_before"] and found[2]["share_after"] > 1.4 * found[2]["share_before"]
    assert patterns.sales_breaks(sold.where(F.lit(False))).collect() == []
