"""Suggested products against best-sellers, on purchases made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from ordermart.plans.suggestions import suggest_products


def test_suggestions_beat_best_sellers(spark):
    rng = random.Random(8)
    tastes = [list(range(t * 20, t * 20 + 20)) for t in range(5)]
    bought, next_one = defaultdict(set), {}
    for customer in range(1, 401):
        shelf = tastes[customer % 5]
        picks = rng.sample(shelf, 7) + rng.sample(range(100), 1)
        next_one[customer], bought[customer] = picks[0], set(picks[1:])
    bought[500] = set(range(96))  # a customer with nearly everything
    rows = [(c, p, "x") for c, own in bought.items() for p in own for _ in range(rng.randint(1, 2))]
    table = spark.createDataFrame([*rows, (None, 1, "x"), (1, None, "x")], "id_customer long, product_no long, rank string")
    found = defaultdict(dict)
    for r in suggest_products(table).collect():
        found[r["id_customer"]][r["rank"]] = r["product_no"]
    sold = {p for own in bought.values() for p in own}
    for customer, own in bought.items():
        assert list(sorted(found[customer])) == list(range(1, min(10, len(sold - own)) + 1))
        assert len(set(found[customer].values())) == len(found[customer]) and not own & set(found[customer].values())
    popular = [p for p, _ in Counter(p for own in bought.values() for p in own).most_common()]
    hits = sum(next_one[c] in found[c].values() for c in next_one)
    plain = sum(next_one[c] in [p for p in popular if p not in bought[c]][:10] for c in next_one)
    assert hits >= 2 * plain > 0


def test_no_suggestions_without_purchases(spark):
    assert suggest_products(spark.createDataFrame([], "id_customer long, product_no long")).collect() == []
