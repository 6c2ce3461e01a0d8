"""People registered twice and misspelt cities, against comparing everything with everything. All names are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from ordermart import storage
from ordermart.operators import linkage
from ordermart.plans import customers


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def slip(rng: random.Random, text: str, alphabet: str) -> str:
    at, kind = rng.randint(0, len(text)), rng.randint(0, 2)
    return text[:at] + rng.choice(["", alphabet[0], alphabet[-1]][kind:] or [""]) + text[at + (kind != 2):]


def made_up_people() -> list[tuple]:
    rng = random.Random(4)
    people = []
    for _ in range(90):
        name, phone = "".join(rng.choices("abцé", k=rng.randint(0, 9))), "".join(rng.choices("0123", k=rng.randint(0, 8)))
        for _ in range(rng.randint(1, 5)):
            people.append((name.upper() if rng.random() < 0.3 else f" {name[:2]} {name[2:]}", "+" + "-".join(phone)))
            for _ in range(rng.randint(0, 2)):
                if rng.random() < 0.5:
                    name = slip(rng, name, "abцé")
                else:
                    phone = slip(rng, phone, "0123")
    people += [("Common Name", f"555{i:04d}000") for i in range(0, 9000, 97)]
    people += [("very long " * 40, "12345678"), ("very long " * 40 + "x", "1234567"), (None, "1"), ("a", None), ("b", "none"), ("  ", "2")]
    return [(i, *p) for i, p in enumerate(people)]


def groups_by_hand(people: list[tuple]) -> dict:
    clean = {i: (re.sub(r"\s", "", (n or "").lower()), re.sub("[^0-9]", "", p or "")) for i, n, p in people}
    clean = {i: c for i, c in clean.items() if all(c)}
    master = {i: i for i in clean}
    for a in clean:
        for b in clean:
            if a < b and abs(len(clean[a][0]) - len(clean[b][0])) <= 2 and master[a] != master[b]:
                if clean[a] == clean[b] or edits(clean[a][1], clean[b][1]) <= 2 and edits(clean[a][0], clean[b][0]) + edits(clean[a][1], clean[b][1]) <= 2:
                    old, new = max(master[a], master[b]), min(master[a], master[b])
                    master = {i: new if m == old else m for i, m in master.items()}
    size = defaultdict(int)
    for m in master.values():
        size[m] += 1
    return {i: m for i, m in master.items() if size[m] > 1}


def test_people_within_two_edits_are_one(spark):
    people = made_up_people()
    found = linkage.same_people(spark.createDataFrame(people, "id long, name string, phone string").repartition(4)).collect()
    want = groups_by_hand(people)
    assert len(found) == len(want) > 100
    assert {r["id"]: r["master"] for r in found} == want


def test_long_chains_and_nobody(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert [tuple(r) for r in linkage.linked_groups(chain).groupBy("master").count().collect()] == [(0, 301)]
    assert linkage.same_people(spark.createDataFrame([], "id long, name string, phone string")).collect() == []


def test_purchases_move_to_the_master(spark):
    known = spark.createDataFrame([(5, "Ann Lee", "12 34"), (9, "ann le", "1234"), (7, "Bob", "99")], "id_customer long, name string, phone_num string")
    items = spark.createDataFrame([(1, 9), (2, 9), (3, 7), (4, None), (5, 8)], "id_order_item long, id_customer long")
    store = storage.fresh_store(spark, "test-merge")
    found = customers.merge_duplicates(store, known, items)
    assert sorted(map(tuple, found.collect())) == [(5, 5, 0), (9, 5, 2)]
    assert sorted(r["id_customer"] for r in store.read("dim_customer").collect()) == [5, 7]
    assert {tuple(r) for r in store.read("order_items").collect()} == {(1, 5), (2, 5), (3, 7), (4, None), (5, 8)}


def test_nearest_name_equals_comparing_all(spark):
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(1, 8)))
    directory = sorted({word("abcdef").title() for _ in range(150)} | {"Zz", "  Zz", "Й", "New  York ", "x" * 30})
    asked = sorted({word("abcdefgh") for _ in range(150)} | {"", "  ", "zz ", "qqqq", "wwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwww", "new york", "йй"})
    names = lambda texts: spark.createDataFrame([(t,) for t in texts], "name string").repartition(3)
    found = {r["name"]: (r["edits"], r["match"]) for r in linkage.nearest_names(names(asked), names([*directory, None, "Zz"])).collect()}
    plain = lambda t: t.lower().strip()
    assert found == {a: min((edits(plain(a), plain(d)), d) for d in directory) for a in asked}


def test_keys_of_people_are_shuffled_and_not_sent_to_every_task(spark):
    people = spark.createDataFrame([(1, "anna", "12345"), (2, "ana", "12345")], "id bigint, name string, phone string")
    pairs = linkage.close_pairs(people)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {tuple(sorted(p)) for p in pairs.collect()} == {(1, 2)}
