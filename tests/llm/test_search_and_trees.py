"""Ranked search, vector search and conversation trees against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import prefix_tree, ranking, top_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture
def small_runs(spark):
    """Conversations in many partitions and small runs, so that beginnings are shared across their borders."""
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def tree_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    found = Counter()
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found[own[0], len(node), parent, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return found


def turn_rows(conversations):
    return [(c, i, role, text, "mine") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_conversations() -> dict:
    rng = random.Random(3)
    conversations = {}
    for c in range(-5, 300):
        turns = [(role, f"{rng.choice('abé')}{rng.randint(0, 2)}") for role in ("user", "assistant") * 3]
        conversations[c] = turns[: rng.randint(0, 6)]
    for c in range(300, 420):
        conversations[c] = [("system", "be brief"), ("user", "hello"), ("assistant", "hi")]  # one common conversation
    conversations[420] = [("user", f"long {i}") for i in range(200)]
    conversations[421] = [*conversations[420][:150], ("user", "other")]
    for c in range(500, 800):
        conversations[c] = [("user", f"first {c}")]  # more children than a node has slots for
    return conversations


@pytest.mark.parametrize("runs", ["small", "whole"])
def test_conversation_tree_equals_brute_force(spark, runs, request):
    if runs == "small":
        request.getfixturevalue("small_runs")
    conversations = made_up_conversations()
    turns = spark.createDataFrame(turn_rows(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, turn string")
    found = prefix_tree.prefix_tree(turns, ids).collect()
    assert Counter(map(tuple, found)) == tree_by_hand(conversations)


def test_conversation_tree_of_odd_rows(spark):
    rows = [(1, None, "user", "first", ""), (1, 0, None, None, ""), (2, 5, "", "", ""), (2, 5, "", "", ""), (None, 0, "user", "lost", ""), (3, 0, "us", "erx", ""), (4, 0, "use", "rx", "")]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = {1: [("user", "first"), ("", "")], 2: [("", ""), ("", "")], 3: [("us", "erx")], 4: [("use", "rx")]}
    assert Counter(map(tuple, found)) == tree_by_hand(expected)
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_radix_nodes_change_their_layout():
    keys = [bytes([i, j]) for i in range(3) for j in range([5, 40, 256][i])]
    root = prefix_tree.radix_tree(keys)
    sizes = [[child for child in node.children if child] for node in root.children]
    assert [len(s) for s in sizes] == [5, 40, 256]
    for i, node in enumerate(root.children):
        assert all(node.children[node.place(child.low - node.low)] is child for child in sizes[i])
    assert root.children[0].place(9) == root.children[1].place(40) == -1


@pytest.mark.parametrize("width", [3, 20])
def test_top_vectors_equal_brute_force(spark, width, monkeypatch):
    monkeypatch.setattr(top_vectors, "FIRST_ROWS", 5)
    monkeypatch.setattr(top_vectors, "ROWS", 16)
    monkeypatch.setattr(top_vectors, "QUERY_BYTES", 1500)
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=width).round(2) for i in range(200)}
    vectors |= {i: vectors[0] for i in range(200, 260)}  # ties
    vectors |= {300: np.full(width, 1e6), 301: np.zeros(width)}
    rows = [(i, v.tolist(), 0) for i, v in vectors.items()]
    rows += [(310, None, 0), (320, [], 0), (330, [math.nan] * width, 0), (340, [None] * width, 0), (None, [1.0] * width, 0), (350, [math.inf] * width, 0), (360, [1e30] * width, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(4)
    found = top_vectors.top_vectors(table, F.col("vec_id") % 10 == 0, 7).collect()
    whole = {i: np.floor(v * 256).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_top_vectors_of_other_widths_and_none(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, [3.0, 1.0]), (10, [2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_vectors.top_vectors(table, F.col("vec_id") % 10 == 0, scale=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 5), (10, 1, 1, 2)]
    assert top_vectors.top_vectors(table, F.lit(False)).collect() == []


@pytest.mark.parametrize("terms", [60, 20_000])
def test_ranked_documents_equal_brute_force(spark, terms, monkeypatch):
    monkeypatch.setattr(ranking, "TERMS", terms)
    monkeypatch.setattr(ranking, "DOCUMENTS", 50)
    rng = random.Random(2)
    words = [f"Wort{i}É" for i in range(90)]
    skewed = lambda n: " ".join(words[min(int(rng.expovariate(0.06)), 89)] for _ in range(n))
    texts = {i: skewed(rng.choice([0, 1, 5, 30, 200])) for i in range(600)}
    texts |= {i: "the same text" for i in range(600, 700)}
    texts |= {700: None, 701: "", 702: " -- ", 703: "same " * 40000}
    items = {i: skewed(rng.randint(1, 120)) for i in range(12)} | {20: "SAME text, same", 21: None, 22: "...", 23: "unheard"}
    docs = spark.createDataFrame([*texts.items(), (None, "same text")], "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    asked = spark.createDataFrame([*items.items(), (None, "same")], "item_id long, text string").withColumn("doc_id", F.lit("x"))
    found = ranking.rank_documents(docs, asked, 9).collect()

    counts = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in texts.items()}
    n, total = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    having = Counter(t for c in counts.values() for t in c)
    expected = set()
    for item, text in items.items():
        ranked = []
        for doc, c in counts.items():
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if c[t])
            ranked += [(-score, doc)] if score else []
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:9], 1)}
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_ranked_documents_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(none, item).collect() == []
    assert ranking.rank_documents(docs, item.where("false")).collect() == []
