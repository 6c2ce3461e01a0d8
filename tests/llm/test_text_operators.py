"""Corpus operators against brute force, the tokenizers' own libraries and held-out labels.

All texts here are made up for the tests, or drawn from the given documents.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import exact_duplicates, languages, licences, mixing, near_duplicates, packing, passages, quality, queries, tokens
from ordermart.llm.embeddings import near_vectors
from ordermart.llm.superminhash import signatures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, size int, copies string, kept string, score string"


def table(spark, texts, start=0):
    """Documents with columns whose names clash with what the operators add."""
    rows = [(i if i is None else i + start, t, 1, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts, null ids, and characters that tokenizers treat apart."""
    rng = random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", " ", "　", "▁", "'s", "1", "!", "<|endoftext|>", "<s>", "\x00", "中", "\r", " the", "\x85"]
    texts = [(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(400)]
    texts += [(500, None), (501, ""), (502, " \n "), (503, "word " * 60000), (504, "x" * 100000), (504, "x" * 100000), (None, "no id"), (None, None)]
    return table(spark, texts)


@pytest.fixture(scope="module")
def groups(spark):
    """Originals, exact copies and copies with a changed share of their words."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 200))
        for _ in range(rng.randint(1, 60)):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.03, 0.05]) else w for w in base]
            texts.append(" ".join(copy))
    texts += ["one two", "one two", "ONE  two", "", None]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("side", [1000, near_duplicates.SIDE_BYTES])
def test_near_duplicates_equal_brute_force(spark, groups, side, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SIDE_BYTES", side)
    sets = {}
    for i, text in groups:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k: k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # labels settle in as many passes as the longest chain of links
        before = dict(root)
        for a in sets:
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    found = near_duplicates.near_duplicates(table(spark, groups), shingle=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_copies_without_doc_id_leave_their_group_intact(spark):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    found = near_duplicates.near_duplicates(table(spark, [(None, text), (3, text), (1, text), (5, near), (None, "alone here")])).collect()
    assert sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in found), key=str) == [
        (1, 1, True), (3, 1, False), (5, 1, False), (None, 1, False), (None, None, True)]


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(3)
    shared, own = rng.integers(0, 1 << 63, 800, np.uint64), rng.integers(0, 1 << 63, 200, np.uint64)
    both = signatures(np.concatenate([shared, shared, own]), np.array([0, 800, 1800]), 512)
    assert abs((both[0] == both[1]).mean() - 0.8) < 0.06


@pytest.mark.parametrize("window", [1, 3, 13, 50])
def test_repeated_passages_equal_brute_force(spark, groups, window):
    seen, expected = {}, {}
    for i, text in groups:
        words, cover = WORD.findall(text or ""), set()
        for k in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[k: k + window]), i) < i:
                cover.update(range(k, k + window))
        expected[i] = (len(words), len(cover), " ".join(w for k, w in enumerate(words) if k not in cover))
    found = passages.remove_repeated_passages(table(spark, groups), window=window).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected


def test_exact_duplicates_equal_brute_force(spark, groups, odd):
    for docs in (table(spark, groups), odd):
        rows = {(r["doc_id"], re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")) for r in docs.collect()}
        same = {}
        for i, text in rows:
            same.setdefault(text, []).append(i)
        keep = {t: min((i for i in ids if i is not None), default=None) for t, ids in same.items()}
        expected = {(i, keep[t], len(same[t]), i == keep[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows}
        found = [tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect()]
        assert set(found) == expected and len(found) == len(expected)
        left = exact_duplicates.drop_exact_duplicates(docs)
        assert left.columns == docs.columns and left.count() == len(same)


def test_token_counts_equal_the_library(odd):
    from sentencepiece import SentencePieceProcessor

    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    pieces = SentencePieceProcessor(model_proto=model)
    expected = sorted((repr(r["doc_id"]), len((r["text"] or "").encode()), len(pieces.encode(r["text"] or ""))) for r in odd.collect())
    assert sorted((repr(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in tokens.count_tokens(odd, model).collect()) == expected


def test_packing_gives_back_every_document(odd):
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    pieces = sorted(packing.pack(odd, definition, length=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    place, found, current = 0, [], b""
    for p in pieces:
        assert p["sequence_id"] * 64 + p["offset"] == place and len(p["ids"]) == 4 * p["length"] and p["offset"] + p["length"] <= 64
        place += p["length"]
        current = p["ids"] if p["start"] == 0 else current + p["ids"]
        if p["start"] + p["length"] == p["doc_tokens"]:
            found.append((repr(p["doc_id"]), current))
    expected = [(repr(r["doc_id"]), np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in odd.collect()]
    assert sorted(found) == sorted(expected)


def test_licence_phrases_and_notices(spark, odd):
    texts = ["Released under the MIT License. Under the MIT license!", "Apache License, Version 2.0", "under the mit", None,
             "THE FILE: Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met"]
    rows = {r["doc_id"]: r for r in licences.scan_licences(table(spark, enumerate(texts))).collect()}
    assert [(rows[i]["n_phrases"], rows[i]["first_word"], rows[i]["last_word"], rows[i]["labels"]) for i in range(5)] == [
        (2, 1, 5, "mit"), (1, 0, 0, "apache-2"), (0, None, None, ""), (0, None, None, ""), (0, None, None, "bsd")]
    assert rows[4]["phrase_labels"] == "" and 0.6 <= rows[4]["score"] < 1 == rows[0]["score"]
    assert licences.scan_licences(odd).count() == odd.count()


@pytest.mark.parametrize("notice", licences.NOTICES, ids=lambda notice: notice[0])
def test_notices_are_found_around_an_inserted_word(spark, notice):
    """Made-up files: every notice with one word more, at each place outside the phrase that must stand in full."""
    label, wording, phrase = notice
    words, key = wording.split(), phrase.split()
    at = next(i for i in range(len(words)) if words[i: i + len(key)] == key)
    # All words are equally rare here, so the share of words on the phrase's side of the insertion is the coverage.
    covered = {k: (len(words) - k if k <= at else k) / len(words) for k in range(1, len(words)) if not at < k < at + len(key)}
    places = [k for k, share in covered.items() if abs(share - licences.COVERAGE) > 1e-6]
    texts = [" ".join([*words[:k], "inserted", *words[k:]]) for k in places]
    found = {r["doc_id"]: r["labels"] for r in licences.scan_licences(table(spark, enumerate(texts))).collect()}
    assert [found[i] == label for i in range(len(places))] == [covered[k] > licences.COVERAGE for k in places]


def test_mix_reaches_targets_with_the_least_repetition(spark):
    assert mixing.cheapest_flow({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 120, "b": 60}, 2) == {("a",): 100, ("a", "b"): 70, ("b",): 10}
    assert mixing.share_out({"a": 10, "b": 100, None: 100}, {"a": 3, "b": 1, None: 2}, 210, 2) == pytest.approx({"a": 20, "b": 190 / 3, None: 380 / 3})
    rows = [(i, "w " * (i % 9), [("a",), ("b",), ("a", "b"), (None,)][i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>")
    mixed, sizes, targets = mixing.mix(docs, {"a": 3, "b": 1, None: 2})
    first = sorted(map(tuple, mixed.collect()), key=str)
    assert first == sorted(map(tuple, mixing.mix(docs, {"a": 3, "b": 1, None: 2})[0].collect()), key=str)
    assert len(first) == 2000 and max(copies for *_, copies in first) <= 2
    assert abs(sum(size * copies for *_, size, copies in first) - sum(targets.values())) < 40
    alone = sum(size * copies for _, sources, size, copies in first if sources == [None])
    assert abs(alone - targets[None]) < 10 and sizes[None] < targets[None]


def test_languages_and_quality_on_held_out_documents(spark, sf01, odd):
    docs = queries.documents(spark, sf01)
    found = queries.language_identification(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = queries.quality_scores(spark, sf01).where("held_out").join(labels, "doc_id").where("quality is not null")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    named = languages.identify_languages(odd, docs).collect()
    assert len(named) == odd.count() and {r["lang_pred"] for r in named if r["doc_id"] in (500, 501, 502)} == {"und"}
    judged = quality.score_quality(odd, quality.train(docs, labels))
    assert set(judged.columns) == {*odd.columns, "predicted"} and judged.where("score between 0 and 1").count() == odd.count()


def test_a_shared_opening_does_not_hide_a_language(spark, sf01):
    """A made-up English notice of 650 characters stands before every Spanish document."""
    notice = ("This document is provided by the public archive for reading and research. " * 9)[:650]
    docs = queries.documents(spark, sf01).where("length(text) > 600")
    docs = docs.withColumn("text", F.when(F.col("lang") == "es", F.concat(F.lit(notice), "text")).otherwise(F.col("text")))
    held_out = languages.fold("doc_id", 3) == 1
    found = languages.identify_languages(docs.where(held_out), docs.where(~held_out)).join(docs.select("doc_id", "lang"), "doc_id")
    right = {r["lang"]: r["right"] for r in found.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).collect()}
    assert len(right) == 4 and min(right.values()) > 0.9


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    v = np.repeat(centres, 12, axis=0) + rng.normal(size=(480, 16)) * rng.choice([0, 0.1, 0.25], size=(480, 1))
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000 + i, x) for i, x in enumerate(bad)]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(480)])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(bad)))


def test_empty_tables(spark):
    docs = table(spark, [(1, "x")]).where("false")
    model = quality.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0))
    for result in (near_duplicates.near_duplicates(docs), passages.remove_repeated_passages(docs), exact_duplicates.exact_duplicates(docs),
                   licences.scan_licences(docs), quality.score_quality(docs, model), mixing.mix(docs.withColumn("sources", F.array("kept")), {})[0],
                   languages.identify_languages(docs, docs.withColumn("lang", F.lit("en"))),
                   packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")),
                   near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0
