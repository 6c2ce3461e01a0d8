"""Licence notices found through a positional index of their words.

Every notice is a template whose words are indexed with their positions.
The corpus itself tells how rare each licence word is. A file is looked up
by one word of each template, the rarest of those that must be present, so
no place is missed; each place found fixes where the whole template would
stand, and the other words are then intersected by their relative positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import ALNUM, blocks

#: Phrases that name a licence wherever they stand in full.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wording of common notices: licence, notice, and the phrase of it that must stand in full.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2",
     "apache org licenses license 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "this program is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2", "mozilla public license v 2"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike license", "creative commons attribution sharealike"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
]

#: A notice counts when its words found weigh at least this share of all its words, by rarity.
COVERAGE = 0.6


def _hashes(text: str) -> np.ndarray:
    block = next(blocks(pa.array([text]), lower=True))
    return block.hashes(*block.words(ALNUM)[:2])


def document_frequencies(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of `docs` (text) each of a fixed list of word hashes occurs, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), lower=True):
                starts, ends, firsts = block.words(ALNUM)
                hashes = block.hashes(starts, ends)
                place = np.searchsorted(words, hashes)
                found = np.flatnonzero(words[np.minimum(place, len(words) - 1)] == hashes)
                document = np.searchsorted(firsts, found, "right") - 1
                seen = np.unique(document * len(words) + place[found]) % len(words)
                counts = np.append(np.bincount(seen, minlength=len(words)), len(block))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "documents"])

    rows = docs.select("text").mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents")).collect()
    counts = np.zeros(len(words) + 1, np.int64)
    for word, documents in rows:
        counts[word] = documents
    return counts[:-1], int(counts[-1])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence mentions of each row of `docs` (doc_id, text).

    Words are runs of letters, digits and characters outside ASCII, with A
    to Z lower-cased. Returns doc_id, n_words, n_phrases (places where a
    phrase of `PHRASES` stands), first_word and last_word (the first and
    last such place, null without one), phrase_labels and labels (the
    latter with those of `NOTICES`; distinct, sorted, joined by commas, empty
    without any) and score: 1 with a phrase, else the best coverage of a
    notice. A null text is empty. Rows are independent of each other but
    for the rarity of words, which is counted over all of them.
    """
    templates = [(label, _hashes(p), np.arange(len(p.split())), True) for p, label in PHRASES.items()]
    for label, notice, phrase in NOTICES:
        words, key = notice.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i: i + len(key)] == key)
        templates.append((label, _hashes(notice), at + np.arange(len(key)), False))
    vocabulary = np.unique(np.concatenate([t[1] for t in templates]))
    frequency, documents = document_frequencies(docs, vocabulary)
    rarity = np.log((documents + 1) / (frequency + 1)) + 1e-6

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=True):
                starts, ends, firsts = block.words(ALNUM)
                hashes = block.hashes(starts, ends)
                place = np.searchsorted(vocabulary, hashes)
                word = np.where(vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes, place, -1)
                postings = np.flatnonzero(word >= 0)
                score = np.zeros(len(block))
                found: list[tuple[np.ndarray, str, bool]] = []
                for label, template, mandatory, whole in templates:
                    own = np.searchsorted(vocabulary, template)
                    rarest = mandatory[rarity[own[mandatory]].argmax()]
                    places = postings[word[postings] == own[rarest]]
                    begins, document = places - rarest, np.searchsorted(firsts, places, "right") - 1
                    at = begins[:, None] + np.arange(len(own))
                    inside = (at >= firsts[document][:, None]) & (at < firsts[document + 1][:, None])
                    same = inside & (word[np.clip(at, 0, max(len(word) - 1, 0))] == own if len(word) else inside)
                    coverage = same @ rarity[own] / rarity[own].sum()
                    good = same[:, mandatory].all(axis=1) & (whole | (coverage >= COVERAGE))
                    np.maximum.at(score, document[good], np.where(whole, 1.0, np.minimum(coverage[good], 1.0)))
                    found.append((np.stack([document[good], begins[good]]), label, whole))
                labels: list[list[set]] = [[set(), set()] for _ in range(len(block))]
                count, first, last = np.zeros(len(block), np.int64), np.full(len(block), len(word)), np.full(len(block), -1)
                for (document, begins), label, whole in found:
                    for d in np.unique(document).tolist():
                        labels[d][1].add(label)
                        if whole:
                            labels[d][0].add(label)
                    if whole:
                        np.add.at(count, document, 1)
                        np.minimum.at(first, document, begins - firsts[document])
                        np.maximum.at(last, document, begins - firsts[document])
                none = count == 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(np.diff(firsts)), pa.array(count),
                    pa.array(first, mask=none), pa.array(last, mask=none),
                    pa.array([",".join(sorted(x)) for x, _ in labels]), pa.array([",".join(sorted(x)) for _, x in labels]), pa.array(score),
                ], ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, labels string, score double")
