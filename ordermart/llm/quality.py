"""Text quality from a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins and has a table of one score per
bin; some pairs of features have a table of two dimensions. Boosting goes
round the features in turn, fitting a shallow tree to what is still
unexplained and adding it to that feature's table. A text's score is the
sum of its table entries, so it can be read off feature by feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import SPACE, Block, blocks, distinct_per_document
from ordermart.llm.tokens import per_document

#: Labelled texts that the model is fitted on, about, at most.
SAMPLE = 20000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 120, 40, 0.15

_BYTE = np.arange(256)
_UPPER, _LOWER, _DIGIT = ((_BYTE >= a) & (_BYTE <= b) for a, b in ((65, 90), (97, 122), (48, 57)))
_OUTSIDE = _BYTE >= 128
_MARK = (_BYTE > 32) & (_BYTE < 127) & ~_UPPER & ~_LOWER & ~_DIGIT

FEATURES = [
    "words (log)", "bytes a word", "upper-case share of letters", "digits", "marks", "bytes outside ASCII", "words ending in a mark",
    "words ending in two marks", "words of marks only", "words up to 3 bytes", "words over 15 bytes", "words a line (log)", "repeated lines", "words like the one before",
]


def features(block: Block) -> np.ndarray:
    """One row of `FEATURES` for each text of the block; shares of nothing are 0."""
    data = block.data

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        return per_document(kind[data], block.offsets)

    starts, ends, firsts = block.words(~SPACE)
    size, words = ends - starts, np.diff(firsts)
    marks = np.concatenate([[0], np.cumsum(_MARK[data])])
    last = _MARK[data[ends - 1]]
    double = last & (size > 1) & _MARK[data[np.maximum(ends - 2, 0)]]
    only = marks[ends] - marks[starts] == size
    hashes = block.hashes(starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    lines, line_ends, line_firsts = block.words(_BYTE != 10)
    fresh = np.diff(distinct_per_document(block.hashes(lines, line_ends), line_firsts)[1])
    upper, ink = bytes_of(_UPPER), per_document(size, firsts)
    per_word = [per_document(x, firsts) for x in (last, double, only, size <= 3, size > 15)]
    share = lambda a, b: a / np.maximum(b, 1)
    count = np.diff(line_firsts)
    return np.stack([
        np.log1p(words), share(ink, words), share(upper, upper + bytes_of(_LOWER)), share(bytes_of(_DIGIT), ink), share(bytes_of(_MARK), ink),
        share(bytes_of(_OUTSIDE), ink), *(share(x, words) for x in per_word), np.log1p(share(words, count)), share(count - fresh, count),
        share(per_document(again, firsts), words),
    ], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges and score tables; `pairs` holds two feature numbers and their table."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probabilities that the texts are good."""
        bins = binned(values, self.edges)
        total = self.intercept + sum(table[bins[:, k]] for k, table in enumerate(self.tables))
        coarse = bins * PAIR_BINS // BINS
        for a, b, table in self.pairs:
            total = total + table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values[:, k], "right") for k, e in enumerate(edges)], axis=1)


def _cut(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best single cut of a row of bins: a score for each bin, and how much it explains."""
    below, heavy = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = below**2 / (heavy + 1) + (slope.sum() - below) ** 2 / (weight.sum() - heavy + 1)
    whole = slope.sum() ** 2 / (weight.sum() + 1)
    if not len(gain) or gain.max() <= whole:
        return np.full(len(slope), slope.sum() / (weight.sum() + 1)), whole
    at = int(gain.argmax())
    left, right = below[at] / (heavy[at] + 1), (slope.sum() - below[at]) / (weight.sum() - heavy[at] + 1)
    return np.where(np.arange(len(slope)) <= at, left, right), float(gain[at])


def _tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree of two levels: a cut along the first axis, then one cut of either side (along the second, if there is one)."""
    row = lambda x: x.sum(axis=0) if x.ndim > 1 else x
    best = (np.zeros(slope.shape), -1.0)
    for at in range(1, len(slope)):
        (left, a), (right, b) = _cut(row(slope[:at]), row(weight[:at])), _cut(row(slope[at:]), row(weight[at:]))
        if a + b > best[1]:
            best = (np.concatenate([np.broadcast_to(left, slope[:at].shape), np.broadcast_to(right, slope[at:].shape)]), a + b)
    return best


def fit(values: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit tables to labelled texts by cyclic boosting; without both labels the score is constant."""
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(values) else np.zeros(0) for k in range(len(FEATURES))]
    rate = (good.sum() + 1) / (len(good) + 2)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, np.zeros((len(FEATURES), BINS)), [])
    if not 0 < good.sum() < len(good):
        return model
    bins = binned(values, edges)
    total = np.full(len(good), model.intercept)

    def histogram(place: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        n = int(np.prod(shape))
        return np.bincount(place, good - chance, n).reshape(shape), np.bincount(place, chance * (1 - chance), n).reshape(shape)

    for _ in range(ROUNDS):
        for k in range(len(FEATURES)):
            step = RATE * _tree(*histogram(bins[:, k], (BINS,)))[0]
            model.tables[k] += step
            total += step[bins[:, k]]
    coarse = bins * PAIR_BINS // BINS
    grid = (PAIR_BINS, PAIR_BINS)
    places = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(len(FEATURES)), 2)}
    chosen = sorted(places, key=lambda p: -_tree(*histogram(places[p], grid))[1])[:PAIRS]
    model.pairs = [(a, b, np.zeros(grid)) for a, b in chosen]
    for _ in range(PAIR_ROUNDS):
        for a, b, table in model.pairs:
            step = RATE * _tree(*histogram(places[a, b], grid))[0]
            table += step
            total += step.reshape(-1)[places[a, b]]
    return model


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The features of each text of `docs`, beside the columns to keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(block) for block in blocks(batch.column(0))]
            flat = np.concatenate([*rows, np.zeros((0, len(FEATURES)))]).reshape(-1)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(FEATURES)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(offsets, flat)], [*keep, "features"])

    selected = docs.select("text", *keep)
    types = ", ".join(f"{c} {t}" for c, t in selected.dtypes[1:])
    return selected.mapInArrow(run, f"{types}, features array<double>")


def train(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model on `docs` (doc_id, text) whose `labels` (doc_id, quality) are 0 or 1.

    About `SAMPLE` labels at most are drawn by a hash of their ids; only
    these and their features leave the executors.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double"))
    share = SAMPLE / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = measure(docs.join(F.broadcast(drawn), "doc_id"), ["doc_id", "quality"]).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["features"]))
    return fit(np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES)), np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.7) -> DataFrame:
    """All columns of `docs`, with score (0 to 1, higher is better) and predicted (1 from `threshold` on, else 0).

    Null reads as the empty text, which is scored like any other. Columns
    of `docs` that are called score or predicted are replaced.
    """
    keep = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(features(block)) for block in blocks(batch.column(keep.index("text")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], [*keep, "score"])

    schema = docs.select(*keep).schema.add("score", "double")
    return docs.select(*keep).mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
