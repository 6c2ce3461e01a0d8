"""Language identification by cross-parsing: which language's sample spells a text in the fewest phrases.

A suffix automaton of each language's sample text accepts exactly the
strings that occur in it. A text is read through it in longest matches;
where none goes on, a new phrase begins. The fewer phrases a text needs
for its length, the lower its cross-entropy with that language. The
automata are tables, so thousands of stretches of text take a step at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import LOWER, Block, blocks

#: Documents for each language that the sample draws on, at most; places in a long one that are read, and characters at each.
SAMPLE_DOCUMENTS, SAMPLE_PLACES, SAMPLE_LENGTH = 80, 5, 100
#: Letters of a text that are parsed in one go; longer texts are parsed stretch by stretch.
STRETCH = 256

# Letters: 1 to 26 for a to z, then the bytes outside ASCII, upper and lower case alike; all else is 0.
_SYMBOLS = 64
_END = _SYMBOLS - 1
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else 27 + (b & 31) if 128 <= b < 192 else 59 + (b & 3) if b >= 192 else 0 for b in range(256)], np.uint8)
_RESTART = np.int32(1 << 30)


def letters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The texts as symbols, with one 0 for each run of other characters, and where each text begins."""
    symbols = _SYMBOL[LOWER[block.data]]
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    place = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], place[block.offsets]


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Next state by state and symbol; where the text has no such string, the state after a fresh start, marked."""
    following, link, length, last = [{}], [-1], [0], 0
    for c in symbols.tolist():
        new, p = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] > length[p] + 1:
                copy = len(following)
                following.append(dict(following[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        last = new
    table = np.zeros((len(following), _SYMBOLS), np.int32)
    for c, state in following[0].items():
        table[:, c] = state
    table |= _RESTART
    for state, ways in enumerate(following):
        table[state, list(ways)] = list(ways.values())
    table[:, _END] = np.arange(len(following))
    return table


@lru_cache(maxsize=1)
def _automata(samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """All languages' automata as one table, and the state that each starts from."""
    tables, roots, size = [], [], 0
    for sample in samples:
        table = suffix_automaton(letters(next(blocks(pa.array([sample.decode()]))))[0])
        tables.append(table + np.int32(size))
        roots.append(size)
        size += len(table)
    return np.concatenate(tables).reshape(-1), np.array(roots, np.int32)


def phrases(block: Block, samples: tuple[bytes, ...]) -> np.ndarray:
    """How many phrases each text needs in each language."""
    table, roots = _automata(samples)
    symbols, begins = letters(block)
    sizes = np.diff(begins)
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(block)), stretches)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start, end = begins[owner] + number * STRETCH, begins[owner + 1]
    order = np.argsort(np.maximum(start - end, -STRETCH), kind="stable")
    start, end, owner = start[order], end[order], owner[order]
    state = np.repeat(roots[None, :], len(owner), axis=0)
    count = np.ones(state.shape, np.int32)
    left = np.minimum(end - start, STRETCH)
    for step in range(int(left.max(initial=0))):
        going = int(np.searchsorted(-left, -step, "left"))
        ways = table[state[:going] * _SYMBOLS + symbols[start[:going] + step].astype(np.int32)[:, None]]
        count[:going] += ways >> 30
        state[:going] = ways & (_RESTART - 1)
    total = np.zeros((len(block), len(roots)), np.int64)
    np.add.at(total, owner, count)
    return total


def _spread() -> Column:
    """A short text whole; of a longer one a stretch from each of `SAMPLE_PLACES` equal parts, where a hash says.

    So whatever all documents of a language open or close with can't crowd
    out the rest, and one huge document doesn't blow up the automaton.
    """
    part = F.length("text") / SAMPLE_PLACES
    draw = lambda i: F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(i)), F.lit(1 << 20)) / (1 << 20)
    stretches = [F.substring("text", (part * i + draw(i) * (part - SAMPLE_LENGTH)).cast("int") + 1, SAMPLE_LENGTH) for i in range(SAMPLE_PLACES)]
    return F.when(part <= SAMPLE_LENGTH, F.col("text")).otherwise(F.concat_ws("\n", *stretches))


def language_samples(docs: DataFrame) -> dict[str, bytes]:
    """Some text of each language of `docs` (doc_id, text, lang), the same on every run; null languages are left out."""
    docs = docs.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_DOCUMENTS / n)))
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) / (1 << 30)
    rows = docs.where(draw < share[F.col("lang")]).select("lang", "doc_id", _spread().alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["text"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts).encode() for lang, texts in samples.items()}


def identify_languages(docs: DataFrame, labelled: DataFrame, unknown: str = "und") -> DataFrame:
    """Rows (doc_id, lang_pred, score) for each row of `docs` (doc_id, text), learned from `labelled` (doc_id, text, lang).

    The language that needs the fewest phrases wins, the first by name
    among equals. `score` says how far the others are behind, from 1 / n for
    a tie of all n languages to 1. A text that is null or has no letter gets
    `unknown` and 0, as does every text when nothing is labelled.
    """
    learned = language_samples(labelled)
    names, samples = [*learned], tuple(learned.values())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                inside = np.concatenate([[0], np.cumsum((_SYMBOL[LOWER[block.data]] > 0) & (block.data < 128))])
                lettered = inside[block.offsets[1:]] > inside[block.offsets[:-1]]
                for k in np.flatnonzero(~lettered & (np.diff(block.offsets) > 0)):
                    lettered[k] = any(map(str.isalpha, batch.column(1)[block.first + int(k)].as_py()))
                best, score = np.full(len(block), len(names)), np.zeros(len(block))
                if names and lettered.any():
                    counts = phrases(block, samples)
                    least = counts.min(axis=1, keepdims=True)
                    best = np.where(lettered, counts.argmin(axis=1), best)
                    score = np.where(lettered, 1 / np.exp2(least - counts).sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array([*names, unknown]).take(pa.array(best)), pa.array(score),
                ], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def fold(column: str, folds: int) -> Column:
    """The fold an id belongs to; a null id belongs to fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))
