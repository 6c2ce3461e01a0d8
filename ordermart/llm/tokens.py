"""Tokenizing by distinct pre-token: each task runs the tokenizer once on every distinct piece of text.

Texts are cut only where the tokenizer itself always cuts, so the tokens
of a text are those of its pre-tokens one after the other. A task keeps
what it has tokenized and looks repeated pre-tokens up by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import Block, blocks

#: Distinct pre-tokens that a Python worker can remember.
SLOTS = 1 << 21

#: Bytes that may start white space outside ASCII.
_MAY_BE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_INK = np.isin(np.arange(256), np.arange(0x21, 0x7F))
_STARTS_INK = ~_MAY_BE_SPACE & (np.arange(256) > 0x20) & (np.arange(256) != 0x7F)


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Where byte-level BPE always starts a pre-token: a single space or line break before ink, and after a break."""
    cut = np.zeros(len(data) + 2, bool)
    space, line, ink, begins = data == 0x20, data == 0x0A, _INK[data], _STARTS_INK[data]
    cut[:-3] |= space[:-1] & begins[1:]
    cut[1:-2] |= ink[:-1] & line[1:]
    cut[2:-2] |= ink[:-2] & line[1:-1] & begins[2:]
    return cut[: len(data)]


def piece_cuts(data: np.ndarray) -> np.ndarray:
    """Where SentencePiece never merges: before a line break, and before a space that no space mark precedes."""
    cut = data == 0x0A
    cut[1:] |= (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
    return cut


class PreTokens:
    """Tokens of pre-tokens by hash, as one flat array and the place and number of each one's tokens.

    `encode` takes texts and whether each opens its document, and returns
    their numbers of tokens, with or without the tokens one after the other.
    """

    def __init__(self, encode: Callable[[list[str], np.ndarray], tuple], cuts: Callable[[np.ndarray], np.ndarray]):
        self.encode, self.cuts = encode, cuts
        self.forget()

    def forget(self) -> None:
        """Start anew; a hash has one slot here, and a later pre-token takes it over."""
        self.keys, self.rows = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.sizes, self.begins, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def look_up(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Each pre-token's row in this table, and the documents' first pre-tokens."""
        cut = self.cuts(block.data) if len(block.data) else np.zeros(0, bool)
        filled = block.offsets[:-1][np.diff(block.offsets) > 0]
        cut[filled] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(block.data))
        leading = np.isin(starts, filled, assume_unique=True)
        hashes = block.hashes(starts, ends) ^ leading.astype(np.uint64) | np.uint64(2)
        if len(self.sizes) > SLOTS:
            self.forget()
        slots = (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
        rows = self.rows[slots]
        missed = np.flatnonzero(self.keys[slots] != hashes)
        if len(missed):
            keys, first, place = np.unique(hashes[missed], return_index=True, return_inverse=True)
            new, raw = missed[first], block.data.tobytes()
            sizes, ids = self.encode([raw[s:e].decode() for s, e in zip(starts[new].tolist(), ends[new].tolist(), strict=True)], leading[new])
            fresh = len(self.sizes) + np.arange(len(new), dtype=np.int32)
            self.begins = np.append(self.begins, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)
            self.keys[slots[new]], self.rows[slots[new]] = keys, fresh
            rows[missed] = fresh[place]
        return rows, np.searchsorted(starts, block.offsets)


def per_document(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the values of each document."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[firsts[1:]] - total[firsts[:-1]]


@lru_cache(maxsize=1)
def _piece_counter(model: bytes) -> PreTokens:
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)

    def count(texts: list[str], leading: np.ndarray) -> tuple:
        # The library puts a space mark before every text. It stands for the space that a
        # later pre-token starts with, and is one too many where that starts with a line break.
        plain = [t if first or t[0] == "\n" else t[1:] for t, first in zip(texts, leading, strict=True)]
        found = pieces.encode(plain, num_threads=1)
        sizes = [1 if not p else len(ids) - (not first and t[0] == "\n") for t, p, ids, first in zip(texts, plain, found, leading.tolist(), strict=True)]
        return np.array(sizes, np.int32), np.zeros(0, np.uint32)

    return PreTokens(count, piece_cuts)


def check_piece_model(model: bytes) -> None:
    """Refuse a model whose pieces could span two pre-tokens."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    mark = "▁"
    spanning = [p for p in map(pieces.id_to_piece, range(pieces.get_piece_size())) if mark in p.lstrip(mark) or "\n" in p]
    if spanning or pieces.encode(" a  b", out_type=str) != pieces.encode(" a", out_type=str) + pieces.encode(" b", out_type=str):
        raise ValueError(f"the model merges across words or drops spaces: {spanning[:3]}")


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens, over_limit) for each row of `docs` (doc_id, text).

    `model` is the content of a SentencePiece model file. The pieces of each
    distinct pre-token are counted once in a task and summed over its
    documents; no list of ids is made for a document, and nothing is
    shuffled. Null reads as the empty text, which has no tokens. Rows are
    independent, so repeated and null doc_ids are returned as they come.
    """
    check_piece_model(model)
    shared: Broadcast[bytes] = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_counter(shared.value)
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, firsts = table.look_up(block)
                tokens = per_document(table.sizes[rows], firsts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(np.diff(block.offsets)), pa.array(tokens),
                ], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
