"""Vectorised word handling over whole Arrow batches of texts.

A batch of texts is one byte array plus the offsets of its documents, so
finding and hashing millions of words costs a few numpy passes and no
Python loop over words. Hashes are 64 bit, depend on the bytes alone and
are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240117)).integers(1, _MASK, 256, np.uint64, endpoint=True)
_powers = np.ones((2, 1), np.uint64)

#: Classes of bytes: white space, and the word characters of a licence text
#: (digits, letters and everything outside ASCII).
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ALNUM = np.array([chr(i).isalnum() or i >= 0x80 for i in range(256)])
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, up to n."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        table = np.ones((2, size), np.uint64)
        table[0, 1:], table[1, 1:] = _BASE, _INVERSE & _MASK
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hashes of a sequence of 64-bit codes; `span_hashes` reads spans off it."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(len(codes))[0, : len(codes)], dtype=np.uint64, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal for equal content wherever it stands."""
    return mix((prefix[ends] - prefix[starts]) * _power_table(len(prefix))[1][starts] + (ends - starts).astype(np.uint64))


class Block:
    """Some whole documents: their bytes, and where each document starts and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes whose class is `in_word`, and each document's first run.

        The third array has one entry more than there are documents: the
        words of document i are those from entry i to entry i + 1.
        """
        inside = in_word[self.data]
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        edges = self.offsets[:-1]
        before[edges[edges < len(inside)]] = False
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        lasts = self.offsets[1:] - 1
        after[lasts[lasts >= 0]] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span of bytes."""
        return span_hashes(prefix_hashes(_BYTE_CODES[self.data]), starts, ends)


def blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Block]:
    """Cut a column of texts into blocks of whole documents of about a megabyte; null reads as empty.

    With `lower`, A to Z are lower-cased and everything else is unchanged.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(buffers[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        data = raw[offsets[i]: offsets[j]]
        yield Block(LOWER[data] if lower else data, offsets[i: j + 1] - offsets[i], i)
        i = j


def distinct_per_document(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each document, and the documents' new first positions."""
    document = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    order = np.lexsort((values, document))
    values, document = values[order], document[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (document[1:] != document[:-1])
    return values[fresh], np.searchsorted(document[fresh], np.arange(len(firsts)))
