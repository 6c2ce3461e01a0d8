"""Packing tokenized documents into sequences of fixed length: concatenate and cut.

The first pass tokenizes and notes each document's place within its
partition. The partitions' token totals, summed up in order, turn that
into a place in the whole stream, which the second pass cuts at every
multiple of the sequence length. Only one number for each partition
reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import blocks
from ordermart.llm.tokens import PreTokens, byte_level_cuts, per_document
from ordermart.storage import use_checkpoint_dir

#: Pre-tokens that are tokenized as one text.
TOGETHER = 256


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PreTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    # In a byte-level vocabulary each character of a token stands for one byte.
    width = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])

    def encode(texts: list[str], leading: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A pre-token that opens with a space is cut off wherever it stands, unless it opens
        # its document, so many of them go through the tokenizer as one text.
        free = np.array([t[0] == " " for t in texts]) & ~leading
        order = np.concatenate([np.flatnonzero(free), np.flatnonzero(~free)])
        sorted_texts = [texts[i] for i in order.tolist()]
        joined = int(free.sum())
        batch = ["".join(sorted_texts[k: min(k + TOGETHER, joined)]) for k in range(0, joined, TOGETHER)] + sorted_texts[joined:]
        ids = np.fromiter(chain.from_iterable(x.ids for x in tokenizer.encode_batch_fast(batch, add_special_tokens=False)), np.uint32)
        ends = np.cumsum([len(t.encode()) for t in sorted_texts])
        counts = np.diff(np.searchsorted(np.cumsum(width[ids]), ends, "right"), prepend=0)
        back = np.argsort(order)
        return counts[back].astype(np.int32), ids[spans((np.cumsum(counts) - counts)[back], counts[back])]

    return PreTokens(encode, byte_level_cuts)


def spans(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after the other."""
    sizes = sizes.astype(np.int64)
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def token_ids(table: PreTokens, rows: np.ndarray) -> np.ndarray:
    """The tokens of the given pre-tokens, one after the other."""
    return table.ids[spans(table.begins[rows], table.sizes[rows])]


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the token stream of all `docs` (doc_id, text) into sequences of `length` tokens.

    `tokenizer` is the content of a byte-level BPE definition of the
    tokenizers library. Every document is followed by `end_id`; a null text
    is empty and gives that id alone. Only the last sequence can be shorter.
    Returns one row for each piece of a document in a sequence: doc_id,
    start (the document's tokens before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset (its place there).
    Every row of `docs` is packed, repeated and null doc_ids included.
    """
    spark = docs.sparkSession
    use_checkpoint_dir(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, firsts = table.look_up(block)
                sizes = per_document(table.sizes[rows], firsts)
                ends = np.cumsum(sizes)
                ids = np.insert(token_ids(table, rows), ends, end_id).astype("<u4")
                sizes, ends = sizes + 1, np.cumsum(sizes + 1)
                narrow = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                offsets = np.concatenate([[0], ends]) * narrow.itemsize
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(np.full(len(block), part, np.int32)),
                    pa.array(before + ends - sizes), pa.array(sizes),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(narrow)]).cast(pa.binary()),
                ], ["doc_id", "part", "place", "doc_tokens", "ids"])
                before += int(ends[-1])

    stream = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, part int, place long, doc_tokens long, ids binary").checkpoint()
    totals = sorted(stream.groupBy("part").agg(F.sum("doc_tokens")).collect())
    begins = dict(zip([part for part, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist(), strict=False))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, part, place, tokens, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                begin = begins[part] + place
                ids = np.frombuffer(packed, "<u2" if len(packed) == 2 * tokens else "<u4").astype("<u4")
                edges = np.unique([begin, *range(begin // length * length + length, begin + tokens, length), begin + tokens])
                starts, sizes = edges[:-1], np.diff(edges)
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_id] * len(starts), pa.int64()), pa.array(starts - begin), pa.array(sizes),
                    pa.array([ids[s: s + n].tobytes() for s, n in zip((starts - begin).tolist(), sizes.tolist(), strict=True)], pa.binary()),
                    pa.array([tokens] * len(starts), pa.int64()), pa.array(starts // length), pa.array(starts % length),
                ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return stream.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
