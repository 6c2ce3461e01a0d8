"""Removal of passages that an earlier document already holds, found by recompression.

Texts are rewritten round by round: neighbouring symbols of a "left" and a
"right" name merge into one symbol, named by a hash of the words it covers.
Names and sides depend on content alone, so every task names equal strings
alike and equal substrings get the same symbols, except near their ends.
The rounds are chosen so that any passage of `window` words holds at least
one symbol boundary that depends on words of the passage only.

1. The stretch of words around each boundary is counted over all documents.
   Those that occur more than once go into a filter of fixed size.
2. Only windows around boundaries in the filter are candidates. They are
   compared by the hash of all their words, which settles each exactly.
3. Words that a repeated window covers are removed from the later document.
   Only texts that lose words are shuffled to meet their positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.filters import FILTER_BITS, bit_of, filter_of, with_flag
from ordermart.llm.text import SPACE, blocks, distinct_per_document, mix, prefix_hashes, span_hashes
from ordermart.storage import use_checkpoint_dir


def rounds(window: int) -> tuple[list[int], int, int]:
    """Longest symbols (in words) that merge in each round, the reach of a boundary, and the longest phrase.

    A boundary depends on at most `reach` words on either side, and phrases
    have at most `phrase` words, so the first boundary that is `reach`
    words inside a window lies before `reach + phrase`.
    """
    limits, reach, phrase = [], 0, 1
    while True:
        limit = 1 << (len(limits) + 1) // 2
        if 2 * (reach + limit) + 2 * limit - 1 > window:
            return limits, reach, phrase
        limits.append(limit)
        reach, phrase = reach + limit, 2 * limit


def boundaries(prefix: np.ndarray, firsts: np.ndarray, limits: list[int]) -> np.ndarray:
    """Word positions at which phrases start after the given rounds of merging."""
    starts = np.arange(len(prefix) - 1)
    fixed = np.zeros(len(prefix), bool)
    fixed[firsts] = True
    for number, limit in enumerate(limits):
        ends = np.append(starts[1:], len(prefix) - 1)
        side = mix(span_hashes(prefix, starts, ends) + np.uint64(number + 1)) & np.uint64(1)
        short = ends - starts <= limit
        merged = np.zeros(len(starts), bool)
        merged[1:] = short[:-1] & short[1:] & (side[:-1] == 0) & (side[1:] == 1) & ~fixed[starts[1:]]
        starts = starts[~merged]
    return starts


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept_text): each text without words that an earlier document has.

    A word goes when some `window` consecutive words around it also occur in
    a document with a smaller doc_id, judged on the texts as given. Words are
    parted by white space and joined by one space in `kept_text`; a null text
    has none. Repeats within one document stay. A repeated doc_id must repeat
    its text; a row without doc_id is compared with nothing and stays whole.
    """
    spark = docs.sparkSession
    use_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id is not null and text is not null")
    limits, reach, phrase = rounds(window)
    length = window - phrase + 1

    def stretches(texts: pa.Array) -> Iterator[tuple]:
        """Per block: the words' prefix hashes, documents' first words, and start and hash of each stretch."""
        for block in blocks(texts):
            starts, ends, firsts = block.words(~SPACE)
            prefix = prefix_hashes(block.hashes(starts, ends))
            at = boundaries(prefix, firsts, limits) - reach
            document = np.searchsorted(firsts, at + reach, "right") - 1
            at = at[(at >= firsts[document]) & (at + length <= firsts[document + 1])]
            yield block, prefix, firsts, at, span_hashes(prefix, at, at + length) >> np.uint64(16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, firsts, at, names in stretches(batch.column(0)):
                names, _ = distinct_per_document(names, np.searchsorted(at, firsts))
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64))], ["stretch"])

    counted = known.select("text").mapInArrow(count, "stretch long").groupBy("stretch").count().where("count > 1")
    rows = filter_of(counted.select((F.pmod("stretch", F.lit(FILTER_BITS)) + 1).alias("bit"))).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["row"] - 1) * len(part): row["row"] * len(part)] = part
    repeated = spark.sparkContext.broadcast(bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block, prefix, firsts, at, names in stretches(batch.column(1)):
                bit = (names % np.uint64(FILTER_BITS)).astype(np.int64)
                again = repeated.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
                # A window repeats only if every stretch inside it does.
                cover = at[:, None] - np.arange(phrase)
                near = np.setdiff1d(cover[again], cover[~again])
                near = near[near >= 0]
                document = np.searchsorted(firsts, near, "right") - 1
                inside = near + window <= firsts[document + 1]
                near, document = near[inside], document[inside]
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_hashes(prefix, near, near + window).view(np.int64)),
                    pa.array(ids[block.first + document]), pa.array((near - firsts[document]).astype(np.int32)),
                ], ["window", "doc_id", "at"])

    windows = known.mapInArrow(candidates, "window long, doc_id long, at int")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last")).where("earliest < last").select("window", "earliest")
    covered = windows.join(earliest, "window").where("doc_id > earliest").groupBy("doc_id").agg(F.collect_set("at").alias("at")).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats = batch.column(2)
            for block in blocks(batch.column(1)):
                words, removed, kept = [], [], []
                raw = block.data.tobytes()
                for k in range(len(block)):
                    text = raw[block.offsets[k]: block.offsets[k + 1]].split()
                    words.append(len(text))
                    at = repeats[block.first + k].values
                    if at is not None:
                        cover = np.zeros(len(text) + 1, np.int64)
                        at = at.to_numpy()
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + window, -1)
                        text = [text[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                    removed.append(words[-1] - len(text))
                    kept.append(b" ".join(text))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ], ["doc_id", "n_words", "n_removed", "kept_text"])

    touched = filter_of(covered.select(bit_of("doc_id").alias("bit")))
    flagged = with_flag(docs, touched, "touched", "doc_id")
    whole = flagged.where("not touched").select("doc_id", "text", F.lit(None).cast("array<int>").alias("at"))
    return flagged.where("touched").join(covered, "doc_id", "left").select("doc_id", "text", "at").union(whole).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")
