"""Ranked search for the documents that share the rarest terms with each of some items.

Documents are scored in blocks. Within a block, bitmaps tell which of an
item's terms each document has; documents with the same terms form a group,
and a group's score can't exceed what its terms are worth at most in this
block. Groups are scored from the most promising down, until none that is
left can reach the best documents found before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import ALNUM, blocks

#: Distinct terms of the items that are searched for in one pass over the documents, about.
TERMS = 20_000
#: Documents that are grouped at once.
DOCUMENTS = 4096


def occurrences(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple]:
    """For each block of documents: ids, terms in each, and all uses (document, term, times) of the vocabulary."""
    size = len(vocabulary)
    for batch in batches:
        for block in blocks(batch["text"], lower=True):
            starts, ends, firsts = block.words(ALNUM)
            hashes = block.hashes(starts, ends)
            place = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
            known = np.flatnonzero(vocabulary[place] == hashes)
            document = np.searchsorted(firsts, known, "right") - 1
            used, times = np.unique(document * size + place[known], return_counts=True)
            yield batch["doc_id"].to_numpy()[block.first: block.first + len(block)], np.diff(firsts), used // size, used % size, times


def terms_of(text: str) -> np.ndarray:
    """The distinct terms of a text, as sorted hashes."""
    block = next(blocks(pa.array([text]), lower=True))
    return np.unique(block.hashes(*block.words(ALNUM)[:2]))


def groups(has: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of a table of bits, as rows, and for each column the number of its group."""
    count = has.shape[1]
    packed = np.zeros((-(-len(has) // 64) * 8, count), np.uint8)
    packed[: -(-len(has) // 8)] = np.packbits(has, axis=0)
    words = np.ascontiguousarray(packed.T).view(np.uint64).T
    _, first, group = np.unique(words[0], return_index=True, return_inverse=True)
    for word in words[1:]:
        code = np.unique(word, return_inverse=True)[1]
        _, first, group = np.unique(group * count + code, return_index=True, return_inverse=True)
    return has[:, first].T, group


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The `count` best documents of `docs` (doc_id, text) for each of the `items` (item_id, text).

    Terms are runs of letters, digits and characters outside ASCII, with A
    to Z lower-cased. A term weighs more the fewer documents have it, counts
    more the more often a document has it, and less in long documents:
    weight * (10^9 * times div (1000 * times + 20 * m)) with m = 50 + 50 * the
    document's terms div the mean of documents with terms, in whole numbers.
    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id, and documents that share no weighty term with an item don't appear.

    Null texts have no terms. Rows without id are left out. Rows that share an
    item_id are one item with the terms of all; documents that share a doc_id
    rank each for itself. Items go to the documents, about `TERMS` distinct
    terms in one pass, so no text is shuffled.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = [_rank(docs, block, count) for block in _item_blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def _item_blocks(items: DataFrame) -> Iterator[dict[int, np.ndarray]]:
    """The items' terms, in blocks of whole items."""
    rows = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    whole = rows.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    block, size = {}, 0
    for row in whole.toLocalIterator():
        terms = terms_of(row["text"])
        if len(terms):
            block[row["item_id"]] = terms
            size += len(terms)
        if size >= TERMS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _rank(docs: DataFrame, items: dict[int, np.ndarray], count: int) -> DataFrame:
    """The best documents of each task for each item."""
    vocabulary = np.unique(np.concatenate(list(items.values())))
    terms = {item: np.searchsorted(vocabulary, own) for item, own in items.items()}

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for _, lengths, _, term, _ in occurrences(batches, vocabulary):
            having += np.bincount(term, minlength=len(vocabulary))
            documents, total = documents + np.count_nonzero(lengths), total + int(lengths.sum())
        some = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *some]), pa.array([documents, total, *having[some]])], ["term", "n"])

    sums = {r["term"]: r["n"] for r in docs.mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, total = sums.get(-1, 0), sums.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * sums.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in terms}
        held, size = [], 0
        for part in occurrences(batches, vocabulary):
            held.append(part)
            size += len(part[0])
            if size >= DOCUMENTS:
                score(held, best)
                held, size = [], 0
        if held:
            score(held, best)
        sizes = [len(ids) for ids, _ in best.values()]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.array(list(best)), sizes)), pa.array(np.concatenate([ids for ids, _ in best.values()])),
            pa.array(np.concatenate([scores for _, scores in best.values()])),
        ], ["item_id", "doc_id", "score"])

    def score(held: list[tuple], best: dict) -> None:
        """Take the documents in `held` into `best`."""
        firsts = np.cumsum([0, *(len(part[0]) for part in held)])
        ids, lengths, document, term, times = (np.concatenate(c) for c in zip(*held, strict=True))
        document += np.repeat(firsts[:-1], [len(part[2]) for part in held])
        m = 50 + 50 * lengths * documents // total
        worth = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * m[document]))
        uses = np.searchsorted(document, np.arange(len(ids) + 1))
        has = np.zeros((len(vocabulary), len(ids)), bool)
        has[term, document] = True
        most = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(most, term, worth)
        for item, own in terms.items():
            masks, group = groups(has[own])
            bound = (masks.astype(np.float64) @ most[own])[group]
            asked = np.zeros(len(vocabulary), np.int64)
            asked[own] = 1
            limit = lambda item=item: best[item][1][-1] if len(best[item][0]) == count else 1
            hopeful = np.flatnonzero(bound >= limit())
            hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
            at, step = 0, 2 * count
            while at < len(hopeful) and bound[hopeful[at]] >= limit():
                chosen = hopeful[at: at + step]
                sizes = uses[chosen + 1] - uses[chosen]
                use = np.repeat(uses[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                scores = np.zeros(len(chosen), np.int64)
                np.add.at(scores, np.repeat(np.arange(len(chosen)), sizes), worth[use] * asked[term[use]])
                some = scores > 0
                found, scores = np.concatenate([best[item][0], ids[chosen[some]]]), np.concatenate([best[item][1], scores[some]])
                order = np.lexsort((found, -scores))[:count]
                best[item] = found[order], scores[order]
                at, step = at + step, 2 * step

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")
