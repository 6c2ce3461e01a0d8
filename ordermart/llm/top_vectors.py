"""Exact search for the best inner products, by branch and bound over columns of integers.

Vectors are kept column by column. Scores grow a few columns at a time,
and after each step a candidate whose score can't reach the best ones any
more is dropped: what the columns still to come can add is at most the
product of the lengths that the two vectors have left there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of queries that are searched for in one pass over the vectors.
QUERY_BYTES = 1 << 24
#: Columns added at each step; candidates compared at once, and fewer at first, to find a limit early.
COLUMNS, ROWS, FIRST_ROWS = 8, 8192, 512
#: Vectors longer than this take no part: their products could exceed 64-bit integers.
MAX_LENGTH = 2.0**31

_NOT_FINITE = "size(v) = 0 or exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity'))"


def scaled(vectors: DataFrame, scale: float) -> DataFrame:
    """Rows (vec_id, v) of the usable vectors, with floor(scale * x) for each component x."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where(f"vec_id is not null and v is not null and not ({_NOT_FINITE})")
    floors = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return rows.select("vec_id", floors.alias("v")).where(length < MAX_LENGTH)


class Queries:
    """Some queries of one width, and the lengths that they have left after each column step."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.left = lengths_left(values.T)


def lengths_left(columns: np.ndarray) -> np.ndarray:
    """For each step, the length of each vector within the columns from that step on; a last row of zeros."""
    squares = np.add.reduceat(columns.astype(np.float64) ** 2, np.arange(0, len(columns), COLUMNS), axis=0)
    left = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
    return np.concatenate([left, np.zeros((1, left.shape[1]))]) * (1 + 1e-9)


class Best:
    """The best candidates of each query so far, highest score first, then smallest id."""

    def __init__(self, queries: Queries, count: int):
        self.queries, self.count = queries, count
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        self.limit = np.full(len(queries.ids), -np.inf)

    def search(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Take in more candidates (one to a row of `values`)."""
        q, columns = self.queries, np.ascontiguousarray(values.T)
        left = lengths_left(columns)
        # Doubles are exact for whole numbers below 2^53, and much faster to multiply.
        exact = float(q.left[0].max()) * float(left[0].max()) < 2**53
        kind = np.float64 if exact else np.int64
        columns, asked = columns.astype(kind), q.values.astype(kind)
        opening = asked[:, :COLUMNS] @ columns[:COLUMNS]
        for i, query in enumerate(asked):
            alive = np.flatnonzero((opening[i] + q.left[1, i] * left[1] >= self.limit[i]) & (ids != q.ids[i]))
            score = opening[i, alive]
            for step in range(1, len(left) - 1):
                if not len(alive):
                    break
                part = slice(step * COLUMNS, (step + 1) * COLUMNS)
                score = score + query[part] @ columns[part, alive]
                hopeful = score + q.left[step + 1, i] * left[step + 1, alive] >= self.limit[i]
                alive, score = alive[hopeful], score[hopeful]
            if len(alive):
                self._keep(i, ids[alive], score.astype(np.int64))

    def _keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[i][0], ids]), np.concatenate([self.found[i][1], scores])
        best = np.lexsort((ids, -scores))[: self.count]
        self.found[i] = ids[best], scores[best]
        if len(best) == self.count:
            self.limit[i] = scores[best[-1]] - abs(scores[best[-1]]) * 1e-12


def top_vectors(vectors: DataFrame, asks: Column, count: int = 5, scale: float = 256) -> DataFrame:
    """The `count` rows of `vectors` (vec_id, embedding) that score highest against each row for which `asks` holds.

    The score is the inner product of the vectors' components, each times
    `scale` and rounded down. Returns query_id, rank (from 1), vec_id and
    score; equal scores rank by vec_id. A row never finds its own vec_id, and
    fewer rows return where fewer exist. Rows without vec_id, and vectors that
    are null, empty, longer than `MAX_LENGTH` or hold a null or non-finite
    number take no part; nor are vectors of different widths compared. Rows that
    repeat a vec_id are candidates of their own; of such queries the smallest
    vector asks.

    Queries go to the vectors, up to `QUERY_BYTES` of them in one pass, so no
    vector is shuffled.
    """
    spark = vectors.sparkSession
    candidates = scaled(vectors, scale)
    queries = scaled(vectors.where(asks), scale).groupBy("vec_id").agg(F.min("v").alias("v"))
    found = [_search(candidates, block, count) for block in _blocks(queries)]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _blocks(queries: DataFrame) -> Iterator[dict[int, Queries]]:
    """The queries by width, in blocks of `QUERY_BYTES` at most."""
    def block(rows: list) -> dict[int, Queries]:
        widths = {len(r["v"]) for r in rows}
        alike = {w: [r for r in rows if len(r["v"]) == w] for w in widths}
        return {w: Queries(np.array([r["vec_id"] for r in own]), np.array([r["v"] for r in own])) for w, own in alike.items()}

    rows, size = [], 0
    for row in queries.toLocalIterator():
        rows.append(row)
        size += 8 * len(row["v"])
        if size >= QUERY_BYTES:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def _search(candidates: DataFrame, queries: dict[int, Queries], count: int) -> DataFrame:
    """The best candidates of each task for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {width: Best(own, count) for width, own in queries.items()}
        for batch in batches:
            ids, values = batch["vec_id"].to_numpy(), batch["v"]
            widths, flat, offsets = values.value_lengths().to_numpy(), values.values.to_numpy(), values.offsets.to_numpy()
            for width in set(widths.tolist()) & set(best):
                rows = np.flatnonzero(widths == width)
                cuts = [0, *range(FIRST_ROWS, len(rows), ROWS), len(rows)]
                for start, end in zip(cuts, cuts[1:], strict=False):
                    own = rows[start:end]
                    if len(own):
                        best[width].search(ids[own], flat[offsets[own][:, None] + np.arange(width)])
        for own in best.values():
            sizes = [len(found) for found, _ in own.found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(own.queries.ids, sizes)), pa.array(np.concatenate([f for f, _ in own.found])),
                pa.array(np.concatenate([s for _, s in own.found])),
            ], ["query_id", "vec_id", "score"])

    return candidates.mapInArrow(search, "query_id long, vec_id long, score long")
