"""Near-duplicate vectors through product quantisation, with exact cosines at the end.

Vectors are assigned to the nearest of some coarse centres, and what is
left of them is coded in parts, each part by the nearest of a few code
words. A vector is looked up in the lists of its nearest centres: a table
of its products with all code words gives its approximate cosine with a
coded vector by additions alone. Adding what the code can be wrong by, at
most, tells which pairs can't reach the threshold; the others are
measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.joins import salted_left_join
from ordermart.llm.components import components, spanning_links
from ordermart.storage import use_checkpoint_dir

#: Distinct vectors that centres and code words are fitted on, about, at most.
SAMPLE = 20000
#: Vectors to a list on average, and lists at most.
LIST, LISTS = 200, 4096
PARTS, WORDS = 8, 16
#: Vectors that one comparison holds from either side.
SIDE = 256


def units(v: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaled first, so that no square overflows or vanishes."""
    v = v / np.abs(v).max(axis=1, keepdims=True, initial=0)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def centres(points: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """k-means from evenly drawn points; an empty cluster keeps its centre."""
    found = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(passes):
        own = nearest(points, found, 1)[:, 0]
        sizes = np.bincount(own, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, own, points)
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


def nearest(points: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the `count` nearest of `among` for each point, nearest first."""
    distance = (among**2).sum(axis=1) - 2 * points @ among.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count]


def near_vectors(vectors: DataFrame, threshold: float = 0.95, probes: int = 12) -> DataFrame:
    """Links of each row of `vectors` (vec_id, embedding) with a cosine of `threshold` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (the smallest vec_id that links lead to) and kept. Vectors that are
    null, empty, zero, hold a null or non-finite number or have another
    length than most are linked with nothing. Equal vectors are compared
    once and count as often as they occur. No link is below the threshold;
    one is missed if neither vector's list is among the `probes` nearest of
    the other. A null vec_id counts as a link of others but can't lead on.
    """
    spark = vectors.sparkSession
    use_checkpoint_dir(spark)
    sound = F.expr("size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(embedding, x -> x <> 0)")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.withColumn("key", F.when(sound, F.unhex(F.md5(F.col("embedding").cast("string")))))
    distinct = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("v")).checkpoint()
    lengths = distinct.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width, total = lengths if lengths else (0, 0)
    usable = distinct.where((F.size("v") == width) & F.col("id").isNotNull())

    drawn = usable.where(_draw() * total < SAMPLE).select("v").collect()
    sample = np.array([r["v"] for r in drawn], np.float64).reshape(-1, max(width, 1))
    sample = units(sample)
    coarse = centres(sample, min(LISTS, -(-total // LIST))) if len(sample) else np.zeros((1, max(width, 1)))
    rest = sample - coarse[nearest(sample, coarse, 1)[:, 0]] if len(sample) else coarse
    parts = np.array_split(np.arange(max(width, 1)), min(PARTS, max(width, 1)))
    codebook = [centres(rest[:, p], WORDS) for p in parts]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.array(batch.column("v").flatten(), np.float64).reshape(batch.num_rows, width)
            v = units(v)
            lists = nearest(v, coarse, probes)
            offsets = lambda n: np.arange(batch.num_rows + 1, dtype=np.int32) * n
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("copies"), pa.ListArray.from_arrays(offsets(width), v.reshape(-1)),
                pa.ListArray.from_arrays(offsets(lists.shape[1]), lists.reshape(-1).astype(np.int32)),
            ], ["id", "copies", "v", "lists"])

    index = usable.select("id", "copies", "v").mapInArrow(assign, "id long, copies long, v array<double>, lists array<int>")
    index = index.withColumn("home", F.col("lists")[0]).checkpoint()
    asking = index.withColumn("list", F.explode("lists"))
    sizes = index.groupBy(F.col("home").alias("list")).agg(F.count("*").alias("held"))
    sizes = F.broadcast(sizes.join(asking.groupBy("list").agg(F.count("*").alias("asked")), "list"))  # one row for each list
    blocks = lambda n: F.ceil(F.col(n) / SIDE).cast("int")
    deal = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    columns = ["id", "copies", "v", "lists", "home"]
    held = index.withColumn("list", F.col("home")).join(sizes, "list").select("list", deal("held").alias("m"), every("asked").alias("q"), F.lit(False).alias("asks"), *columns)
    asking = asking.join(sizes, "list").select("list", every("held").alias("m"), deal("asked").alias("q"), F.lit(True).alias("asks"), *columns)

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, copies, home = (table[c].to_numpy() for c in ("id", "copies", "home"))
        v = np.array(table["v"].combine_chunks().flatten()).reshape(len(ids), width)
        lists = np.array(table["lists"].combine_chunks().flatten()).reshape(len(ids), -1)
        held, query = np.flatnonzero(~asks), np.flatnonzero(asks)
        centre = coarse[table["list"][0].as_py()]
        residual = v[held] - centre
        close = np.repeat((v[query] @ centre)[:, None], len(held), axis=1)
        wrong = np.zeros(len(held))
        for part, words in zip(parts, codebook, strict=True):
            code = nearest(residual[:, part], words, 1)[:, 0]
            close += (v[query][:, part] @ words.T)[:, code]
            wrong += ((residual[:, part] - words[code]) ** 2).sum(axis=1)
        a, b = np.nonzero(close + np.sqrt(wrong) >= threshold - 1e-9)
        a, b = query[a], held[b]
        a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
        linked = np.einsum("ij,ij->i", v[a], v[b]) >= threshold
        a, b = a[linked], b[linked]
        # Each vector counts its links itself, but for those it doesn't look up.
        unseen = ~(lists[b] == home[a][:, None]).any(axis=1)
        count = np.bincount(a, copies[b], len(ids)) + np.bincount(b[unseen], copies[a[unseen]], len(ids))
        some = np.flatnonzero(count)
        left, right = spanning_links(ids[a], ids[b])
        return pa.table({
            "a": np.concatenate([ids[some], left]), "b": np.concatenate([ids[some], right]),
            "links": np.concatenate([count[some].astype(np.int64), np.zeros(len(left), np.int64)]),
        })

    found = held.union(asking).groupBy("list", "m", "q").applyInArrow(compare, "a long, b long, links long").checkpoint()
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b"))
    about = distinct.select("key", "copies", "id").join(counts, "id", "left").join(groups, "id", "left")
    about = about.select("key", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = [r[0] for r in about.where(F.col("copies") * partitions > rows.count()).select("key").collect()]
    component = F.coalesce("component_id", "vec_id")
    return salted_left_join(rows.select("vec_id", "key"), about, "key", hot, "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"))


def _draw() -> Column:
    """A fixed pseudo-random number from 0 to 1 for each distinct vector."""
    return F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
