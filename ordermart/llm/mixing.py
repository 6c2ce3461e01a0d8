"""Mixing overlapping sources to target weights as a min-cost flow.

Documents are summed up by the set of sources they belong to. Each such
pattern can supply its words once, twice and so on, every repetition at a
higher cost, to any of its sources, and each source takes up to its
target. The cheapest flow reaches the targets with as little repetition as
possible. It is solved on the driver over one node for each pattern and
source; the documents themselves are then selected in Spark, in a seeded
random order, until each pattern's words are used up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import SPACE, blocks
from ordermart.storage import use_checkpoint_dir

#: Documents in the part of a pattern in which the selection ends, on average.
BUCKET = 500


def share_out(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split `total` by weight so that no source gets more than `most` times its size.

    What a source can't take is shared again among the others by weight.
    """
    targets, open_sources = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_sources:
        unit = (total - sum(targets[s] for s in sizes if s not in open_sources)) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > most * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(most * sizes[s]) if full else weights[s] * unit
        if not full:
            break
        open_sources -= full
    return targets


def cheapest_flow(supply: dict[tuple, int], targets: dict, most: int) -> dict[tuple, int]:
    """Words to take from each pattern so that its sources reach their targets at the least repetition.

    Successive cheapest paths: the k-th use of a pattern's words costs k.
    """
    edges: list[list] = []  # from, to, capacity left, cost; edge i ^ 1 is the way back
    leaving = defaultdict(list)

    def connect(a: object, b: object, capacity: int, cost: int) -> int:
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving[x].append(len(edges))
            edges.append([x, y, room, price])
        return len(edges) - 2

    uses = {p: [connect("start", ("pattern", p), words, k) for k in range(1, most + 1)] for p, words in supply.items()}
    for p, words in supply.items():
        for source in p:
            connect(("pattern", p), ("source", source), most * words, 0)
    for source, target in targets.items():
        connect(("source", source), "end", round(target), 0)
    while True:
        cost, last, queue = {"start": 0}, {}, ["start"]
        for node in queue:  # grows while it is read
            for i in leaving[node]:
                _, to, room, price = edges[i]
                if room > 0 and cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], last[to] = cost[node] + price, i
                    queue.append(to)
        if "end" not in cost:
            return {p: sum(edges[i ^ 1][2] for i in own) for p, own in uses.items()}
        path, node = [], "end"
        while node != "start":
            path.append(last[node])
            node = edges[last[node]][0]
        amount = min(edges[i][2] for i in path)
        for i in path:
            edges[i][2] -= amount
            edges[i ^ 1][2] += amount


def mix(docs: DataFrame, weights: dict, budget: float = 1.5, most: int = 2, seed: int = 0) -> tuple[DataFrame, dict, dict]:
    """Choose how often each document of `docs` (doc_id, text, sources) enters a mix.

    `sources` is an array of the sources a document belongs to; null is a
    source like any other. The mix holds `budget` times the words of all
    documents, shared among sources by `weights`, and repeats none more than
    `most` times. Returns the documents' rows (all columns, with `size` in
    words and `copies`), the sources' sizes and their targets. Documents
    are taken whole, so a source misses its target by a few words. Null and
    empty texts have no words; of these, any number of copies may be taken.
    The same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    use_checkpoint_dir(spark)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(block.words(~SPACE)[2]) for block in blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]))], ["doc_id", "sources", "size"])

    sized = docs.select(F.col("doc_id").cast("long"), "text", F.array_sort(F.array_distinct("sources")).alias("sources")).mapInArrow(
        measure, "doc_id long, sources array<string>, size long").checkpoint()
    patterns = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect()
    supply = {tuple(r["sources"]): r["words"] for r in patterns}
    sizes: dict = defaultdict(int)
    for pattern, words in supply.items():
        for source in pattern:
            sizes[source] += words
    targets = share_out(sizes, weights, budget * sum(supply.values()), most)
    taken = cheapest_flow(supply, targets, most)

    plan = [(list(p), taken[p] // max(words, 1), taken[p] % max(words, 1), -(-r["documents"] // BUCKET)) for r in patterns for p, words in [(tuple(r["sources"]), r["words"])]]
    plan = F.broadcast(spark.createDataFrame(plan, "sources array<string>, whole long, rest long, buckets long"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40))
    dealt = sized.join(plan, "sources").withColumn("place", place).withColumn("bucket", F.floor(F.col("place") * F.col("buckets") / (1 << 40)))
    filled = dealt.groupBy("sources", "rest", "bucket").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("sources").orderBy("bucket")
    filled = filled.withColumn("left", F.col("rest") - F.sum("words").over(order) + F.col("words"))
    last = filled.where("left >= 0 and left < words").select("sources", F.col("bucket").alias("last"), "left")
    last = F.broadcast(spark.createDataFrame(last.collect(), "sources array<string>, last long, left long"))
    dealt = dealt.join(last, "sources", "left")

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "doc_id", "size"])
        left, chosen = rows["left"].iloc[0], []
        for size in rows["size"]:
            chosen.append(int(size <= left))
            left -= size * chosen[-1]
        return rows[["doc_id", "sources", "size"]].assign(copies=rows["whole"] + chosen)

    schema = "doc_id long, sources array<string>, size long, copies long"
    ends = dealt.where("bucket = last").withColumn("key", F.to_json("sources")).groupBy("key").applyInPandas(fill, schema)
    before = F.coalesce(F.col("bucket") < F.col("last"), F.lit(False)).cast("long")
    rest = dealt.where("last is null or bucket <> last").select("doc_id", "sources", "size", (F.col("whole") + before).alias("copies"))
    return rest.union(ends), dict(sizes), targets
