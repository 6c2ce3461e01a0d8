"""Groups of near-duplicate documents: SuperMinHash, banding, exact verification, union.

1. Each text becomes its set of word shingles and a SuperMinHash signature.
   Texts with equal sets are represented by their smallest doc_id.
2. Documents that share a band of the signature form families.
3. Links are confirmed on the full sets inside a family: about `PIVOTS` of
   its documents are compared with all of it, which joins nearly everything
   that belongs together; whatever is still outside the family's largest
   group is then compared with all of it too. Any link between two groups
   has an end in the second set, so none is lost, and no pair is ever
   written out: a task returns at most one link for each document.
4. Links are united into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.joins import salted_left_join
from ordermart.llm.components import components, spanning_links
from ordermart.llm.superminhash import bands, signatures
from ordermart.llm.text import SPACE, Block, blocks, distinct_per_document, prefix_hashes, span_hashes
from ordermart.storage import use_checkpoint_dir

#: Documents of a family that are compared with the whole family first.
PIVOTS = 32
#: Bytes of text that one comparison holds from either side, or one document if that is longer.
SIDE_BYTES = 2 << 20


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document; a shorter text is one shingle, a text without words has none."""
    starts, ends, firsts = block.words(~SPACE)
    words = prefix_hashes(block.hashes(starts, ends))
    counts = np.diff(firsts)
    at = np.arange(len(starts))
    length = np.repeat(np.minimum(counts, size), counts)
    whole = at + length <= np.repeat(firsts[1:], counts)
    at, length = at[whole], length[whole]
    return distinct_per_document(span_hashes(words, at, at + length), np.searchsorted(at, firsts))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, band_count: int = 32, band_rows: int = 4) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    Documents are linked when their shingle sets overlap by at least
    `percent` of their union; `component_id` is the smallest doc_id that
    links lead to, and `kept` marks the one document of each group that
    stays. A to Z count as lower case. Null and wordless texts have no
    shingles and are linked with nothing. Rows that share a doc_id count as
    one document. A row without doc_id belongs to the group of its text and
    is kept only if that group has no doc_id at all; a text that no row with
    a doc_id has is not compared with others.
    With the default bands a pair at 80 % is missed once in 20 million.
    """
    spark = docs.sparkSession
    use_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    measured = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=True):
                values, firsts = shingle_sets(block, shingle)
                sizes = np.diff(firsts)
                content = span_hashes(prefix_hashes(values), firsts[:-1], firsts[1:])
                keys = bands(signatures(values, firsts, band_count * band_rows), band_rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), batch.column(2).slice(block.first, len(block)),
                    pa.array(sizes, pa.int64()), pa.array(content.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * band_count, keys.reshape(-1).view(np.int64)),
                ], ["doc_id", "n_bytes", "n_shingles", "content", "bands"])

    signed = measured.mapInArrow(sign, "doc_id long, n_bytes long, n_shingles long, content long, bands array<long>").checkpoint()
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n_bytes", "bands"))  # null would sort before every id
    sets = signed.where("n_shingles > 0").groupBy("content").agg(F.min(named).alias("r"), F.count("*").alias("copies"))
    sets = sets.select("content", "copies", F.col("r.doc_id").alias("id"), "r.n_bytes", "r.bands").checkpoint()

    buckets = sets.where("id is not null").select("id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    families = components(buckets.join(leaders, "band").select(F.col("id").alias("a"), F.col("leader").alias("b")))
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    lengths = sets.groupBy("id").agg(F.sum("n_bytes").alias("n_bytes"))
    family = families.join(sizes, "component").join(lengths, "id").withColumnRenamed("id", "doc_id").checkpoint()
    texts = docs.join(family.select("doc_id"), "doc_id").checkpoint()

    pivots = family.withColumn("query", _share("doc_id") * F.col("members") <= PIVOTS)
    links = _compare(texts, pivots, shingle, percent).checkpoint()
    groups = components(links)
    placed = family.where(F.col("members") > PIVOTS).select("doc_id", F.col("component").alias("family")).join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    largest = placed.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = placed.join(largest, "family").select("doc_id", (F.col("component") != F.col("largest")).alias("query"))
    more = _compare(texts, family.join(outside, "doc_id"), shingle, percent)
    groups = components(links.union(more))

    found = sets.select("content", "copies", "id").join(groups, "id", "left").select("content", "copies", F.coalesce("component", "id").alias("component_id"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = [r[0] for r in found.where(F.col("copies") * partitions > signed.count()).select("content").collect()]
    rows = salted_left_join(signed.drop("bands", "n_bytes"), found, "content", hot, "doc_id")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def _share(column: str) -> Column:
    """A fixed pseudo-random number from 0 to 1 for each id."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 20)) / (1 << 20)


def _compare(texts: DataFrame, family: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between the queries and all documents of their families, confirmed on the full sets.

    `family` has a row (doc_id, component, n_bytes, query) for each document.
    Both sides are dealt into blocks of about `SIDE_BYTES`, and each pair of
    blocks is one group, so the largest family is spread over as many tasks
    as it needs. Blocks are laid out on ids alone; a text meets its blocks by doc_id.
    """
    parts = lambda size: F.ceil(F.greatest(size, F.lit(1)) / SIDE_BYTES).cast("int")
    blocked = family.groupBy("component").agg(parts(F.sum("n_bytes")).alias("ms"), parts(F.sum(F.when(F.col("query"), F.col("n_bytes")))).alias("qs"), F.max("query").alias("any")).where("any")
    deal = lambda n, seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cell = lambda m, q, query: F.struct(m.alias("m"), q.alias("q"), F.lit(query).alias("query"))
    as_member = F.transform(every("qs"), lambda q: cell(deal(F.col("ms"), 1), q, False))
    as_query = F.transform(every("ms"), lambda m: cell(m, deal(F.col("qs"), 2), True))
    cells = F.when(F.col("query"), F.concat(as_member, as_query)).otherwise(as_member)
    laid = texts.join(family.join(blocked, "component"), "doc_id").select("component", F.explode(cells).alias("cell"), "doc_id", "text")
    # Dealt by the whole key: a join's partitioning by component alone would leave a family in one task.
    laid = laid.select("component", "cell.*", "doc_id", "text").repartition("component", "m", "q")

    def confirm(table: pa.Table) -> pa.Table:
        ids, query = table["doc_id"].to_numpy(), table["query"].to_numpy()
        sets, firsts = [], [np.zeros(1, np.int64)]
        for block in blocks(table["text"], lower=True):
            values, own = shingle_sets(block, shingle)
            sets.append(values)
            firsts.append(own[1:] + firsts[-1][-1])
        first = np.concatenate(firsts)
        _, element = np.unique(np.concatenate(sets), return_inverse=True)
        size = np.diff(first)
        running = np.zeros(len(element) + 1, np.int64)
        a, b = [ids[:0]], [ids[:0]]
        for k in np.flatnonzero(query):
            present = np.zeros(len(element), np.int64)
            present[element[first[k]: first[k + 1]]] = 1
            np.cumsum(present[element], out=running[1:])
            common = running[first[1:]] - running[first[:-1]]
            linked = ~query & (100 * common >= percent * (size + size[k] - common)) & (ids != ids[k])
            a.append(np.repeat(ids[k], linked.sum()))
            b.append(ids[linked])
        a, b = spanning_links(np.concatenate(a), np.concatenate(b))
        return pa.table({"a": a, "b": b})

    return laid.groupBy("component", "m", "q").applyInArrow(confirm, "a long, b long")
