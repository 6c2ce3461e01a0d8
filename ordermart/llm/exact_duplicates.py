"""Exact duplicates by two-pass Bloom filtering, in DataFrame functions only.

The first pass sets two bits for every text hash and finds the bits that
were set more than once; these form the second filter. A hash whose bits
are not both in it can't be repeated, so its row passes straight through,
and only the remaining rows are shuffled and grouped by their full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.joins import salted_left_join
from ordermart.llm.filters import bit_of, filter_of, with_flag
from ordermart.storage import use_checkpoint_dir


def _text_hash() -> Column:
    return F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row (doc_id, keep_id, group_size, kept, text_sha256) for each document of `docs` (doc_id, text).

    Texts are equal when they are identical after each run of white space
    (space, tab to carriage return) becomes one space; null reads as empty.
    Of equal texts the row with the smallest doc_id is `kept`. Rows that
    repeat both doc_id and text are one document and give one row. Among
    equal texts a missing doc_id comes last; `keep_id` is null, and the row
    kept, only if all of them lack it.
    """
    spark = docs.sparkSession
    use_checkpoint_dir(spark)
    hashed = docs.select(F.col("doc_id").cast("long"), F.unhex(_text_hash()).alias("hash")).checkpoint()

    set_bits = hashed.select(F.explode(F.array(bit_of("hash", 1), bit_of("hash", 2))).alias("bit")).groupBy("bit").count()
    repeated = filter_of(set_bits.where("count > 1")).checkpoint()
    flagged = with_flag(with_flag(hashed, repeated, "first", "hash", 1), repeated, "second", "hash", 2)
    flagged = flagged.withColumn("maybe", F.col("first") & F.col("second"))

    single = flagged.where("not maybe").select("doc_id", "hash", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    candidates = flagged.where("maybe").groupBy("doc_id", "hash").agg(F.lit(1).alias("one")).select("doc_id", "hash")
    groups = candidates.groupBy("hash").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).checkpoint()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = groups.where(F.col("group_size") * partitions > hashed.count()).select("hash").collect()
    several = salted_left_join(candidates, groups, "hash", [r[0] for r in hot], "doc_id")
    return single.unionByName(several).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("hash")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps, with all their columns.

    Of rows that repeat both doc_id and text, any one stays.
    """
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept"), F.col("text_sha256").alias("_hash"))
    hashed = docs.withColumn("_hash", _text_hash())
    same = hashed["doc_id"].eqNullSafe(kept["_kept"]) & (hashed["_hash"] == kept["_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_hash"]).select(*docs.columns)
