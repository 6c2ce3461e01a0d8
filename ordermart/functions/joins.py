"""Join helpers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key holding at least this share of the rows, or an even share of a shuffle partition, is hot.
HOT_KEY_SHARE = 0.005
# Bounds of the items a frequent-items sketch tracks.
SKETCH_ITEMS = 10_000
MAX_SKETCH_ITEMS = 1_000_000


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, 2 at least."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 2)


def hot_keys(df: DataFrame, keys: list[str]) -> dict[str, dict]:
    """Per key column, the values that would fill a shuffle partition of `df`, and into how many parts to split each.

    One pass with a frequent-items sketch per column, merged across tasks.
    At most one value per partition can qualify, and the parts, powers of
    two in proportion to a value's rows, sum to a few per partition.
    """
    partitions = shuffle_partitions(df.sparkSession)
    share = min(HOT_KEY_SHARE, 1 / partitions)
    top = math.ceil(2 / share)
    tracked = min(max(SKETCH_ITEMS, 8 * top), MAX_SKETCH_ITEMS)
    sketches = [F.expr(f"approx_top_k({k}, {min(top, tracked)}, {tracked})").alias(k) for k in keys]
    row = df.agg(*sketches, F.count(F.lit(1)).alias("_n")).first()
    if row is None or not row["_n"]:
        return {k: {} for k in keys}

    def parts(count: int) -> int:
        return 2 ** max(math.ceil(math.log2(2 * partitions * count / row["_n"])), 1)

    return {k: {t["item"]: parts(t["count"]) for t in row[k]
                if t["item"] is not None and t["count"] >= share * row["_n"]} for k in keys}


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: dict | list | None,
                     spread_by: str, fanout: int | None = None) -> DataFrame:
    """`left.join(right, key, "left")` with the rows of hot keys spread over several partitions.

    `hot` gives the number of parts per key, or lists keys to split into
    `fanout` parts each (default: the shuffle partitions). Left rows of a
    hot key get a salt from a hash of `spread_by` (stable under task
    retries); the right rows of hot keys, few by construction, are repeated
    once per salt value; all other rows carry salt 0. One join on
    (key, salt) then gives exactly the plain left join, while no single
    key fills one shuffle partition.
    """
    if not hot:
        return left.join(right, key, "left")
    if not isinstance(hot, dict):
        hot = dict.fromkeys(hot, fanout or shuffle_partitions(left.sparkSession))
    parts = F.lit(1)
    for size in sorted(set(hot.values())):
        parts = F.when(F.col(key).isin([k for k, n in hot.items() if n == size]), size).otherwise(parts)
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), parts).cast("int"))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1)))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")
