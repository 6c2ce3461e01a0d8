"""Connected components of link tables, kept distributed from start to end."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.storage import use_checkpoint_dir

#: Links that one task handles at least, so that passes over few links write few shuffle files.
TASK_LINKS = 10_000


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each node, connecting exactly what the links (a, b) connect.

    A task that finds many links inside a group returns these instead, so
    its output grows with the group's members and not with their pairs.
    """
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        while (new[new] != new).any():
            new = new[new]
        new = new[label]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every node of `links` (columns a and b, both long).

    `component` is the smallest id that can be reached. Alternates two
    steps until nothing changes: each node links its larger neighbours to
    its smallest one, then its smaller neighbours. Every step is a grouped
    minimum and a join, so a hub with many links is reduced before the
    shuffle and split after it. Each pass is checkpointed to shared storage.
    Links with a null end, and links of a node to itself, are left out.
    """
    use_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state, count = None, edges.count()
    while True:
        few = lambda df: df.coalesce(count // TASK_LINKS + 1)
        edges = few(edges)
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = few(few(both.where("b > a").join(least, "a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = few(large.join(least, "a")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = few(small.union(few(least.select("a", "m"))).distinct()).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state, count = now, now[0]
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
