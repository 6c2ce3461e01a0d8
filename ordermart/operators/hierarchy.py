"""Supervisor chains resolved by pointer jumping.

Walking a chain one step per join would need as many Spark jobs as the
longest chain. Pointer jumping doubles the distance each pass instead:
every node keeps the node it has reached and how many steps that took,
and each pass moves it to where its reached node had got to. A chain of
length L resolves in about log2(L) joins. Nodes on or leading into a
cycle never reach an end; a pass that resolves no new node proves that
every remaining node is such a node, and those get NULL.

Each pass is cut from the lineage with a reliable checkpoint, so the
plan stays small and a lost executor recomputes one pass, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.storage import use_checkpoint_dir


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve `edges(node, parent)` to `(node, top, depth)`.

    ``parent`` is NULL where a chain ends. ``top`` is where the chain from
    ``node`` ends and ``depth`` the number of steps; both are NULL when the
    chain runs into a cycle.
    """
    use_checkpoint_dir(edges.sparkSession)
    ends = edges.where(F.col("parent").isNull()).select(F.col("node").alias("_end"))
    state = edges.select(
        "node",
        F.coalesce(F.col("parent"), F.col("node")).alias("reach"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("steps"),
    )
    state = _mark_done(state, ends).checkpoint()
    undone = state.where(~F.col("done")).count()
    while undone:
        hop = state.select(F.col("node").alias("_via"), F.col("reach").alias("_reach2"),
                           F.col("steps").alias("_steps2"))
        moved = state.join(hop, (~state["done"]) & (state["reach"] == hop["_via"]), "left")
        state = moved.select(
            "node",
            F.when(F.col("done"), F.col("reach")).otherwise(F.col("_reach2")).alias("reach"),
            F.when(F.col("done"), F.col("steps")).otherwise(F.col("steps") + F.col("_steps2")).alias("steps"),
        )
        state = _mark_done(state, ends).checkpoint()
        still = state.where(~F.col("done")).count()
        if still == undone:
            break
        undone = still
    return state.select(
        "node",
        F.when(F.col("done"), F.col("reach")).alias("top"),
        F.when(F.col("done"), F.col("steps")).alias("depth"),
    )


def _mark_done(state: DataFrame, ends: DataFrame) -> DataFrame:
    flagged = state.join(ends, state["reach"] == ends["_end"], "left")
    return flagged.select("node", "reach", "steps", F.col("_end").isNotNull().alias("done"))


def manager_chain(people: DataFrame, roles: list[str]) -> DataFrame:
    """Each manager's top supervisor and chain length.

    ``people`` is the staged people view; a step goes to the manager whose
    id equals ``id_manager``; a chain ends where that is 0, NULL or not a
    manager.
    """
    managers = people.where(F.col("role").isin(*roles)).select("id_person", "id_manager")
    ids = managers.select(F.col("id_person").alias("_mid"))
    edges = managers.join(ids, managers["id_manager"] == ids["_mid"], "left").select(
        F.col("id_person").alias("node"), F.col("_mid").alias("parent"))
    chains = resolve_chains(edges)
    return chains.select(F.col("node").alias("id_manager"), F.col("top").alias("top_id"),
                         F.col("depth").cast("bigint").alias("depth"))
