"""The tree of conversation beginnings, built from adaptive radix trees over sorted runs.

A turn gets an id of fixed width, and a conversation is the string of its
turns' ids. Sorted by these strings, conversations with a common beginning
stand together, however many they are. Each run of sorted conversations
becomes one radix tree; the byte depths at which a turn ends are nodes of
the result. Only nodes on the border of two runs are in both, and their
figures add up, so nothing but these few rows has to meet again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.storage import use_checkpoint_dir

#: Bytes of a turn's id, the start of a SHA-256 of its role and text.
WIDTH = 16
#: Children up to which a node lists their bytes, and up to which it keeps slots for them.
LISTED, SLOTTED = 16, 48

_EMPTY_SHA256 = hashlib.sha256().hexdigest()
_NODES = ("node binary, parent binary, run long, ends binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


class Node:
    """A node of the radix tree: the bytes from `start` to `end` of all keys from row `low` to row `high`.

    The bytes themselves are read from the key of row `low`. The first
    `ends` of these rows have no further bytes. Children are found by their
    first byte: in a list of bytes, then through 256 slot numbers, then in
    a table of 256, as they become more.
    """

    __slots__ = ("start", "end", "low", "high", "ends", "index", "children")

    def __init__(self, start: int, end: int, low: int, high: int, ends: int):
        self.start, self.end, self.low, self.high, self.ends = start, end, low, high, ends
        self.index, self.children = bytearray(), []

    def place(self, byte: int) -> int:
        """Where the child with this first byte stands in `children`; -1 if there is none."""
        if self.index is None:
            return byte if self.children[byte] else -1
        return self.index.find(byte) if len(self.children) <= LISTED else self.index[byte] - 1

    def add(self, byte: int, child: Node) -> None:
        if self.index is not None and len(self.children) == LISTED:
            slots = bytearray(256)
            for i, b in enumerate(self.index):
                slots[b] = i + 1
            self.index = slots
        if self.index is not None and len(self.children) == SLOTTED:
            self.index, self.children = None, [self.children[i - 1] if i else None for i in self.index]
        if self.index is None:
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.children) <= LISTED:
            self.index.append(byte)
        else:
            self.index[byte] = len(self.children)


def common(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two byte strings."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def radix_tree(keys: list[bytes]) -> Node:
    """The radix tree of some keys in ascending order."""
    root = Node(0, 0, 0, len(keys) - 1, 0)
    for row, key in enumerate(keys):
        node = root
        while node.end < len(key):
            at = node.place(key[node.end])
            if at < 0:
                node.add(key[node.end], Node(node.end, len(key), row, row, 1))
                break
            child = node.children[at]
            shared = node.end + common(keys[child.low][node.end: child.end], key[node.end: child.end])
            if shared < child.end:
                upper = Node(node.end, shared, child.low, row, 0)
                child.start = shared
                upper.add(keys[child.low][shared], child)
                node.children[at] = child = upper
            child.high, node = row, child
        else:
            node.ends += 1
    return root


def digests(key: bytes, turns: int) -> list[bytes]:
    """Names of the beginnings of `key` with 0 up to `turns` turns."""
    digest, found = hashlib.blake2b(digest_size=16), []
    for depth in range(turns + 1):
        digest.update(key[(depth - 1) * WIDTH: depth * WIDTH] if depth else b"")
        found.append(digest.copy().digest())
    return found


def tree_rows(ids: list[int], keys: list[bytes], sizes: list[list[int]], run: int, before: int, after: int) -> Iterator[tuple]:
    """The nodes of one run of sorted conversations, as rows of `_NODES`.

    `before` and `after` are the numbers of turns that the first
    conversation shares with the run before and the last one with the run
    after; -1 without such a run. A node that another run has too is named
    by a digest of its turns. What counts once for a node is counted in the
    first run that has it, or in the last one for a leaf.
    """
    nodes, upper = [radix_tree(keys)], [0]
    for i, node in enumerate(nodes):  # grows meanwhile: parents stand before their children
        below = [child for child in node.children if child]
        nodes += below
        upper += [i] * len(below)
    firsts, lasts, last = digests(keys[0], before), digests(keys[-1], after), len(keys) - 1

    def name(node: Node, depth: int) -> bytes | None:
        if node.low == 0 and depth <= before:
            return firsts[depth]
        return lasts[depth] if node.high == last and depth <= after else None

    least = [ids[node.low] if node.ends else None for node in nodes]
    children, leaves, saved = [0] * len(nodes), [0] * len(nodes), [0] * len(nodes)
    turns, found = [], []
    for i in range(len(nodes) - 1, -1, -1):
        node, members = nodes[i], nodes[i].high - nodes[i].low + 1
        turns.append(range(node.end // WIDTH, node.start // WIDTH if i else -1, -1))
        for depth in turns[-1]:
            known = node.low == 0 and depth <= before
            whole = depth * WIDTH == node.end
            leaves[i] += whole and not node.children and not (node.high == last and depth <= after)
            saved[i] += (members - (not known)) * (sizes[node.low][depth - 1] if depth else 0)
            found.append((i, depth, members, children[i], leaves[i], saved[i], node.ends if whole else 0))
            children[i] = int(not known)
        if i:
            j = upper[i]
            least[j] = least[i] if least[j] is None else min(least[i], least[j])
            children[j], leaves[j], saved[j] = children[j] + children[i], leaves[j] + leaves[i], saved[j] + saved[i]

    turns.reverse()
    for i in range(1, len(nodes)):  # the nearest node above at which a turn ends
        upper[i] = upper[i] if turns[upper[i]] else upper[upper[i]]
    for i, depth, members, below, ends_below, bytes_saved, ends in found:
        above = i if depth > turns[i][-1] else upper[i]
        own, parent = name(nodes[i], depth), name(nodes[above], depth - 1) if depth else None
        ending = b",".join(b"%d" % c for c in ids[nodes[i].low: nodes[i].low + ends])
        yield (own, parent, run, ending if own and ends else None, least[i], depth, least[above] if depth and not parent else None,
               members, below, ends_below, bytes_saved, None if own else hashlib.sha256(ending).hexdigest())


def join_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's pieces of `ends`, joined by commas; a node's rows follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, piece in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if name == node:
                digest.update(b"," + piece)
                continue
            if node:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(piece)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "sha"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "sha"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    A conversation's turns are ordered by `turn`, missing ones first and
    equal ones by a hash of role and text; repeated rows are turns of their
    own. Null roles and texts are empty. Rows without conv_id are left out.
    `conversations` (conv_id) may name further ones, which have no turns.

    Returns conv_id (the smallest that begins so), depth (turns in the
    beginning, 0 for the empty one), parent_conv_id (conv_id of the beginning
    with one turn less), n_convs, n_children, n_leaves (longest beginnings
    below, or the row itself), saved_tokens (UTF-8 bytes of text that needn't
    be stored or computed again below if shared turns are kept once) and
    ends_sha256 (of the ascending ids of the conversations that end here,
    joined by commas). Without conversations there are no rows.

    A conversation's turn ids, 16 bytes each, must fit in one row; texts are
    hashed where they are read and don't travel.
    """
    spark = turns.sparkSession
    use_checkpoint_dir(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    turn = F.struct("turn", name.alias("name"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType)))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    keyed = whole.select("conv_id", F.unhex(F.array_join("t.name", "")).alias("key"), F.col("t.size").alias("sizes"))
    ordered = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint()

    part = F.spark_partition_id()
    borders = ordered.groupBy(part.alias("part")).agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()
    shared = [common(a["last"], b["first"]) // WIDTH for a, b in zip(borders, borders[1:], strict=False)]
    around = {b["part"]: (before, after) for b, before, after in zip(borders, [-1, *shared], [*shared, -1], strict=False)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(batch: pa.RecordBatch, number: int, before: int, after: int) -> pa.RecordBatch:
            ids, keys, sizes = (batch[c].to_pylist() for c in ("conv_id", "key", "sizes"))
            columns = zip(*tree_rows(ids, keys, sizes, (batch["part"][0].as_py() << 32) + number, before, after), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        kinds = [pa.binary(), pa.binary(), pa.int64(), pa.binary(), *[pa.int64()] * 7, pa.string()]
        names = [c.split()[0] for c in _NODES.split(", ")]
        held, number, before, after = None, 0, -1, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                before, after = around[batch["part"][0].as_py()]
            else:
                between = common(held["key"][-1].as_py(), batch["key"][0].as_py()) // WIDTH
                yield run(held, number, before, between)
                before, number = between, number + 1
            held = batch
        if held is not None:
            yield run(held, number, before, after)

    nodes = ordered.select(part.alias("part"), "conv_id", "key", "sizes").mapInArrow(build, _NODES).checkpoint()
    pieces = nodes.where("ends is not null").select("node", "run", "ends").repartition("node").sortWithinPartitions("node", "run")
    ends = pieces.mapInArrow(join_digests, "node binary, sha string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    met = nodes.where("node is not null").groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), *sums)
    met = met.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("sha", F.lit(_EMPTY_SHA256)))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    open_nodes = met.withColumn("parent_conv_id", F.lit(None).cast("long"))
    under = nodes.where("node is null and parent is not null").select("parent", *columns).unionByName(open_nodes.where("depth > 0").select("parent", *columns))
    above = met.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    placed = under.join(above, "parent").withColumn("parent_conv_id", F.col("above")).select(*columns)
    return nodes.where("node is null and parent is null").select(*columns).unionByName(open_nodes.where("depth = 0").select(*columns)).unionByName(placed)
