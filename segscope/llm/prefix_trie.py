"""Prefix trie of conversations: which beginnings they share, and what each shared beginning saves.

A node is a distinct sequence of first turns.  Totals over subtrees are rolled up in bands of
depth: a node sends its numbers only to its ancestors within its band, then the finished totals
of band roots travel upwards band by band.  With bands about as high as the root of the greatest
depth, neither the number of passes nor the copies of a node grow with more than that root.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from segscope.llm.storage import settled, stored

SHARED_PARENTS = 1000
BLOCK_BITS = 12


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row for each node, ``ends`` the (node, id) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame, ids: DataFrame, band: int) -> DataFrame:
    """A row for each conversation and depth: its node, the node's ancestors within the band, nearest last."""
    beginnings = ids.select("id", F.lit(False).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *(F.lit(0).cast("long").alias(c) for c in ("h1", "h2", "size")))
    rows = turns.unionByName(beginnings)
    order = Window.partitionBy("id").orderBy("said", F.col("turn").asc_nulls_first(), "h1", "h2")
    rows = rows.withColumn("depth", F.row_number().over(order) - 1).withColumn("is_last", F.lead("said").over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # Two 64-bit hashes of every turn and its place, combined over the turns so far, name the node.
    here = [F.when(F.col("said"), F.xxhash64("depth", h)).otherwise(0) for h in ("h1", "h2")]
    rows = rows.withColumn("node", F.struct(*(F.bit_xor(h).over(so_far).alias(n) for h, n in zip(here, "ab"))))
    rows = rows.withColumn("above", F.collect_list("node").over(order.rowsBetween(-band, -1)))
    inside = F.when(F.col("depth") > 0, (F.col("depth") - 1) % band + 1).otherwise(0)
    return rows.select("id", "depth", "node", F.slice("above", -F.greatest(inside, F.lit(1)), inside).alias("above"), "size", "is_last")


def _added(rows: DataFrame, more: DataFrame) -> DataFrame:
    """``rows`` with the sums of ``more`` for the same node added to theirs."""
    sums = more.groupBy("node").agg(F.sum("n_leaves").alias("l"), F.sum("saved").alias("s"))
    return rows.join(sums, "node", "left").withColumns(
        {"n_leaves": F.col("n_leaves") + F.coalesce("l", F.lit(0)), "saved": F.col("saved") + F.coalesce("s", F.lit(0))}
    ).drop("l", "s")


def _rolled_up(nodes: DataFrame, band: int, deepest: int) -> DataFrame:
    """``nodes`` with n_leaves and saved summed over each node's subtree."""
    sent = F.explode("above").alias("node")
    inside = nodes.where(F.col("depth") % band != 0).select(sent, "n_leaves", "saved")
    within = stored(_added(nodes, inside))
    roots = within.where((F.col("depth") % band == 0) & (F.col("depth") > 0)).select("node", "depth", "above", "n_leaves", "saved")
    finished = None
    below = None
    for depth in range(deepest // band * band, 0, -band):
        level = roots.where(F.col("depth") == depth)
        if below is not None:
            level = _added(level, below.select(F.get("above", F.lit(0)).alias("node"), "n_leaves", "saved"))
        below = settled(level)
        finished = below if finished is None else finished.unionByName(below)
    return within if finished is None else _added(within, finished.select(sent, "n_leaves", "saved"))


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the id of each node's parent.

    A parent with over a thousandth of all nodes as children would send them all to one task.
    There are fewer than a thousand such parents, so those are broadcast and the others joined.
    """
    total = nodes.count()
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("id").alias("parent_id"), "n_children")
    crowded = F.col("n_children") * SHARED_PARENTS > total
    large, small = (parents.where(c).drop("n_children") for c in (crowded, ~crowded))
    top = nodes.where("parent is null").withColumn("parent_id", F.lit(None).cast(nodes.schema["id"].dataType))
    under_small = nodes.where("parent is not null").join(F.broadcast(large.select("parent")), "parent", "left_anti").join(small, "parent")
    return top.unionByName(nodes.join(F.broadcast(large), "parent")).unionByName(under_small)


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> Trie:
    """The prefix trie of all conversations in ``turns`` (a row for each turn).

    ``conversations`` may list further ids in its column ``id_col``; those without turns end at
    the root.  Nodes have: node and parent (names, null above the root), depth, id (smallest id
    that starts with the node's turns) and parent_id, n_convs (conversations that do), n_children,
    n_leaves (childless nodes in the subtree, the node included) and saved: the characters that
    need not be read again if every shared turn of the subtree is read once.

    Turns are ordered by number, nulls first, ties by a hash of role and text; repeated rows are
    turns of their own; null roles and texts count as empty; rows without an id form one
    conversation; other columns are ignored.  No conversations, no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = turns.select(
        F.col(id_col).alias("id"), F.lit(True).alias("said"), F.col(turn_col).alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), text, role).alias("h2"), F.char_length(text).cast("long").alias("size"),
    )
    listed = said.select("id", F.lit(1).alias("n"))
    if conversations is not None:
        listed = listed.union(conversations.select(id_col, F.lit(0)))
    ids = settled(listed.groupBy("id").agg(F.sum("n").alias("n")))
    deepest = ids.agg(F.max("n")).first()[0] or 0
    band = max(2, math.isqrt(deepest))
    paths = stored(_paths(said, ids, band))
    nodes = stored(
        paths.groupBy("node").agg(
            F.min("id").alias("id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.first("above").alias("above")
        ).withColumn("parent", F.get("above", F.size("above") - 1))
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    alone = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    alone = alone.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")})
    whole = stored(_rolled_up(alone, band, deepest).drop("above", "size"))
    return Trie(_with_parent_ids(whole), paths.where("is_last").select("node", "id"))


def end_digests(trie: Trie) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids that end at a node, ascending and joined by commas.

    Ids must be integers.  They are joined in blocks of neighbouring ids first; a digest then reads
    its blocks one after the other, so its memory doesn't grow with the number of conversations.
    """
    blocks = (
        trie.ends.groupBy("node", F.shiftright(F.col("id").cast("long"), BLOCK_BITS).alias("block"))
        .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "block")
        .select("node", "ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], kind), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

        for batch in batches:
            kind = batch.column(0).type
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and at == node:
                    digest.update(b",")
                else:
                    if digest is not None:
                        yield finished()
                    node, digest = at, hashlib.sha256()
                digest.update(ids.encode())
        if digest is not None:
            yield finished()

    return blocks.mapInArrow(run, StructType([blocks.schema["node"], StructField("ends_sha256", StringType())]))


def described_nodes(trie: Trie, id_col: str = "conv_id") -> DataFrame:
    """A row for each node, named by its smallest conversation and depth, with a digest of the conversations that end there."""
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return trie.nodes.join(end_digests(trie), "node", "left").select(
        F.col("id").alias(id_col), F.col("depth").cast("long").alias("depth"), F.col("parent_id").alias(f"parent_{id_col}"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", empty).alias("ends_sha256"),
    )
