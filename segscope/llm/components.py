"""Connected components of a large sparse graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.storage import settled


def _toward_minimum(near: DataFrame) -> DataFrame:
    """Adds to each (node, other) row the smallest id among the node and its neighbours."""
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    return near.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _toward_minimum(both)
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _toward_minimum(edges)
    moved = linked.where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    kept = linked.select("node", F.col("least").alias("other"))
    return moved.union(kept).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every node that has an edge to a smaller one.

    ``edges`` has the long columns ``a`` and ``b``; order, repeats, nulls and loops don't matter.
    Nodes absent from the result are their own root.  Every pass halves the distance to the
    root, so long chains need few passes; each pass is kept on shared storage.
    """
    current = settled(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
    )
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return current.select("node", F.col("other").alias("root"))
        state = now
        current = settled(_small_star(_large_star(current)))
