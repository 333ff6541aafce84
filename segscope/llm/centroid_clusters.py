"""Clustering of embedding vectors around centroids, in exact integer arithmetic.

The nearest centroid of a vector is found by the threshold algorithm: each dimension keeps its
centroids sorted, and the lists are walked outwards from the vector's value.  A centroid met in
any list is measured once.  Once the squares of the list frontiers sum to more than the best
distance so far, no centroid still unseen can be as near, and the walk ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from segscope.llm.storage import stored

LARGEST = 1 << 27  # squared distances of 64 components up to this size fit a long
FAR = 1 << 30  # beyond any difference of two components


def grid(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid, the smaller number among equally near ones, and the squared distance."""
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    k, dims = centroids.shape
    each = np.arange(dims)
    cluster, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    walking = np.arange(len(points))
    above = np.stack([np.searchsorted(lists[:, d], points[:, d]) for d in each], axis=1) if len(points) else np.zeros((0, dims), np.int64)
    below = above - 1
    seen = np.zeros((len(points), k), bool)
    while len(walking):
        at = points[walking]
        down = np.where(below >= 0, at - lists[np.maximum(below, 0), each], FAR)
        up = np.where(above < k, lists[np.minimum(above, k - 1), each] - at, FAR)
        lower = down <= up
        met = order[np.where(lower, below, np.minimum(above, k - 1)), each]
        new = np.zeros((len(walking), k), bool)
        np.put_along_axis(new, met, True, axis=1)
        new &= ~seen[walking]
        seen[walking] |= new
        for number in np.flatnonzero(new.any(0)):
            rows = np.flatnonzero(new[:, number])
            own = walking[rows]
            found = ((at[rows] - centroids[number]) ** 2).sum(1)
            nearer = (found < distance[own]) | ((found == distance[own]) & (number < cluster[own]))
            distance[own[nearer]], cluster[own[nearer]] = found[nearer], number
        frontier = np.minimum(down, up)
        going = ((frontier**2).sum(1) <= distance[walking]) & ~seen[walking].all(1)
        below, above = (below - lower)[going], (above + ~lower)[going]
        walking = walking[going]
    return cluster, distance


def _points(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    return grid(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, tuple[int, list[int]]]:
    """Size and component sums of each non-empty cluster; every partition sends one row a cluster."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            points = _points(batch.column(0), dims, scale)
            cluster, _ = nearest(points, centroids)
            counts += np.bincount(cluster, minlength=k)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(points[order], starts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(run, "cluster long, n long, sums array<long>")
    rows = parts.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.get("sums", F.lit(d))) for d in range(dims))).collect()
    return {r[0]: (r[1], list(r[2:])) for r in rows}


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64, k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """One row per usable vector: (``id_col``, cluster, distance, cluster_inertia, inertia, centroid).

    Components become whole numbers, ``floor(scale * x)``.  The ``k`` vectors with the smallest
    hash of seed and id are the first centroids.  In every round all vectors go to their nearest
    centroid, the smaller number if two are equally near, and each centroid moves to the floor of
    its vectors' mean; a centroid without vectors stays.  Then vectors are assigned once more.
    Distances are squared; cluster_inertia and inertia sum them over the cluster and over all.

    Null vectors, those of another length and those with a null, NaN, infinite or huge component
    (2**27 and more after scaling) are left out.  Repeated rows stay and count each time; a
    null id is hashed as empty text; fewer vectors than ``k`` give fewer centroids, none an empty
    result; other columns are ignored.  The driver holds only the ``k`` centroids.
    """
    usable = F.forall(F.col("vector"), lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where((F.size("vector") == dims) & usable)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.select("vector", draw.alias("draw")).orderBy("draw", "vector").limit(k).collect()
    centroids = grid(np.array([r["vector"] for r in first], np.float64).reshape(-1, dims), scale)
    if len(centroids):
        for _ in range(rounds):
            for number, (n, sums) in _cluster_sums(kept, centroids, scale).items():
                centroids[number] = [s // n for s in sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_points(batch.column(1), dims, scale), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    longs = [StructField(name, LongType()) for name in ("cluster", "distance")]
    assigned = stored(kept.mapInArrow(run, StructType([kept.schema["id"], *longs])))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(number, total, sum(inertia.values()), centroids[number].tolist()) for number, total in inertia.items()]
    about = assigned.sparkSession.createDataFrame(rows, "cluster long, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid"
    )
