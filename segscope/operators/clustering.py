"""Cluster diagnostics and centroid fitting.

Diagnostics of a labelling (within-cluster sum of squares, cluster shares,
silhouette) never compare rows pairwise.  With squared Euclidean distance the
mean distance from a row x to the rows of a cluster B is

    ||x||^2 - 2 x . sum_B / n_B + sumsq_B / n_B

so per-cluster aggregates (count, feature sums, sum of squared norms) are
enough: they are a partial aggregate per (group, cluster), broadcast back to the
rows of each group.  This is the algorithm Spark ML's ClusteringEvaluator uses,
applied here per market, quarter and axis in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.joins import join_small
from segscope.functions.numeric import q


def _sq_norm(features, prefix: str = "") -> F.Column:
    return F.expr(" + ".join(f"{q(prefix + f)} * {q(prefix + f)}" for f in features))


def _dot(features, left_prefix: str = "", right_prefix: str = "_c_") -> F.Column:
    return F.expr(" + ".join(f"{q(left_prefix + f)} * {q(right_prefix + f)}" for f in features))


def centroid_pairs(centroids: DataFrame, features, group_cols=("marketplace_id",)) -> DataFrame:
    """Euclidean distance of every unordered pair of distinct centres of a group.

    Centre tables hold a few centres per group (k is a model setting), so the
    pairs are bounded by k^2 per group; the table is broadcast to itself.
    """
    g = list(group_cols)
    a = centroids.select(*g, F.col("cluster_id").alias("_a"), *features)
    b = centroids.select(
        *g, F.col("cluster_id").alias("_b"), *[F.col(f).alias(f"_c_{f}") for f in features]
    )
    pairs = join_small(a, b, g, "inner").where(F.col("_a") < F.col("_b"))
    dist = F.sqrt(
        F.expr(" + ".join(f"({q(f)} - {q('_c_' + f)}) * ({q(f)} - {q('_c_' + f)})" for f in features))
    )
    return pairs.select(*g, "_a", "_b", dist.alias("distance"))


def separation(pairs: DataFrame, group_cols=("marketplace_id",)) -> DataFrame:
    return pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.avg("distance").alias("mean_distance"),
    )


def within_ss(nearest: DataFrame, group_cols) -> DataFrame:
    """Rows and sum of squared distances to the nearest centre, per group."""
    return nearest.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("distance") * F.col("distance")).alias("within_ss"),
    )


def cluster_shares(labels: DataFrame, group_cols, label_col: str = "segment_id") -> DataFrame:
    """Count and percentage (0-100) of rows per cluster within each group."""
    counts = labels.groupBy(*group_cols, label_col).agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(*group_cols))
    return counts.withColumn("percent", F.lit(100.0) * F.col("customers") / total)


def cluster_stats(rows: DataFrame, features, group_cols, label_col: str) -> DataFrame:
    """Per (group, cluster): count, feature sums and sum of squared norms."""
    return rows.groupBy(*group_cols, label_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_sq_norm(features)).alias("_sumsq"),
        *[F.sum(f).alias(f"_c_{f}") for f in features],
    )


def silhouette(rows: DataFrame, features, group_cols, label_col: str, row_key) -> DataFrame:
    """Mean silhouette per group with squared Euclidean distance, without row pairs.

    a = mean distance to the other rows of the own cluster, b = smallest mean
    distance to another non-empty cluster, s = (b - a) / max(a, b), and s = 0
    for a cluster of one row or when a = b.  Groups with fewer than two
    non-empty clusters are left out.
    """
    g = list(group_cols)
    stats = cluster_stats(rows, features, g, label_col).withColumnRenamed(label_col, "_other")
    base = rows.select(*row_key, *[c for c in g if c not in row_key], label_col, *features).withColumn(
        "_xx", _sq_norm(features)
    )
    met = join_small(base, stats, g, "inner")
    # Sum over the other cluster's rows of ||x - y||^2.
    total = F.col("_n") * F.col("_xx") - F.lit(2.0) * _dot(features) + F.col("_sumsq")
    own = F.col("_other") == F.col(label_col)
    met = met.select(
        *row_key,
        *[c for c in g if c not in row_key],
        label_col,
        own.alias("_own"),
        F.col("_n"),
        F.when(own, F.when(F.col("_n") > 1, total / (F.col("_n") - 1))).otherwise(total / F.col("_n")).alias("_d"),
    )
    per_row = met.groupBy(*row_key, *[c for c in g if c not in row_key]).agg(
        F.max(F.when(F.col("_own"), F.col("_d"))).alias("_a"),
        F.max(F.when(F.col("_own"), F.col("_n"))).alias("_own_n"),
        F.min(F.when(~F.col("_own"), F.col("_d"))).alias("_b"),
        F.count(F.lit(1)).alias("_clusters"),
    )
    a, b = F.col("_a"), F.col("_b")
    s = F.when((F.col("_own_n") <= 1) | (a == b), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return (
        per_row.where(F.col("_clusters") >= 2)
        .groupBy(*g)
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(s).alias("silhouette"))
    )
