"""Scoring customers against fixed segment centroids.

Each prepared row meets every centroid of its market: an equi-join on
``marketplace_id`` to the centroid table, broadcast after its size is checked
(a few dozen rows).  The Euclidean distance is one unrolled arithmetic
expression over the axis features, so it runs inside whole-stage code
generation with no Python.  Membership and the nearest segment are window
aggregates over the k rows of one customer; since prepared rows are already
hash-partitioned by customer key, those windows need no further shuffle.

Membership is the normalised inverse distance ``link(d_i) / sum_j link(d_j)``.
A customer sitting exactly on one or more centroids gives those centroids an
equal share of 1 and the others 0, under every link.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.joins import join_small
from segscope.functions.numeric import any_missing
from segscope.spec import CUSTOMER_KEY, GROUP_KEYS, Axis

# Distance-to-affinity links the project offers.
LINKS = {
    "inverse": lambda d: F.try_divide(F.lit(1.0), d),
    "inverse_square": lambda d: F.try_divide(F.lit(1.0), d * d),
    "inverse_sqrt": lambda d: F.try_divide(F.lit(1.0), F.sqrt(d)),
}


def link_function(kind):
    """A link by name, or any function Column -> Column."""
    if callable(kind):
        return kind
    if kind not in LINKS:
        raise ValueError(f"unknown link {kind!r}; choose one of {sorted(LINKS)}")
    return LINKS[kind]


def euclidean(features, prefix: str = "_c_") -> Column:
    """sqrt(sum((x_f - c_f)^2)) summed in feature order."""
    terms = [(F.col(f) - F.col(prefix + f)) * (F.col(f) - F.col(prefix + f)) for f in features]
    return F.sqrt(reduce(add, terms))


def squared_euclidean(features, prefix: str = "_c_") -> Column:
    terms = [(F.col(f) - F.col(prefix + f)) * (F.col(f) - F.col(prefix + f)) for f in features]
    return reduce(add, terms)


METRICS = {"euclidean": euclidean, "squared_euclidean": squared_euclidean}


def centre_keys(centroids: DataFrame) -> list[str]:
    """What a centre holds for: its market, and its quarter if the table names one."""
    return [c for c in GROUP_KEYS if c in centroids.columns]


def checked_centroids(centroids: DataFrame, features, prefix: str = "_c_") -> DataFrame:
    """Centroid coordinates renamed with ``prefix``; a missing coordinate fails the job."""
    types = dict(centroids.dtypes)
    bad = any_missing(list(features), types)
    guard = F.coalesce(
        F.when(bad, F.raise_error(F.lit("centroid table has a missing coordinate"))).cast("boolean"),
        F.lit(True),
    )
    return centroids.where(guard).select(
        *centre_keys(centroids),
        F.col("cluster_id"),
        *[F.col(f).cast("double").alias(prefix + f) for f in features],
    )


def centroid_distances(
    prepared: DataFrame,
    centroids: DataFrame,
    features,
    metric="euclidean",
    carry=(),
    key=CUSTOMER_KEY,
) -> DataFrame:
    """One row per prepared row and centroid of its market, with ``distance``."""
    dist = metric if callable(metric) else METRICS[metric]
    cents = checked_centroids(centroids, features)
    pairs = join_small(prepared, cents, centre_keys(centroids), "inner")
    return pairs.select(*key, *carry, "cluster_id", dist(features).alias("distance"))


def with_membership(distances: DataFrame, link="inverse", partition=CUSTOMER_KEY, name="probability") -> DataFrame:
    """Adds the normalised inverse-distance membership of every row."""
    f = link_function(link)
    per_row = Window.partitionBy(*partition)
    d = F.col("distance")
    zeros = F.count_if(d == 0).over(per_row)
    affinity = f(d)
    prob = (
        F.when(zeros > 0, F.when(d == 0, F.lit(1.0) / zeros).otherwise(F.lit(0.0)))
        .otherwise(affinity / F.sum(affinity).over(per_row))
    )
    return distances.withColumn(name, prob)


def with_nearest(distances: DataFrame, partition=CUSTOMER_KEY) -> DataFrame:
    """Flags the nearest centroid of each row; ties go to the smallest cluster id."""
    per_row = Window.partitionBy(*partition)
    best = F.min(F.struct("distance", "cluster_id")).over(per_row)
    return distances.withColumn("is_nearest", F.col("cluster_id") == best["cluster_id"])


def score_axis(
    prepared: DataFrame,
    centroids: DataFrame,
    axis: Axis,
    link="inverse",
    carry=("is_high_streamer",),
    key=CUSTOMER_KEY,
) -> DataFrame:
    """Long score table of one axis: distance, probability and nearest flag."""
    dist = centroid_distances(prepared, centroids, axis.features, carry=carry, key=key)
    scored = with_nearest(with_membership(dist, link, key), key)
    return scored.withColumn("axis", F.lit(axis.name))


def nearest_segment(scores: DataFrame, key=CUSTOMER_KEY) -> DataFrame:
    """One row per scored row and axis: its nearest centroid."""
    return scores.where("is_nearest").withColumnRenamed("cluster_id", "segment_id").drop("is_nearest")
