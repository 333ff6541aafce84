"""Scoring jobs: score tables, nearest segments and customer assignments.

The prepared rows are scored on the genre and the habit axis against each
market's fixed centroids.  Both axes read the same persisted, key-partitioned
prepared table, so their per-customer windows and the join that unifies the
two labels run without another shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.dates import window_start
from segscope.functions.joins import join_small
from segscope.operators import scoring as sc
from segscope.plans.context import SegmentationRun
from segscope.sources.delimited import job_folder, write_partitioned
from segscope.spec import AXES, CUSTOMER_KEY, GENRE_AXIS, GROUP_KEYS, HISTORY_YEARS

COHORT = "is_high_streamer"


def stamp_assignments(assigned: DataFrame, years: int = HISTORY_YEARS) -> DataFrame:
    """Adds the profile window and orders the columns of the assignment table."""
    return assigned.select(
        "marketplace_id",
        "country_code",
        "customer_id",
        "segment_habit_id",
        "segment_genre_id",
        F.col(COHORT).cast("int").alias(COHORT),
        window_start(F.col("period_end"), years).alias("profile_begin"),
        F.col("period_end").alias("profile_end"),
    )


def write_scores(run: SegmentationRun, folder: str) -> None:
    """Stores the score table of each axis by market and quarter; only quarters of the run are replaced."""
    for axis in AXES:
        scores = run.scores[axis.name].select(*CUSTOMER_KEY, "cluster_id", COHORT, "distance", "probability")
        write_partitioned(scores.hint("rebalance", *GROUP_KEYS), f"{folder}/{axis.name}_scores", GROUP_KEYS)


def score_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Nearest genre and habit segment of every prepared customer, with its window.

    The score tables and the assignments are stored in ``out_dir`` by market and quarter.
    """
    run, folder = SegmentationRun(spark, root), out_dir or job_folder(spark, "scores", root)
    assigned = stamp_assignments(run.assigned)
    write_scores(run, folder)
    write_partitioned(assigned.withColumn("period_end", F.col("profile_end")).hint("rebalance", *GROUP_KEYS), f"{folder}/assignments", GROUP_KEYS)
    return assigned


def long_scores(run: SegmentationRun) -> DataFrame:
    return reduce(DataFrame.unionByName, run.scores.values())


def centroid_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every prepared row to every centroid of its market, both axes."""
    run = SegmentationRun(spark, root)
    return long_scores(run).select(*CUSTOMER_KEY, "axis", "cluster_id", "distance")


def segment_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score tables of both axes, distance and membership probability, which are stored in ``out_dir`` too."""
    run = SegmentationRun(spark, root)
    write_scores(run, out_dir or job_folder(spark, "scores", root))
    return long_scores(run).select(*CUSTOMER_KEY, "axis", "cluster_id", COHORT, "distance", "probability")


def nearest_segment(spark: SparkSession, root: str) -> DataFrame:
    """Hard label per prepared row and axis, with its distance and probability."""
    nearest = sc.nearest_segment(long_scores(SegmentationRun(spark, root)))
    return nearest.select(*CUSTOMER_KEY, "axis", "segment_id", COHORT, "distance", "probability")


def membership_link_variants(spark: SparkSession, root: str) -> DataFrame:
    """Genre-axis membership under the three links: 1/d, 1/d^2 and 1/sqrt(d)."""
    run = SegmentationRun(spark, root)
    dist = sc.centroid_distances(run.prepared, run.centroids(GENRE_AXIS), GENRE_AXIS.features)
    for kind in ("inverse", "inverse_square", "inverse_sqrt"):
        dist = sc.with_membership(dist, kind, name=f"p_{kind}")
    return dist.select(
        *CUSTOMER_KEY, "cluster_id", "distance", "p_inverse", "p_inverse_square", "p_inverse_sqrt"
    )


def segment_sizes_of(assigned: DataFrame) -> DataFrame:
    """Distinct customers per segment and axis, and their fraction of all assignments."""
    per_axis = [
        assigned.select(
            "marketplace_id",
            "period_end",
            "customer_id",
            F.lit(axis.name).alias("axis"),
            F.col(axis.segment_column).alias("segment_id"),
        )
        for axis in AXES
    ]
    stacked = reduce(DataFrame.unionByName, per_axis)
    sizes = stacked.groupBy("marketplace_id", "period_end", "axis", "segment_id").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    totals = assigned.groupBy("marketplace_id", "period_end").agg(F.count(F.lit(1)).alias("_rows"))
    return join_small(sizes, totals, ["marketplace_id", "period_end"]).select(
        "marketplace_id",
        "period_end",
        "axis",
        "segment_id",
        "customers",
        (F.col("customers") / F.col("_rows")).alias("fraction"),
    )


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Customers per segment on each axis per market and quarter."""
    return segment_sizes_of(SegmentationRun(spark, root).assigned)


def attach_probability(spark: SparkSession, root: str) -> DataFrame:
    """Each assignment with the probability of its own genre and habit segment."""
    assigned = SegmentationRun(spark, root).assigned
    return assigned.select(
        *CUSTOMER_KEY,
        "segment_genre_id",
        "genre_probability",
        "segment_habit_id",
        "habit_probability",
    )
