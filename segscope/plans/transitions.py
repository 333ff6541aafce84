"""Transition jobs between stored and computed label snapshots."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.dates import refresh_window_columns
from segscope.functions.joins import join_small
from segscope.operators import moves as mv
from segscope.operators import scoring as sc
from segscope.operators import transitions as tr
from segscope.plans.context import SegmentationRun
from segscope.sources import tables as tb
from segscope.spec import AXES

PREVIOUS_SNAPSHOT = dt.date(2024, 9, 30)
CURRENT_SNAPSHOT = dt.date(2024, 12, 31)


def stored_labels(spark: SparkSession, root: str) -> DataFrame:
    return tr.snapshot_labels(tb.read_table(spark, root, tb.LABEL_HISTORY))


def aligned_history(
    spark: SparkSession, root: str, prev_end=PREVIOUS_SNAPSHOT, curr_end=CURRENT_SNAPSHOT
) -> DataFrame:
    labels = stored_labels(spark, root)
    prev = labels.where(F.col("period_end") == F.lit(prev_end))
    curr = labels.where(F.col("period_end") == F.lit(curr_end))
    return tr.align(prev, curr)


def snapshot_alignment(spark: SparkSession, root: str) -> DataFrame:
    """New, churned, moved and stayed customers between two stored snapshots."""
    return tr.alignment_counts(aligned_history(spark, root))


def transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per previous and current segment pair between two stored snapshots."""
    return tr.transition_counts(aligned_history(spark, root))


def transition_report(spark: SparkSession, root: str) -> DataFrame:
    """Transition probabilities between two stored snapshots per market and axis."""
    return tr.transition_probabilities(tr.transition_counts(aligned_history(spark, root)))


def transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Transition probabilities as previous-by-current matrix rows."""
    return tr.transition_matrix(transition_report(spark, root))


def all_period_labels(run: SegmentationRun) -> DataFrame:
    """Stored snapshot labels for quarters without profiles, computed labels for the rest."""
    computed = tr.snapshot_labels(run.assigned)
    stored = tr.snapshot_labels(run.table(tb.LABEL_HISTORY))
    computed_ends = run.raw_profiles.select("period_end").distinct()
    stored = join_small(stored, computed_ends, ["period_end"], "left_anti")
    return stored.unionByName(computed)


def transitions_all_periods(spark: SparkSession, root: str) -> DataFrame:
    """Transition probabilities for every pair of consecutive quarters."""
    run = SegmentationRun(spark, root)
    aligned = tr.consecutive_pairs(all_period_labels(run))
    keys = ("prev_period_end", "period_end")
    counts = tr.transition_counts(aligned, extra_keys=keys)
    return tr.transition_probabilities(counts, extra_keys=keys)


def explain_segment_moves(spark: SparkSession, root: str) -> DataFrame:
    """The features that drew customers from one segment to another between consecutive quarters, on both axes."""
    run = SegmentationRun(spark, root)
    per_axis = [mv.explain_moves(run.prepared, mv.movers(sc.nearest_segment(run.scores[a.name])), run.centroids(a), a) for a in AXES]
    return reduce(DataFrame.unionByName, per_axis)


def refresh_windows(spark: SparkSession, root: str) -> DataFrame:
    """Profile window and previous window of every quarter end in the data."""
    ends = (
        tb.read_table(spark, root, tb.PROFILES)
        .select("period_end")
        .union(tb.read_table(spark, root, tb.LABEL_HISTORY).select("period_end"))
        .distinct()
    )
    return ends.select("period_end", *refresh_window_columns(F.col("period_end")))
