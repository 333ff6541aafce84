"""Segment transitions between label snapshots.

A snapshot's label of a customer on an axis is the smallest non-null segment
id among its rows (snapshots can hold repeated or contradictory rows).  Two
snapshots are aligned by a full outer join on (market, axis, customer): a
missing previous label means a new customer, a missing current label a
churned one.  Counting pairs is a partial aggregation; the per-previous-segment
totals are a window over the (small) pair counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.joins import join_small
from segscope.spec import AXES

MATCH_KEY = ("marketplace_id", "axis", "customer_id")


def snapshot_labels(snapshot: DataFrame, period_col: str = "period_end") -> DataFrame:
    """(period, market, axis, customer, segment): smallest non-null id per axis."""
    per_axis = []
    for axis in AXES:
        per_axis.append(
            snapshot.where(F.col(axis.segment_column).isNotNull())
            .groupBy(period_col, "marketplace_id", "customer_id")
            .agg(F.min(axis.segment_column).alias("segment"))
            .withColumn("axis", F.lit(axis.name))
        )
    return reduce(DataFrame.unionByName, per_axis).select(
        period_col, "marketplace_id", "axis", "customer_id", "segment"
    )


def align(prev: DataFrame, curr: DataFrame, extra_keys=()) -> DataFrame:
    """Full outer join of two label tables; NULL previous = new, NULL current = churned."""
    keys = [*extra_keys, *MATCH_KEY]
    p = prev.select(*keys, F.col("segment").alias("prev_segment"), F.lit(True).alias("in_prev"))
    c = curr.select(*keys, F.col("segment").alias("curr_segment"), F.lit(True).alias("in_curr"))
    return p.join(c, keys, "full").select(
        *keys,
        "prev_segment",
        "curr_segment",
        F.coalesce("in_prev", F.lit(False)).alias("in_prev"),
        F.coalesce("in_curr", F.lit(False)).alias("in_curr"),
    )


def alignment_counts(aligned: DataFrame) -> DataFrame:
    """New, churned, moved and stayed customers per market and axis."""
    both = F.col("in_prev") & F.col("in_curr")
    return aligned.groupBy("marketplace_id", "axis").agg(
        F.count_if(~F.col("in_prev")).alias("new"),
        F.count_if(~F.col("in_curr")).alias("churned"),
        F.count_if(both & (F.col("prev_segment") != F.col("curr_segment"))).alias("moved"),
        F.count_if(both & (F.col("prev_segment") == F.col("curr_segment"))).alias("stayed"),
    )


def transition_counts(aligned: DataFrame, extra_keys=()) -> DataFrame:
    """Distinct customers per (previous, current) segment pair, new and churned included."""
    keys = [*extra_keys, "marketplace_id", "axis", "prev_segment", "curr_segment"]
    return aligned.groupBy(*keys).agg(F.count_distinct("customer_id").alias("customers"))


def transition_probabilities(counts: DataFrame, extra_keys=()) -> DataFrame:
    """Each pair's share of its previous segment's customers (NULL previous is a group)."""
    per_prev = Window.partitionBy(*extra_keys, "marketplace_id", "axis", "prev_segment")
    return counts.withColumn("probability", F.col("customers") / F.sum("customers").over(per_prev))


def transition_matrix(probabilities: DataFrame, extra_keys=()) -> DataFrame:
    """Previous-by-current matrix rows: 'new' and 'churned' labels, unseen pairs absent."""
    prev_label = F.coalesce(F.col("prev_segment").cast("string"), F.lit("new"))
    curr_label = F.coalesce(F.col("curr_segment").cast("string"), F.lit("churned"))
    return probabilities.groupBy(*extra_keys, "marketplace_id", "axis", prev_label.alias("prev_label")).agg(
        F.map_from_entries(F.collect_list(F.struct(curr_label, F.col("probability")))).alias("cells")
    )


def consecutive_pairs(labels: DataFrame, period_col: str = "period_end") -> DataFrame:
    """Labels of every pair of consecutive snapshots, aligned.

    The distinct snapshot dates form a small table; each date is paired with
    the one before it, and both sides of every pair join it by broadcast.
    """
    periods = labels.select(period_col).distinct()
    order = Window.orderBy(period_col)
    pairs = periods.select(
        F.lag(period_col).over(order).alias("prev_period_end"), F.col(period_col).alias("period_end")
    ).where(F.col("prev_period_end").isNotNull())
    curr = join_small(
        labels.withColumnRenamed(period_col, "period_end"), pairs, ["period_end"], "inner"
    )
    prev = join_small(
        labels.withColumnRenamed(period_col, "prev_period_end"), pairs, ["prev_period_end"], "inner"
    )
    return align(prev, curr, extra_keys=("prev_period_end", "period_end"))
