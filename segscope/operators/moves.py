"""Customers who changed segment between two quarters, and the features that drew them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions.dates import previous_end
from segscope.functions.joins import join_small
from segscope.spec import CUSTOMER_KEY, REFRESH_MONTHS, Axis

MOVE = ("marketplace_id", "period_end", "prev_segment", "curr_segment")


def movers(nearest: DataFrame, months: int = REFRESH_MONTHS) -> DataFrame:
    """(customer key, prev_period_end, prev_segment, curr_segment) of customers in another segment than a quarter before."""
    now = nearest.select(*CUSTOMER_KEY, previous_end(F.col("period_end"), months).alias("prev_period_end"), F.col("segment_id").alias("curr_segment"))
    before = nearest.select("marketplace_id", "customer_id", F.col("period_end").alias("prev_period_end"), F.col("segment_id").alias("prev_segment"))
    return now.join(before, ["marketplace_id", "customer_id", "prev_period_end"]).where("prev_segment != curr_segment")


def explain_moves(prepared: DataFrame, moved: DataFrame, centroids: DataFrame, axis: Axis) -> DataFrame:
    """One row per move and feature: the movers' mean before and after, and its pull.

    The pull is how much the change of the feature's mean brought the movers nearer to the new
    centre than to the old one, in squared distance; over all features it is never negative.
    """
    # A mover is looked up in both quarters by one join, so wide rows are read once.
    quarters = F.array(
        F.struct(F.col("prev_period_end").alias("at"), F.lit("before").alias("side")), F.struct(F.col("period_end").alias("at"), F.lit("after").alias("side"))
    )
    sides = moved.select(*MOVE, "customer_id", F.inline(quarters))
    rows = prepared.select("marketplace_id", F.col("period_end").alias("at"), "customer_id", *(F.col(f).cast("double") for f in axis.features))
    sums = sides.join(rows, ["marketplace_id", "at", "customer_id"]).groupBy(*MOVE, "side")
    means = sums.agg(F.count("*").alias("customers"), *(F.avg(f).alias(f) for f in axis.features))
    # From here on there is a row for each move, not for each customer.
    long = means.unpivot([*MOVE, "side", "customers"], list(axis.features), "feature", "mean")
    sided = long.groupBy(*MOVE, "feature").agg(
        F.max("customers").alias("customers"), *(F.max(F.when(F.col("side") == side, F.col("mean"))).alias(f"mean_{side}") for side in ("before", "after"))
    )
    centres = centroids.select("marketplace_id", "cluster_id", *(F.col(f).cast("double") for f in axis.features))
    centres = centres.unpivot(["marketplace_id", "cluster_id"], list(axis.features), "feature", "centre")
    for side in ("prev", "curr"):
        named = centres.withColumnsRenamed({"cluster_id": f"{side}_segment", "centre": f"{side}_centre"})
        sided = join_small(sided, named, ["marketplace_id", f"{side}_segment", "feature"])
    pull = 2 * (F.col("curr_centre") - F.col("prev_centre")) * (F.col("mean_after") - F.col("mean_before"))
    return sided.select(
        "marketplace_id", "period_end", F.lit(axis.name).alias("axis"), "prev_segment", "curr_segment", "feature", "customers", "mean_before", "mean_after", pull.alias("pull")
    )
