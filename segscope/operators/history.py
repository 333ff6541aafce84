"""Segment history: the quarters in which a customer keeps a label, as dated stays.

Labels come as (period_end, marketplace_id, axis, customer_id, segment), at most one per customer,
axis and quarter.  A stay ends with the last quarter of an unbroken run of the same label.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEMBER = ("marketplace_id", "customer_id", "axis")
STAY = (*MEMBER, "segment_id", "valid_from", "valid_to", "quarters")


def quarter_number(date: str) -> Column:
    """Counts quarters, so that neighbouring ones differ by one."""
    return F.year(date) * 4 + F.quarter(date)


def stays(labels: DataFrame) -> DataFrame:
    """One row per stay.  Within a segment, quarter number minus rank stays the same while no quarter is missing."""
    rank = F.row_number().over(Window.partitionBy(*MEMBER, "segment").orderBy("period_end"))
    runs = labels.withColumn("run", quarter_number("period_end") - rank)
    return runs.groupBy(*MEMBER, F.col("segment").alias("segment_id"), "run").agg(
        F.min("period_end").alias("valid_from"), F.max("period_end").alias("valid_to"), F.count("*").cast("int").alias("quarters")
    ).select(*STAY)


def extended(before: DataFrame, labels: DataFrame) -> DataFrame:
    """The stays that reach the quarter of ``labels``, from those that reach the quarter ``before`` it."""
    earlier = before.select(*MEMBER, "segment_id", "valid_from", "quarters")
    now = labels.select(*MEMBER, F.col("segment").alias("segment_id"), F.col("period_end").alias("valid_to"))
    return now.join(earlier, [*MEMBER, "segment_id"], "left").select(
        *MEMBER, "segment_id", F.coalesce("valid_from", "valid_to").alias("valid_from"), "valid_to",
        (F.coalesce("quarters", F.lit(0)) + 1).cast("int").alias("quarters"),
    )


def ended(before: DataFrame, labels: DataFrame) -> DataFrame:
    """Those stays of ``before`` that ``labels`` doesn't continue."""
    return before.join(labels.select(*MEMBER, F.col("segment").alias("segment_id")), [*MEMBER, "segment_id"], "left_anti").select(*STAY)


def retention(labels: DataFrame, quarters: Sequence[dt.date]) -> DataFrame:
    """For the customers who enter an axis in the same quarter and segment: how many are active and loyal in each quarter since.

    Each of ``quarters`` counts from the entry on, also those in which nobody of a group is active.
    """
    first = F.min(F.struct("period_end", "segment")).over(Window.partitionBy(*MEMBER))
    group = ["marketplace_id", "axis", "entry_period_end", "entry_segment"]
    since = labels.withColumn("first", first).select(
        "marketplace_id", "axis", F.col("first.period_end").alias("entry_period_end"), F.col("first.segment").alias("entry_segment"), "period_end", "segment"
    )
    counts = since.groupBy(*group, "period_end").agg(F.count("*").alias("active"), F.count_if(F.col("segment") == F.col("entry_segment")).alias("loyal"))
    entered = counts.where("period_end = entry_period_end").select(*group, F.col("active").alias("entered"))
    frame = entered.withColumn("period_end", F.explode(F.array(*map(F.lit, quarters)))).where("period_end >= entry_period_end")
    zero = F.lit(0).cast("long")
    return frame.join(counts, [*group, "period_end"], "left").select(
        *group, "period_end", "entered", F.coalesce("active", zero).alias("active"), F.coalesce("loyal", zero).alias("loyal"),
        (F.coalesce("active", zero) / F.col("entered")).alias("retention"),
    )
