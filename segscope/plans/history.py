"""Customers' segment history over all quarters, stored by the quarter in which a stay ends.

Stays that ended earlier never change again, so adding a quarter reads and writes only the stays that
reached the quarter before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.dates import previous_period_end
from segscope.operators import history as hi
from segscope.plans.context import SegmentationRun
from segscope.plans.transitions import all_period_labels
from segscope.session import ensure_checkpoint_dir
from segscope.sources import tables as tb
from segscope.sources.delimited import job_folder, output_root, write_partitioned
from segscope.spec import REFRESH_MONTHS

BY_END = ["valid_to"]


def write_history(labels: DataFrame, path: str) -> None:
    """Stores the history of all labels, in place of an earlier one."""
    stays = hi.stays(labels)
    stays.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*BY_END).parquet(path)


def add_quarter(labels: DataFrame, path: str, end: dt.date, months: int = REFRESH_MONTHS) -> None:
    """Adds the labels of the quarter ``end``, the newest one, to a stored history.

    Adding a quarter again, after a stop or with corrected labels, replaces it: stays that reach
    ``end`` already are shortened first.  Their new state is stored before they leave the quarter
    before, so a stop in between loses none.
    """
    spark = labels.sparkSession
    before = previous_period_end(end, months)
    ensure_checkpoint_dir(spark, output_root(spark))
    stored = spark.read.parquet(path)
    reaching = stored.where((F.col("valid_to") == F.lit(end)) & (F.col("quarters") > 1)).withColumns(
        {"valid_to": F.lit(before), "quarters": F.col("quarters") - 1}
    )
    earlier = stored.where(F.col("valid_to") == F.lit(before)).unionByName(reaching).dropDuplicates([*hi.MEMBER, "valid_from"]).checkpoint()
    labels = labels.where(F.col("period_end") == F.lit(end)).checkpoint()
    write_partitioned(hi.extended(earlier, labels), path, BY_END, touched=[(end,)])
    write_partitioned(hi.ended(earlier, labels), path, BY_END, touched=[(before,)])


def read_history(spark: SparkSession, path: str, newest: dt.date) -> DataFrame:
    """The stored stays; those that reach the quarter ``newest`` are current."""
    return spark.read.parquet(path).select(*hi.STAY, (F.col("valid_to") == F.lit(newest)).alias("is_current"))


def customer_segment_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every customer's stays in segments on both axes, from stored and newly computed labels."""
    path = f"{out_dir or job_folder(spark, 'segment_history', root)}/stays"
    run = SegmentationRun(spark, root)
    write_history(all_period_labels(run), path)
    newest = run.raw_profiles.agg(F.max("period_end")).first()[0]
    return read_history(spark, path, newest)


def segment_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers stay active, and stay in their first segment, each quarter after they appear."""
    run = SegmentationRun(spark, root)
    ends = run.raw_profiles.select("period_end").union(run.table(tb.LABEL_HISTORY).select("period_end")).distinct()
    return hi.retention(all_period_labels(run), sorted(r[0] for r in ends.collect()))
