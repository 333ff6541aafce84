"""Segment reports as files for people and other tools: one sorted CSV file for each report, market and quarter.

A file has a header and all columns of its report, also if the report is empty.  Each report is
written by one job for all markets and quarters, and a rerun replaces every file.

Layout under ``out_dir``: ``<report>/market=/quarter=/part-*.csv``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segscope.functions.joins import persist_fresh
from segscope.operators import titles as ti
from segscope.plans.context import SegmentationRun
from segscope.plans.reports import dashboard_of, profile_table
from segscope.plans.scoring import segment_sizes_of
from segscope.sources import tables as tb
from segscope.sources.delimited import TEXT_OPTIONS, job_folder, write_group_files
from segscope.spec import AXES, GROUP_KEYS

# Reports and the columns that their files are sorted by.
REPORTS = {
    "genre_sizes": ("segment_id",),
    "habit_sizes": ("segment_id",),
    "genre_profile": ("segment_id", "is_high_streamer", "quartile"),
    "habit_profile": ("segment_id", "is_high_streamer", "quartile"),
    "top_titles": ("segment_genre_id", "content_type", "rank_by_hours"),
    "dashboard": ("Segment", "Category", "Statistic"),
}
FILE_KEYS = ["market", "quarter"]
# Tells a missing value from an empty text.
NULL_TEXT = r"\N"
# A separator that no column name holds, so that a header is written as it stands.
NO_SEPARATOR = "\x01"


def segment_reports(run: SegmentationRun) -> dict[str, DataFrame]:
    """The reports of a run, with the market and quarter of each row beside the report's own columns."""
    keyed = {name: F.col(column).alias(name) for name, column in zip(FILE_KEYS, GROUP_KEYS)}
    sizes = segment_sizes_of(run.assigned)
    views = ti.viewing_rows(run.scoped(run.table(tb.VIEWS)))
    out = {"top_titles": ti.top_titles(ti.rank_titles(ti.title_stats(ti.label_views(views, run.assigned))))}
    for axis in AXES:
        out[f"{axis.name}_sizes"] = sizes.where(F.col("axis") == axis.name)
        out[f"{axis.name}_profile"] = profile_table(run, axis)
    out = {name: df.select("*", *keyed.values()) for name, df in out.items()}
    dashboard = dashboard_of(run, keep_keys=True)
    return out | {"dashboard": dashboard.select(*(c for c in dashboard.columns if c not in GROUP_KEYS), *keyed.values())}


def publish(report: DataFrame, groups: DataFrame, path: str, order_by) -> None:
    """Writes the file of every market and quarter in ``groups``, with only a header where the report has no rows."""
    report = persist_fresh(report)
    write_group_files(report, path, FILE_KEYS, order_by, null_text=NULL_TEXT)
    header = ",".join(c for c in report.columns if c not in FILE_KEYS)
    empty = groups.join(report.select(*FILE_KEYS).distinct(), FILE_KEYS, "left_anti")
    write_group_files(empty.withColumn("header", F.lit(header)), path, FILE_KEYS, (), header=False, sep=NO_SEPARATOR)
    report.unpersist()


def read_published(spark: SparkSession, path: str, report: DataFrame) -> DataFrame:
    """The rows of all files of a report, with their place in the file (``line``, from 1)."""
    options = {**TEXT_OPTIONS, "nullValue": NULL_TEXT, "header": True, "multiLine": True}
    rows = spark.read.options(**options).schema(report.schema).csv(path).withColumn("place", F.monotonically_increasing_id())
    return rows.withColumn("line", F.row_number().over(Window.partitionBy(*FILE_KEYS).orderBy("place"))).drop("place")


def publish_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes all segment reports and returns, in file order, what each record is sorted by."""
    out_dir = out_dir or job_folder(spark, "published_reports", root)
    run = SegmentationRun(spark, root)
    groups = run.raw_profiles.select(*(F.col(c).alias(name) for name, c in zip(FILE_KEYS, GROUP_KEYS))).distinct()
    read = []
    for name, report in segment_reports(run).items():
        path = f"{out_dir}/{name}"
        publish(report, groups, path, REPORTS[name])
        values = F.array(*(F.col(c).cast("string") for c in REPORTS[name]))
        rows = read_published(spark, path, report)
        read.append(rows.select(F.col("market").alias("marketplace_id"), F.col("quarter").alias("period_end"), F.lit(name).alias("report"), "line", values.alias("sort_values")))
    return reduce(DataFrame.unionByName, read)
