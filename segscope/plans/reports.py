"""Report jobs over a segmentation run: quartiles, snapshot, profiles, dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.joins import persist_fresh
from segscope.operators import reports as rep
from segscope.operators.rollups import profile_means, profile_sums
from segscope.plans.context import SegmentationRun
from segscope.plans.scoring import segment_sizes_of
from segscope.sources import tables as tb
from segscope.sources.delimited import job_folder, write_group_files, write_partitioned
from segscope.spec import AXES, CUSTOMER_KEY, DASHBOARD_SHARES, GROUP_KEYS, PROFILE_REPORT_METRICS, SNAPSHOT_COLUMNS

COHORT = "is_high_streamer"


def five_number_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact min, quartiles and max of own-segment probability per segment and cohort."""
    return SegmentationRun(spark, root).summary


def five_number_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same summary with approximate quartiles (rank error 0.001 n)."""
    return SegmentationRun(spark, root, exact_quantiles=False).summary


def typicality_quartile(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's typicality quartile per axis, with its group's quartiles."""
    run = SegmentationRun(spark, root)
    bucketed = rep.typicality(run.own, run.summary)
    return bucketed.select(
        *CUSTOMER_KEY, "axis", "segment_id", COHORT, "p", "q1", "q2", "q3", "quartile"
    )


def quartile_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The label snapshot of every market and quarter.

    ``out_dir`` gets it as a table by market and quarter and as one file without header for each,
    beside the sizes of the segments.
    """
    run, folder = SegmentationRun(spark, root), out_dir or job_folder(spark, "labels", root)
    snapshot = persist_fresh(run.snapshot)
    write_partitioned(snapshot.hint("rebalance", *GROUP_KEYS), f"{folder}/labels", GROUP_KEYS)
    # The keys are folders, and columns of the file as well.
    columns = [F.col(c).alias(f"{c}_" if c in GROUP_KEYS else c) for c in SNAPSHOT_COLUMNS]
    write_group_files(snapshot.select(*columns, *GROUP_KEYS), f"{folder}/labels_csv", GROUP_KEYS, ("customer_id",), header=False)
    write_partitioned(segment_sizes_of(run.assigned), f"{folder}/sizes", GROUP_KEYS)
    return snapshot


def profile_metrics(run: SegmentationRun, labels: DataFrame, shares) -> DataFrame:
    return rep.with_profile_metrics(labels, run.current, shares)


def profile_table(run: SegmentationRun, axis) -> DataFrame:
    """Mean profiles of one axis, a row for each group and subtotal with the metrics as columns."""
    joined = profile_metrics(run, run.snapshot, PROFILE_REPORT_METRICS[3:])
    rows = joined.withColumns({"segment_id": F.col(axis.segment_column), "quartile": F.col(axis.quartile_column)})
    return profile_means(profile_sums(rows, PROFILE_REPORT_METRICS), PROFILE_REPORT_METRICS)


def profile_rows(run: SegmentationRun) -> DataFrame:
    """The mean profiles of both axes, a row for each group and metric."""
    keys = [*GROUP_KEYS, "axis", "grouping_level", "segment_id", COHORT, "quartile"]
    per_axis = [rep.unpivot_means(profile_table(run, axis).withColumn("axis", F.lit(axis.name)), keys, PROFILE_REPORT_METRICS) for axis in AXES]
    return reduce(DataFrame.unionByName, per_axis)


def segment_profile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rollup mean profiles per axis over segment, cohort and typicality quartile."""
    return profile_rows(SegmentationRun(spark, root))


def dashboard_metrics(run: SegmentationRun) -> DataFrame:
    """Assignments with the nine dashboard metrics of each customer's profile."""
    labels = run.assigned.select(*CUSTOMER_KEY, "segment_genre_id", "country_code")
    return profile_metrics(run, labels, DASHBOARD_SHARES)


def segment_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of nine engagement metrics per genre segment and overall."""
    return rep.segment_means(dashboard_metrics(SegmentationRun(spark, root)))


def segment_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median of nine engagement metrics per genre segment and overall."""
    return rep.segment_medians(dashboard_metrics(SegmentationRun(spark, root)), exact=True)


def segment_medians_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians (rank error 0.001 n), the default at scale."""
    return rep.segment_medians(dashboard_metrics(SegmentationRun(spark, root)), exact=False)


def name_segments(spark: SparkSession, root: str) -> DataFrame:
    """Display label of every assigned genre segment."""
    run = SegmentationRun(spark, root)
    return rep.segment_labels(run.assigned, run.scoped(run.table(tb.SEGMENT_NAMES), with_period=False))


def dashboard_of(run: SegmentationRun, exact: bool = True, keep_keys: bool = False) -> DataFrame:
    metrics = dashboard_metrics(run)
    means = rep.segment_means(metrics)
    medians = rep.segment_medians(metrics, exact=exact)
    labels = rep.segment_labels(run.assigned, run.scoped(run.table(tb.SEGMENT_NAMES), with_period=False))
    countries = run.assigned.groupBy(*GROUP_KEYS).agg(F.min("country_code").alias("country_code"))
    return rep.dashboard_rows(means, medians, labels, countries, keep_keys)


def dashboard_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard rows of mean and median engagement per named segment and overall.

    ``out_dir`` gets one file with a header for each market and quarter.
    """
    report = persist_fresh(dashboard_of(SegmentationRun(spark, root), keep_keys=True))
    write_group_files(report, out_dir or job_folder(spark, "dashboard", root), GROUP_KEYS, ("Segment", "Category", "Statistic"))
    return report.drop(*GROUP_KEYS)
