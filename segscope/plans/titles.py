"""Title reports over viewing deliveries and segment assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segscope.functions.joins import persist_fresh
from segscope.operators import recommendations as rec
from segscope.operators import titles as ti
from segscope.plans.context import SegmentationRun
from segscope.sources import tables as tb
from segscope.sources.delimited import job_folder, write_group_files
from segscope.spec import GROUP_KEYS

MIN_AUDIENCE = 1000
TOP_N = 100
RECOMMENDED = 10


def labelled_views(run: SegmentationRun) -> DataFrame:
    views = ti.viewing_rows(run.scoped(run.table(tb.VIEWS)))
    return ti.label_views(views, run.assigned)


def title_stats(spark: SparkSession, root: str, min_audience: int = MIN_AUDIENCE) -> DataFrame:
    """Hours and audience per genre segment, content type and title above the audience limit."""
    return ti.title_stats(labelled_views(SegmentationRun(spark, root)), min_audience)


def title_ranks(spark: SparkSession, root: str, min_audience: int = MIN_AUDIENCE) -> DataFrame:
    """Every kept title group ranked by hours and by audience, without a top cut."""
    stats = ti.title_stats(labelled_views(SegmentationRun(spark, root)), min_audience)
    return ti.rank_titles(stats)


def top_titles_report(
    spark: SparkSession, root: str, min_audience: int = MIN_AUDIENCE, n: int = TOP_N, out_dir: str | None = None
) -> DataFrame:
    """Leading titles per genre segment and content type, by hours and by audience.

    ``out_dir`` gets one file with a header for each market and quarter.
    """
    report = persist_fresh(ti.top_titles(title_ranks(spark, root, min_audience), n))
    write_group_files(report, out_dir or job_folder(spark, "top_titles", root), GROUP_KEYS, ("segment_genre_id", "content_type", "rank_by_hours"))
    return report


def viewer_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Viewers with and without a segment label per market and quarter."""
    run = SegmentationRun(spark, root)
    return ti.coverage(run.scoped(run.table(tb.VIEWS)), run.assigned)


def recommend_titles(spark: SparkSession, root: str, n: int = RECOMMENDED) -> DataFrame:
    """The titles most watched in each customer's genre segment that the customer hasn't watched."""
    run = SegmentationRun(spark, root)
    return rec.recommend(run.scoped(run.table(tb.VIEWS)), run.assigned, n)
