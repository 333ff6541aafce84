"""Undelete jobs over the listing of the versioned store holding segmentation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.operators import versions as vs
from segscope.sources import tables as tb

ARCHIVE_BUCKET = "seg-archive-east"
LABELS_PREFIX = "segments/labels/"
SEGMENTS_PREFIX = "segments/"
ROLL_BACK_TO = "2024-07-01T00:00:00Z"


def _entries(spark: SparkSession, root: str, bucket: str, prefix: str) -> DataFrame:
    listing = tb.read_table(spark, root, tb.OBJECT_VERSIONS)
    return vs.distinct_entries(vs.under_prefix(listing, bucket, prefix))


def restore_plan(
    spark: SparkSession, root: str, bucket: str = ARCHIVE_BUCKET, prefix: str = LABELS_PREFIX
) -> DataFrame:
    """Delete markers an undelete under ``prefix`` removes."""
    return vs.restore_plan(_entries(spark, root, bucket, prefix))


def restore_deleted(
    spark: SparkSession, root: str, bucket: str = ARCHIVE_BUCKET, prefix: str = LABELS_PREFIX
) -> DataFrame:
    """Per key under ``prefix`` with markers: markers removed and the version restored."""
    return vs.restore_result(_entries(spark, root, bucket, prefix))


def object_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Live or deleted state of every stored object, with version and marker counts."""
    listing = tb.read_table(spark, root, tb.OBJECT_VERSIONS)
    return vs.current_state(vs.distinct_entries(listing))


def roll_back_store(
    spark: SparkSession, root: str, bucket: str = ARCHIVE_BUCKET, prefix: str = SEGMENTS_PREFIX, until: str = ROLL_BACK_TO
) -> DataFrame:
    """What to restore, delete and keep so that everything under ``prefix`` is as it was at the time ``until``."""
    return vs.roll_back(_entries(spark, root, bucket, prefix), F.lit(until).cast("timestamp"))
