"""Exports of label snapshots: single-file CSV and the partitioned label history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.plans.context import SegmentationRun
from segscope.sources import tables as tb
from segscope.sources.delimited import (
    job_folder,
    read_delimited,
    write_partitioned,
    write_single_csv,
)
from segscope.spec import GROUP_KEYS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA


def snapshot_file_name(marketplace_id: int, period_end: dt.date) -> str:
    return f"label_snapshot_{marketplace_id}_{period_end:%Y%m%d}.csv"


def export_snapshot(snapshot: DataFrame, path: str) -> str:
    """One headerless, comma-separated file at exactly ``path``, in snapshot column order."""
    return write_single_csv(snapshot.select(*SNAPSHOT_COLUMNS), path, header=False)


def read_snapshot_file(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, SNAPSHOT_SCHEMA, sep=",")


def label_snapshot_single_file(
    spark: SparkSession,
    root: str,
    marketplace_id: int = 7,
    period_end: str = "2025-06-30",
    out_dir: str | None = None,
) -> DataFrame:
    """Export one market-quarter snapshot as one CSV file and read it back."""
    end = dt.date.fromisoformat(period_end)
    run = SegmentationRun(spark, root, markets=[marketplace_id], period_ends=[end])
    folder = out_dir or job_folder(spark, "label_snapshots", root)
    path = export_snapshot(run.snapshot, f"{folder}/{snapshot_file_name(marketplace_id, end)}")
    return read_snapshot_file(spark, path)


def upsert_label_history(new: DataFrame, table_path: str) -> None:
    """Replace whole market-quarter partitions of a stored label history with ``new``.

    Dynamic partition overwrite rewrites only the partitions present in
    ``new``; older ones stay, and a rerun with the same rows gives the same table.
    """
    write_partitioned(new.select(*SNAPSHOT_COLUMNS), table_path, list(GROUP_KEYS))


def read_label_history(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*SNAPSHOT_COLUMNS)


def label_history_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merges every computed snapshot into the label history stored at ``table_path``; returns all of it.

    The delivered history comes first, so market-quarters that are computed replace those delivered.
    """
    run = SegmentationRun(spark, root)
    table_path = table_path or job_folder(spark, "label_history", root)
    upsert_label_history(run.table(tb.LABEL_HISTORY).select(*SNAPSHOT_COLUMNS).distinct(), table_path)
    upsert_label_history(run.snapshot, table_path)
    return read_label_history(spark, table_path)


def read_snapshot(spark: SparkSession, table_path: str, marketplace_id: int, period_end) -> DataFrame:
    """One market-quarter of a partitioned snapshot table.

    The filter is on the partition columns, so only that partition's files are
    listed and read.
    """
    end = period_end if isinstance(period_end, dt.date) else dt.date.fromisoformat(str(period_end))
    table = spark.read.parquet(table_path)
    return table.where((F.col("marketplace_id") == marketplace_id) & (F.col("period_end") == F.lit(end))).select(
        *SNAPSHOT_COLUMNS
    )


def snapshot_of(run: SegmentationRun, marketplace_id: int, period_end: dt.date) -> DataFrame:
    return run.snapshot.where(
        (F.col("marketplace_id") == marketplace_id) & (F.col("period_end") == F.lit(period_end))
    )
