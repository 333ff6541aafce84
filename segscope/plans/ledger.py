"""Which deliveries stored results cover.

A version is a checksum over the rows of one market-quarter that were delivered so far.  Jobs
store it beside their results, and redo a market-quarter only where it has changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.operators.ingest import LOADED_AT
from segscope.sources.delimited import path_exists
from segscope.spec import GROUP_KEYS

Quarter = tuple[int, dt.date]


def delivery_versions(deliveries: DataFrame) -> dict[Quarter, int]:
    """Version of every market-quarter in a delivery table, from its keys and delivery times."""
    marks = F.xxhash64("customer_id", LOADED_AT)
    found = deliveries.groupBy(*GROUP_KEYS).agg(F.count("*").alias("n"), F.sum(marks.cast("decimal(38,0)")).alias("marks"))
    return {(r[0], r[1]): r[2] for r in found.select(*GROUP_KEYS, F.xxhash64("n", "marks")).collect()}


def table_version(table: DataFrame) -> int:
    """One version for a small table: it changes with any value."""
    return table.agg(F.xxhash64(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")))).first()[0]


def combined(spark: SparkSession, *versions: dict[Quarter, int] | int, quarters=()) -> dict[Quarter, int]:
    """One version for each of ``quarters`` from several; a number counts for all of them."""
    rows = [(*q, *(v if isinstance(v, int) else v.get(q, 0) for v in versions)) for q in quarters]
    names = [f"v{n}" for n in range(len(versions))]
    table = spark.createDataFrame(rows, f"marketplace_id int, period_end date, {', '.join(f'{n} long' for n in names)}")
    return {(r[0], r[1]): r[2] for r in table.select(*GROUP_KEYS, F.xxhash64(*names)).collect()}


def latest_entries(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest entry of each market-quarter in a ledger, None before the first one."""
    if not path_exists(spark, path):
        return None
    entries = spark.read.parquet(path)
    newest = entries.groupBy(*GROUP_KEYS).agg(F.max_by(F.struct(*entries.columns), "finished_at").alias("e"))
    return newest.select("e.*")


def add_entries(entries: DataFrame, path: str) -> None:
    """Adds finished market-quarters; all of them appear at once."""
    entries.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def published(spark: SparkSession, ledger_path: str, table_path: str) -> DataFrame | None:
    """The rows of a table (stored by run, market and quarter) that the ledger names, None before its first entry."""
    entries = latest_entries(spark, ledger_path)
    if entries is None:
        return None
    named = F.broadcast(entries.select("run", *GROUP_KEYS))
    return spark.read.parquet(table_path).join(named, ["run", *GROUP_KEYS]).drop("run")
