"""Loading delivery batches into stored, partitioned tables.

Profiles: the store keeps, per key, every distinct row at the key's latest
delivery time (``latest/``), and derives the current table (``current/``)
from it: one row per key.  Keys whose latest rows disagree are left out and
their rows set aside in ``conflicts/`` until a later delivery settles them.  Because the latest rows
of a union are the latest rows of the latest rows, merging batches in any
order, or the same batch twice, gives the same tables.  Keyless rows go to
``quarantine/`` under the batch's own folder, so a rerun replaces them.

Title views: the store keeps one row per distinct viewing row with its
earliest delivery time; merging is the same idempotent de-duplication.

A merge reads the touched market-quarters, unions the batch, checkpoints the
result (cutting the lineage to the files about to be replaced) and overwrites
only those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.joins import as_local
from segscope.operators.ingest import current_profiles, dedupe_views, latest_rows, quarantined_profiles
from segscope.session import checkpoint_dir
from segscope.sources.delimited import path_exists, write_partitioned
from segscope.spec import CUSTOMER_KEY, DELIVERY_COLUMNS, GROUP_KEYS, PROFILE_SCHEMA

PARTS = list(GROUP_KEYS)


def check_profile_schema(batch: DataFrame) -> None:
    """The 88 profile columns and the delivery columns must be present with their types."""
    types = dict(batch.dtypes)
    missing = [f.name for f in PROFILE_SCHEMA.fields if f.name not in types]
    missing += [c for c in DELIVERY_COLUMNS if c not in types]
    wrong = [f.name for f in PROFILE_SCHEMA.fields if f.name in types and types[f.name] != f.dataType.simpleString()]
    if missing or wrong:
        raise ValueError(f"profile delivery schema mismatch: missing {missing}, wrong type {wrong}")


def _touched_rows(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    touched = batch.select(*PARTS).distinct()
    local = as_local(touched)
    stored = spark.read.parquet(path)
    return stored.join(F.broadcast(local) if local is not None else touched, PARTS, "left_semi")


def _cut(df: DataFrame) -> DataFrame:
    if not checkpoint_dir(df.sparkSession):
        raise ValueError("set spark.checkpoint.dir to a shared folder before merging into a table")
    return df.checkpoint(eager=True)


def ingest_profile_batch(spark: SparkSession, batch: DataFrame, table_dir: str, batch_name: str) -> None:
    """Merge one delivery batch into the profile store under ``table_dir``."""
    check_profile_schema(batch)
    columns = batch.columns
    keyless = batch.where(F.col("customer_id").isNull())
    keyless.write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={batch_name}")

    keyed = batch.where(F.col("customer_id").isNotNull()).select(*columns)
    stored = _touched_rows(spark, f"{table_dir}/latest", keyed)
    combined = keyed if stored is None else keyed.unionByName(stored.select(*columns))
    latest = latest_rows(combined, list(CUSTOMER_KEY), "loaded_at").drop("_rank", "_first", "_conflict")
    latest = _cut(latest.dropDuplicates())
    write_partitioned(latest, f"{table_dir}/latest", PARTS)
    # Deliveries that disagree can leave a market and quarter without a current profile.
    touched = [tuple(r) for r in latest.select(*PARTS).distinct().collect()]
    write_partitioned(current_profiles(latest), f"{table_dir}/current", PARTS, touched=touched)
    write_partitioned(quarantined_profiles(latest), f"{table_dir}/conflicts", PARTS, touched=touched)


def read_current_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/current")


def ingest_view_batch(spark: SparkSession, batch: DataFrame, table_dir: str, batch_name: str) -> None:
    """Merge one title-view delivery batch into the view store under ``table_dir``."""
    columns = batch.columns
    batch.where(F.col("customer_id").isNull()).write.mode("overwrite").parquet(
        f"{table_dir}/quarantine/batch={batch_name}"
    )
    stored = _touched_rows(spark, f"{table_dir}/views", batch)
    combined = batch if stored is None else batch.unionByName(stored.select(*columns))
    write_partitioned(_cut(dedupe_views(combined)), f"{table_dir}/views", PARTS)


def read_views(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/views")
