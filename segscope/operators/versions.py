"""Undelete in a versioned object store, as table operations over its listing.

A listing has one row per (bucket, key, version) with a delete-marker flag;
overlapping listing pages repeat rows.  Removing every delete marker of a key
makes its newest real version current again.  The operators return the
markers to remove and the resulting state per key; applying them to a store
is a storage call outside Spark.

Everything is grouped by (bucket, object_key), a high-cardinality key, with
struct max/min aggregates for "newest entry" so each key is one partial
aggregate, never a window over a whole bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT_KEY = ("bucket", "object_key")
ENTRY_KEY = ("bucket", "object_key", "version_id")


def distinct_entries(versions: DataFrame) -> DataFrame:
    """One row per (bucket, key, version): repeated listing rows are copies."""
    return versions.dropDuplicates(list(ENTRY_KEY))


def under_prefix(entries: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """Entries of ``bucket`` whose key starts with ``prefix`` (case-sensitive)."""
    return entries.where((F.col("bucket") == F.lit(bucket)) & F.col("object_key").startswith(prefix))


def restore_plan(entries: DataFrame) -> DataFrame:
    """The delete markers to remove."""
    return entries.where(F.col("is_delete_marker")).select(
        "bucket", "object_key", "version_id", "last_modified", "is_latest"
    )


def _newest(cond=None) -> F.Column:
    """Newest entry by last_modified, ties to the greatest version id."""
    entry = F.struct("last_modified", "version_id", "size_bytes", "is_delete_marker")
    return F.max(entry if cond is None else F.when(cond, entry))


def restore_result(entries: DataFrame) -> DataFrame:
    """Per key with markers: how many are removed and which version becomes current."""
    marker = F.col("is_delete_marker")
    per_key = entries.groupBy(*OBJECT_KEY).agg(
        F.count_distinct(F.when(marker, F.col("version_id"))).alias("markers_removed"),
        _newest(~marker).alias("_live"),
    )
    return per_key.where(F.col("markers_removed") > 0).select(
        *OBJECT_KEY,
        "markers_removed",
        F.col("_live.version_id").alias("restored_version_id"),
        F.col("_live.last_modified").alias("restored_last_modified"),
        F.col("_live.size_bytes").alias("restored_size_bytes"),
    )


def current_state(entries: DataFrame) -> DataFrame:
    """Per key: deleted or live, the current version, and counts of versions and markers."""
    marker = F.col("is_delete_marker")
    per_key = entries.groupBy(*OBJECT_KEY).agg(
        _newest().alias("_cur"),
        F.count_distinct(F.when(~marker, F.col("version_id"))).alias("versions"),
        F.count_distinct(F.when(marker, F.col("version_id"))).alias("markers"),
    )
    deleted = F.col("_cur.is_delete_marker")
    return per_key.select(
        *OBJECT_KEY,
        deleted.alias("deleted"),
        F.when(~deleted, F.col("_cur.version_id")).alias("current_version_id"),
        "versions",
        "markers",
    )


def roll_back(entries: DataFrame, until: Column) -> DataFrame:
    """Per key: the versions in place at the time ``until`` and now, and what brings the earlier one back.

    The newest entry up to the time, beside the newest of all, tells both states in one pass.
    """
    states = entries.groupBy(*OBJECT_KEY).agg(_newest(F.col("last_modified") <= until).alias("then"), _newest().alias("now"))
    then, now = (F.when(~F.col(f"{s}.is_delete_marker"), F.col(f"{s}.version_id")) for s in ("then", "now"))
    action = F.when(then.eqNullSafe(now), "keep").when(then.isNull(), "delete").otherwise("restore")
    return states.select(*OBJECT_KEY, then.alias("version_then"), now.alias("version_now"), action.alias("action"))
