"""Cleaning delivered tables into keyed ones.

Profiles arrive once per customer, market and quarter, but deliveries repeat:
exact copies, re-deliveries with a later ``loaded_at`` and revised values, and
rows without a customer id.  The current profile of a key is its row with the
latest ``loaded_at``; when the latest rows of a key disagree the key is
quarantined rather than guessed.  Because only the latest rows matter, loading
deliveries in any order or in any batches gives the same table.

Everything here is one shuffle on the customer key followed by window
functions over each key's few rows, so the output is hash-partitioned by
(marketplace_id, period_end, customer_id).  Later per-customer steps (scoring,
membership) reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.numeric import trimmed_upper
from segscope.spec import CUSTOMER_KEY, GROUP_KEYS

LOADED_AT = "loaded_at"


def latest_rows(df: DataFrame, key, order_col: str) -> DataFrame:
    """Rows of each key at its latest ``order_col``, with a conflict flag.

    ``_conflict`` is true when the latest rows of the key are not all equal
    (NULL equals NULL and NaN equals NaN here); ``_first`` marks one row per key.
    Rows are compared as whole structs only for keys with several latest rows,
    which are few, so the common single-row key costs one count.
    """
    others = [c for c in df.columns if c not in key]
    by_key = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        df.withColumn("_rank", F.rank().over(by_key))
        .where(F.col("_rank") == 1)
        .withColumn("_tied", F.count(F.lit(1)).over(whole))
    )
    row = F.when(F.col("_tied") > 1, F.struct(*others))
    differ = ~(F.min(row).over(whole).eqNullSafe(F.max(row).over(whole)))
    return ranked.select(
        *df.columns,
        "_rank",
        ((F.col("_tied") > 1) & differ).alias("_conflict"),
        (F.row_number().over(by_key) == 1).alias("_first"),
    )


def current_profiles(
    raw: DataFrame, key=CUSTOMER_KEY, order_col: str = LOADED_AT, normalize_country: bool = True
) -> DataFrame:
    """One row per key from its latest delivery; conflicting keys left out.

    Rows without a customer id are dropped.  Exact repeats collapse.  All values
    are kept as delivered (NULL and NaN included) except ``country_code``, which
    is trimmed and upper-cased when ``normalize_country``.
    """
    keyed = raw.where(F.col("customer_id").isNotNull())
    latest = latest_rows(keyed, list(key), order_col)
    out = latest.where(F.col("_first") & ~F.col("_conflict")).drop("_rank", "_first", "_conflict")
    if normalize_country and "country_code" in out.columns:
        out = out.withColumn("country_code", trimmed_upper("country_code"))
    return out


def quarantined_profiles(raw: DataFrame, key=CUSTOMER_KEY, order_col: str = LOADED_AT) -> DataFrame:
    """Rows held back from the current table, with a ``reason``.

    ``missing_key``: no customer id.  ``conflict``: one of the disagreeing latest
    rows of a key.  Keeping the conflicting rows lets a later merge re-evaluate the
    key, so merging batches stays order-independent.
    """
    keyless = raw.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("missing_key"))
    latest = latest_rows(raw.where(F.col("customer_id").isNotNull()), list(key), order_col)
    conflicts = (
        latest.where(F.col("_conflict"))
        .drop("_rank", "_first", "_conflict")
        .dropDuplicates()
        .withColumn("reason", F.lit("conflict"))
    )
    return keyless.unionByName(conflicts)


def null_key_counts(raw: DataFrame, group_cols=GROUP_KEYS) -> DataFrame:
    """Rows per market and quarter, and how many lack a customer id."""
    return (
        raw.groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("customer_id").isNull()).alias("rows_without_key"),
        )
        .withColumn("rows_kept", F.col("rows") - F.col("rows_without_key"))
    )


def dedupe_views(views: DataFrame, order_col: str = LOADED_AT) -> DataFrame:
    """Title views with keyless rows dropped and re-delivered copies collapsed.

    Rows equal in every column but ``order_col`` are one viewing row, kept with
    the earliest delivery time.  Grouping on the whole row spreads the shuffle
    evenly even when one title or customer holds a large share of the rows.
    """
    others = [c for c in views.columns if c != order_col]
    return (
        views.where(F.col("customer_id").isNotNull())
        .groupBy(*others)
        .agg(F.min(order_col).alias(order_col))
        .select(*views.columns)
    )
