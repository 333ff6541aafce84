"""Jobs over the profile table: ingest, checks and feature preparation.

Each public function takes a session and the folder holding the stored tables
and returns a lazy DataFrame.  The current-profile table is persisted once per
call because its statistics (means, medians, cohort ranges) and its rows are
both read from it; with the cluster's checkpoint folder set, callers may
checkpoint it instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.joins import join_small
from segscope.functions.numeric import fill_missing, ln_offset, q
from segscope.operators import features as feat
from segscope.operators.ingest import current_profiles, null_key_counts
from segscope.plans import ingest
from segscope.plans.context import SegmentationRun
from segscope.session import ensure_checkpoint_dir
from segscope.sources.delimited import job_folder, output_root
from segscope.sources.tables import PROFILES, VIEWS, read_table
from segscope.spec import (
    CUSTOMER_KEY,
    DEFAULT_PREP,
    GENRES,
    GROUP_KEYS,
    HABIT_FEATURES,
    LOG_COLUMNS,
    NUMERIC_PROFILE_COLUMNS,
    RATE,
    PrepSpec,
)

COHORT = feat.COHORT


def load_current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Current profiles of every market and quarter, persisted for reuse."""
    return SegmentationRun(spark, root).current


def load_prepared(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    """Rows ready for scoring on every axis, persisted for reuse."""
    return SegmentationRun(spark, root, spec=spec).prepared


def ingest_profiles(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merges the delivered profiles into the store in ``table_dir``; returns its current profiles."""
    batch = read_table(spark, root, PROFILES)
    ensure_checkpoint_dir(spark, output_root(spark))
    table_dir = table_dir or job_folder(spark, "profiles", root)
    ingest.ingest_profile_batch(spark, batch, table_dir, "delivered")
    return ingest.read_current_profiles(spark, table_dir).select(*batch.columns)


def ingest_title_views(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merges the delivered title views into the store in ``table_dir``; returns its views, each with its first delivery."""
    batch = read_table(spark, root, VIEWS)
    ensure_checkpoint_dir(spark, output_root(spark))
    table_dir = table_dir or job_folder(spark, "title_views", root)
    ingest.ingest_view_batch(spark, batch, table_dir, "delivered")
    return ingest.read_views(spark, table_dir).select(*batch.columns)


def snapshot_slice(
    spark: SparkSession, root: str, marketplace_id: int = 7, period_end: str = "2025-06-30"
) -> DataFrame:
    """One market's delivery for one quarter, exactly as stored."""
    raw = read_table(spark, root, PROFILES)
    return raw.where(
        (F.col("marketplace_id") == F.lit(marketplace_id))
        & (F.col("period_end") == F.lit(dt.date.fromisoformat(period_end)))
    )


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows per market and quarter and how many lack a customer id."""
    return null_key_counts(read_table(spark, root, PROFILES))


def active_day_rate(spark: SparkSession, root: str) -> DataFrame:
    cur = feat.add_active_day_rate(current_profiles(read_table(spark, root, PROFILES)))
    return cur.select(*CUSTOMER_KEY, RATE)


def impute_ratings(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    """Awards and rating frequency filled with 0, average rating with its group mean."""
    cur = load_current_profiles(spark, root)
    means = feat.rating_means(cur, spec.mean_fill)
    filled = feat.impute(join_small(cur, means, list(GROUP_KEYS), "left"), spec)
    return filled.select(*CUSTOMER_KEY, "avg_awards", "avg_ratings", "freq_ratings")


def drop_outliers(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    cur = current_profiles(read_table(spark, root, PROFILES))
    return feat.drop_outliers(cur, spec).select(*CUSTOMER_KEY, "minutes_per_day", "titles_viewed")


def flag_cohort(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    flagged = feat.flagged_profiles(load_current_profiles(spark, root), spec)
    return flagged.select(*CUSTOMER_KEY, COHORT)


def share_of_minutes(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    cur = current_profiles(read_table(spark, root, PROFILES))
    kept = feat.to_shares(feat.drop_outliers(cur, spec), spec.share_columns)
    return kept.select(*CUSTOMER_KEY, *spec.share_columns)


def log_features(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    cur = current_profiles(read_table(spark, root, PROFILES))
    kept = feat.add_active_day_rate(feat.drop_outliers(cur, spec)).withColumn(
        "freq_ratings", fill_missing("freq_ratings", 0.0)
    )
    return kept.select(
        *CUSTOMER_KEY, *[ln_offset(c, spec.log_offset).alias(f"log_{c}") for c in LOG_COLUMNS]
    )


def rescale_features(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    scaled = feat.scaled_profiles(load_current_profiles(spark, root), spec)
    return scaled.select(*CUSTOMER_KEY, COHORT, *spec.rescale_columns)


def drop_incomplete_report(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    scaled = feat.scaled_profiles(load_current_profiles(spark, root), spec)
    return feat.drop_report(scaled, spec)


def prepare_genre_features(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    return load_prepared(spark, root, spec).select(*CUSTOMER_KEY, COHORT, *GENRES)


def prepare_habit_features(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    return load_prepared(spark, root, spec).select(*CUSTOMER_KEY, COHORT, *HABIT_FEATURES)


def feature_vectors(spark: SparkSession, root: str, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    """Genre features packed, in profile order, into one array per prepared row."""
    prepared = load_prepared(spark, root, spec)
    return prepared.select(*CUSTOMER_KEY, COHORT, feat.feature_vector(GENRES).alias("features"))


def column_stats(df: DataFrame, columns, group_cols=GROUP_KEYS) -> DataFrame:
    """Count, mean, min and max of present values of each column, one row per column."""
    aggs = []
    for c in columns:
        v = F.expr(f"CASE WHEN NOT isnan(CAST({q(c)} AS DOUBLE)) THEN CAST({q(c)} AS DOUBLE) END")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("n"),
                F.avg(v).alias("mean"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    wide = df.groupBy(*group_cols).agg(F.array(*aggs).alias("_stats"))
    return wide.select(*group_cols, F.inline("_stats"))


def profile_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every numeric profile column per market and quarter."""
    cur = current_profiles(read_table(spark, root, PROFILES))
    return column_stats(cur, NUMERIC_PROFILE_COLUMNS)


def _medians(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    cur = current_profiles(read_table(spark, root, PROFILES))
    med = feat.engagement_medians(cur, exact=exact)
    return med.select(
        *GROUP_KEYS,
        F.coalesce("n_minutes", F.lit(0).cast("long")).alias("n_minutes"),
        F.col("median_minutes").cast("double").alias("median_minutes"),
        F.coalesce("n_titles", F.lit(0).cast("long")).alias("n_titles"),
        F.col("median_titles").cast("int").alias("median_titles"),
    )


def profile_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower medians of minutes and titles per market and quarter."""
    return _medians(spark, root, exact=True)


def profile_medians_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians (rank error 0.001 n), the default at scale."""
    return _medians(spark, root, exact=False)
