"""Feature preparation for scoring (impute, filter, cohort, shares, logs, rescale).

The order of the steps changes the result and is fixed:

1. derive the active-day rate;
2. impute ratings; the rating mean and the engagement medians are taken over
   all current profiles of a market and quarter, outliers included;
3. drop heavy-viewing outliers, then flag the high cohort from raw values;
4. turn minute breakdowns into percentages of raw minutes, then take logs;
5. fit min and max on the high cohort, before incomplete rows are dropped;
6. rescale both cohorts with the high cohort's range;
7. drop rows with any NULL or NaN.

Statistics are per (marketplace_id, period_end): a handful of rows, joined
back by broadcast after their size is checked.  Every step is a single
projection, so Catalyst fuses the whole chain into one code-generated stage and
keeps the rows' partitioning by customer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions.joins import join_small
from segscope.functions.numeric import (
    any_missing,
    fill_missing,
    ln_offset,
    present,
    q,
    ratio,
    rescale,
    share,
)
from segscope.functions.quantiles import grouped_quantiles_long, join_on_keys
from segscope.spec import DEFAULT_PREP, GROUP_KEYS, RATE, PrepSpec

COHORT = "is_high_streamer"


def add_active_day_rate(df: DataFrame) -> DataFrame:
    """days_active_rate = distinct viewing days / days since first viewing."""
    return df.withColumn(RATE, ratio("distinct_streaming_days", "days_since_first_stream"))


def rating_means(df: DataFrame, columns, group_cols=GROUP_KEYS) -> DataFrame:
    """Mean of present (non-NULL, non-NaN) values per group, named ``<col>__mean``."""
    return df.groupBy(*group_cols).agg(*[F.avg(present(c)).alias(f"{c}__mean") for c in columns])


def engagement_medians(
    df: DataFrame, group_cols=GROUP_KEYS, exact: bool = True
) -> DataFrame:
    """Lower medians of minutes and titles per group: the cohort thresholds.

    Both columns go through one quantile pass.  Columns: ``n_minutes``,
    ``median_minutes`` (double), ``n_titles``, ``median_titles`` (int).
    """
    g = list(group_cols)
    long = grouped_quantiles_long(
        df, g, ["minutes_viewed", "titles_viewed"], {"median": 0.5}, exact=exact
    )
    is_minutes = F.col("column") == "minutes_viewed"
    is_titles = F.col("column") == "titles_viewed"
    return long.groupBy(*g).agg(
        F.max(F.when(is_minutes, F.col("n"))).alias("n_minutes"),
        F.max(F.when(is_minutes, F.col("median"))).alias("median_minutes"),
        F.max(F.when(is_titles, F.col("n"))).alias("n_titles"),
        F.max(F.when(is_titles, F.col("median"))).cast("int").alias("median_titles"),
    )


def profile_statistics(df: DataFrame, spec: PrepSpec = DEFAULT_PREP, group_cols=GROUP_KEYS) -> DataFrame:
    """Per group: means for mean-imputed columns and the two engagement medians."""
    g = list(group_cols)
    means = rating_means(df, spec.mean_fill, g)
    medians = engagement_medians(df, g, exact=spec.exact_medians).select(
        *g, "median_minutes", "median_titles"
    )
    return join_on_keys(means, medians, g, "left")


def impute(df: DataFrame, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    """Zero-fill and mean-fill missing ratings; expects ``<col>__mean`` columns."""
    fills = {c: fill_missing(c, 0.0) for c in spec.zero_fill}
    fills.update({c: fill_missing(c, f"{c}__mean") for c in spec.mean_fill})
    return df.withColumns(fills)


def outlier_filter(spec: PrepSpec = DEFAULT_PREP):
    """Strict limits; a NULL or NaN value fails (NaN sorts above every number)."""
    return (F.col("minutes_per_day") < F.lit(spec.max_minutes_per_day)) & (
        F.col("titles_viewed") < F.lit(spec.max_titles)
    )


def drop_outliers(df: DataFrame, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    return df.where(outlier_filter(spec))


def cohort_flag() -> F.Column:
    """1 when minutes and titles both reach their medians, 0 otherwise, NULL without minutes."""
    mv = F.col("minutes_viewed")
    high = (mv >= F.col("median_minutes")) & (F.col("titles_viewed") >= F.col("median_titles"))
    return (
        F.when(mv.isNull() | F.isnan(mv), F.lit(None).cast("int"))
        .when(high, F.lit(1))
        .otherwise(F.lit(0))
    )


def to_shares(df: DataFrame, columns, total: str = "minutes_viewed", scale: float = 100.0) -> DataFrame:
    """Each column as ``scale * x / total``; NULL when total is 0."""
    return df.withColumns({c: share(c, total, scale) for c in columns})


def to_logs(df: DataFrame, columns, offset: float = 0.001, prefix: str = "") -> DataFrame:
    return df.withColumns({f"{prefix}{c}": ln_offset(c, offset) for c in columns})


def cohort_ranges(df: DataFrame, columns, group_cols=GROUP_KEYS) -> DataFrame:
    """Min and max of present values over the high cohort, per group."""
    aggs = []
    for c in columns:
        v = F.expr(f"CASE WHEN {q(COHORT)} = 1 AND NOT isnan({q(c)}) THEN {q(c)} END")
        aggs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    return df.groupBy(*group_cols).agg(*aggs)


def apply_rescale(df: DataFrame, spec: PrepSpec = DEFAULT_PREP) -> DataFrame:
    return df.withColumns(
        {
            c: rescale(c, f"{c}__lo", f"{c}__hi", spec.rescale_low, spec.rescale_high)
            for c in spec.rescale_columns
        }
    )


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if "__" in c or c in ("median_minutes", "median_titles")])


def flagged_profiles(
    profiles: DataFrame, spec: PrepSpec = DEFAULT_PREP, group_cols=GROUP_KEYS
) -> DataFrame:
    """Steps 1-3: rate, imputation, outlier removal and the cohort flag."""
    g = list(group_cols)
    with_rate = add_active_day_rate(profiles)
    stats = profile_statistics(with_rate, spec, g)
    joined = join_small(with_rate, stats, g, "left")
    return _drop_helpers(
        drop_outliers(impute(joined, spec), spec).withColumn(COHORT, cohort_flag())
    )


def scaled_profiles(
    profiles: DataFrame, spec: PrepSpec = DEFAULT_PREP, group_cols=GROUP_KEYS
) -> DataFrame:
    """Steps 1-6: every kept profile with a cohort, shares, logs and rescaling applied.

    Rows are not yet checked for completeness; see :func:`prepare_features`.
    """
    g = list(group_cols)
    flagged = flagged_profiles(profiles, spec, g).where(F.col(COHORT).isNotNull())
    logged = to_logs(to_shares(flagged, spec.share_columns), spec.log_columns, spec.log_offset)
    ranges = cohort_ranges(logged, spec.rescale_columns, g)
    return _drop_helpers(apply_rescale(join_small(logged, ranges, g, "left"), spec))


def incomplete(df: DataFrame, spec: PrepSpec = DEFAULT_PREP) -> F.Column:
    types = dict(df.dtypes)
    return any_missing([c for c in spec.completeness_columns if c in types], types)


def prepare_features(
    profiles: DataFrame, spec: PrepSpec = DEFAULT_PREP, group_cols=GROUP_KEYS
) -> DataFrame:
    """All seven steps: the rows every scoring axis uses."""
    scaled = scaled_profiles(profiles, spec, group_cols)
    return scaled.where(~incomplete(scaled, spec))


def drop_report(scaled: DataFrame, spec: PrepSpec = DEFAULT_PREP, group_cols=GROUP_KEYS) -> DataFrame:
    """Rows in, dropped as incomplete, and out, per group and cohort."""
    return (
        scaled.groupBy(*group_cols, COHORT)
        .agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(incomplete(scaled, spec)).alias("rows_dropped"),
        )
        .withColumn("rows_out", F.col("rows_in") - F.col("rows_dropped"))
    )


def feature_vector(columns) -> F.Column:
    """Pack feature columns, in order, into one array<double>."""
    return F.array(*[F.col(c).cast("double") for c in columns])
