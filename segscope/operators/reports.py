"""Segment reports: sizes, typicality quartiles, rollup profiles, dashboard statistics.

All reports start from the assignment table (one row per prepared customer)
and, where they need raw engagement, the current profile of each customer.
Groups are market x quarter x segment x cohort (x quartile): aggregations use
Spark's partial aggregation, and quantiles use the distributed exact rank or
the bounded approximate sketch, so no group is ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.functions.joins import join_small
from segscope.functions.numeric import q, ratio
from segscope.functions.quantiles import grouped_quantiles_long, join_on_keys
from segscope.spec import (
    AXES,
    CUSTOMER_KEY,
    DASHBOARD_LABELS,
    DASHBOARD_METRICS,
    GROUP_KEYS,
    RATE,
    SHARE_COLUMNS,
)

COHORT = "is_high_streamer"
QUARTILE_PROBS = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
SUMMARY_KEYS = (*GROUP_KEYS, "axis", "segment_id", COHORT)


def own_probabilities(assigned: DataFrame, digits: int = 9) -> DataFrame:
    """Long table of each customer's own-segment probability per axis, rounded."""
    per_axis = [
        assigned.select(
            *CUSTOMER_KEY,
            F.lit(axis.name).alias("axis"),
            F.col(axis.segment_column).alias("segment_id"),
            COHORT,
            F.round(F.col(f"{axis.name}_probability"), digits).alias("p"),
        )
        for axis in AXES
    ]
    return reduce(DataFrame.unionByName, per_axis)


def five_number_summary(own: DataFrame, exact: bool = True) -> DataFrame:
    """Count, minimum, lower quartiles and maximum of ``p`` per segment and cohort."""
    keys = list(SUMMARY_KEYS)
    basic = own.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"), F.min("p").alias("p_min"), F.max("p").alias("p_max")
    )
    quart = grouped_quantiles_long(own, keys, ["p"], QUARTILE_PROBS, exact=exact).drop("column", "n")
    return join_on_keys(basic, quart, keys, "left", small=True).select(
        *keys, "customers", "p_min", "q1", "q2", "q3", "p_max"
    )


def quartile_bucket(p: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """1 below q1, 2 up to q2, 3 up to q3, 4 above; the first matching rule wins."""
    return (
        F.when(p.isNull(), F.lit(None).cast("int"))
        .when(p < q1, F.lit(1))
        .when(p <= q2, F.lit(2))
        .when(p <= q3, F.lit(3))
        .otherwise(F.lit(4))
    )


def typicality(own: DataFrame, summary: DataFrame) -> DataFrame:
    """Each customer's quartile within its (market, quarter, axis, segment, cohort)."""
    keys = list(SUMMARY_KEYS)
    joined = join_on_keys(own, summary.select(*keys, "q1", "q2", "q3"), keys, "left", small=True)
    return joined.withColumn(
        "quartile", quartile_bucket(F.col("p"), F.col("q1"), F.col("q2"), F.col("q3"))
    )


def label_snapshot(assigned: DataFrame, summary: DataFrame, digits: int = 9) -> DataFrame:
    """The label snapshot: both segments, cohort and both typicality quartiles.

    The quartile of each axis is computed on the wide assignment row with a
    broadcast of the (small) summary, so the snapshot keeps the assignments'
    partitioning by customer key.
    """
    out = assigned
    small = summary.select(*SUMMARY_KEYS, "q1", "q2", "q3")
    for axis in AXES:
        part = small.where(F.col("axis") == axis.name).drop("axis")
        part = part.select(
            *GROUP_KEYS,
            F.col("segment_id").alias(axis.segment_column),
            COHORT,
            *[F.col(c).alias(f"_{axis.name}_{c}") for c in ("q1", "q2", "q3")],
        )
        out = join_on_keys(out, part, [*GROUP_KEYS, axis.segment_column, COHORT], "left", small=True)
        p = F.round(F.col(f"{axis.name}_probability"), digits)
        out = out.withColumn(
            axis.quartile_column,
            quartile_bucket(
                p,
                F.col(f"_{axis.name}_q1"),
                F.col(f"_{axis.name}_q2"),
                F.col(f"_{axis.name}_q3"),
            ),
        )
    return out.select(
        "marketplace_id",
        "country_code",
        "customer_id",
        "segment_genre_id",
        "segment_habit_id",
        F.col(COHORT).cast("int").alias(COHORT),
        "genre_prototypical_quartile",
        "habit_prototypical_quartile",
        "period_end",
    )


def engagement_metrics(profiles: DataFrame, shares=SHARE_COLUMNS) -> list[Column]:
    """Per-customer report metrics: minutes, titles, active-day rate, shares as 0-1 fractions."""
    return [
        F.col("minutes_viewed").cast("double").alias("minutes_viewed"),
        F.col("titles_viewed").cast("double").alias("titles_viewed"),
        ratio("distinct_streaming_days", "days_since_first_stream").alias(RATE),
        *[
            F.expr(f"try_divide(CAST({q(c)} AS DOUBLE), CAST(`minutes_viewed` AS DOUBLE))").alias(c)
            for c in shares
        ],
    ]


def with_profile_metrics(labels: DataFrame, profiles: DataFrame, shares=SHARE_COLUMNS) -> DataFrame:
    """Labels left-joined to each customer's current profile, with report metrics.

    Both sides are keyed by (market, quarter, customer); when they come from the
    same key-partitioned profile table the join needs no extra shuffle.
    """
    metrics = profiles.select(*CUSTOMER_KEY, *engagement_metrics(profiles, shares))
    return labels.join(metrics, list(CUSTOMER_KEY), "left")


def unpivot_means(df: DataFrame, keys, metrics, value_name: str = "mean") -> DataFrame:
    """Wide per-group means -> one row per group and metric."""
    return df.unpivot(list(keys), list(metrics), "metric", value_name)


def with_overall(df: DataFrame, segment_col: str) -> DataFrame:
    """Each row twice: once under its segment, once under NULL meaning all customers."""
    return df.withColumn(
        segment_col, F.explode(F.array(F.col(segment_col), F.lit(None).cast(df.schema[segment_col].dataType)))
    )


def segment_means(metrics_df: DataFrame, segment_col: str = "segment_genre_id", metrics=DASHBOARD_METRICS) -> DataFrame:
    """Mean of each metric per segment and overall (segment NULL)."""
    doubled = with_overall(metrics_df, segment_col)
    wide = doubled.groupBy(*GROUP_KEYS, segment_col).agg(
        *[F.avg(F.expr(f"CASE WHEN NOT isnan({q(m)}) THEN {q(m)} END")).alias(m) for m in metrics]
    )
    return unpivot_means(wide, [*GROUP_KEYS, segment_col], metrics, "mean")


def segment_medians(
    metrics_df: DataFrame, segment_col: str = "segment_genre_id", metrics=DASHBOARD_METRICS, exact: bool = True
) -> DataFrame:
    """Lower median of each metric per segment and overall (segment NULL).

    Every (group, metric) present in the input gets a row; its median is NULL
    when the metric has no present value in the group.
    """
    doubled = with_overall(metrics_df, segment_col)
    keys = [*GROUP_KEYS, segment_col]
    med = grouped_quantiles_long(doubled, keys, list(metrics), {"median": 0.5}, exact=exact)
    med = med.select(*keys, F.col("column").alias("metric"), "median")
    groups = doubled.select(*keys).distinct()
    names = F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric")
    frame = groups.select(*keys, names)
    return join_on_keys(frame, med, [*keys, "metric"], "left", small=True)


def segment_labels(assigned: DataFrame, names: DataFrame) -> DataFrame:
    """Display label per assigned genre segment: stored name, else the id as text."""
    segs = assigned.select("marketplace_id", "segment_genre_id").distinct()
    named = join_small(segs, names.select("marketplace_id", "segment_genre_id", "segment_easy_name"),
                       ["marketplace_id", "segment_genre_id"], "left")
    return named.select(
        "marketplace_id",
        "segment_genre_id",
        F.coalesce("segment_easy_name", F.col("segment_genre_id").cast("string")).alias("segment_label"),
    )


def dashboard_rows(
    means: DataFrame, medians: DataFrame, labels: DataFrame, countries: DataFrame, keep_keys: bool = False
) -> DataFrame:
    """Dashboard rows (Country, Statistic, Category, Date, Value, Segment).

    With ``keep_keys`` the market and quarter columns are kept, for writing the
    rows partitioned by them.
    """
    stats = means.select(
        *GROUP_KEYS, "segment_genre_id", "metric", F.lit("Mean").alias("Statistic"), F.col("mean").alias("Value")
    ).unionByName(
        medians.select(
            *GROUP_KEYS, "segment_genre_id", "metric", F.lit("Median").alias("Statistic"),
            F.col("median").alias("Value"),
        )
    )
    category = F.create_map(
        *[F.lit(x) for pair in zip(DASHBOARD_METRICS, DASHBOARD_LABELS) for x in pair]
    )
    stats = join_on_keys(stats, labels, ["marketplace_id", "segment_genre_id"], "left", small=True)
    stats = join_small(stats, countries, list(GROUP_KEYS), "left")
    return stats.select(
        *(list(GROUP_KEYS) if keep_keys else []),
        F.col("country_code").alias("Country"),
        "Statistic",
        category[F.col("metric")].alias("Category"),
        F.date_format("period_end", "yyyyMMdd").alias("Date"),
        F.col("Value").cast("double").alias("Value"),
        F.when(F.col("segment_genre_id").isNull(), F.lit("Overall"))
        .otherwise(F.col("segment_label"))
        .alias("Segment"),
    )


