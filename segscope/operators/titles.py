"""Title reports per genre segment: coverage, hours and audience, rankings.

Title views are the largest table.  Re-delivered copies are collapsed by a
grouping on the whole row, which spreads evenly even though one title holds a
tenth of all rows.  Views then meet the assignments by an equi-join on the
customer key (adaptive execution splits skewed partitions), and the per-title
aggregate counts distinct customers through Spark's two-level distinct
aggregation, which first groups on (title, customer) so the hot title is
spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.spec import CUSTOMER_KEY, GROUP_KEYS

TITLE_KEYS = ("content_type", "tconst", "title", "gti")
RANK_GROUP = (*GROUP_KEYS, "segment_genre_id", "content_type")


def viewing_rows(views: DataFrame, order_col: str = "loaded_at") -> DataFrame:
    """Keyed views with copies that differ only in delivery time counted once."""
    cols = [c for c in views.columns if c != order_col]
    return views.where(F.col("customer_id").isNotNull()).select(*cols).distinct()


def label_views(views: DataFrame, assigned: DataFrame) -> DataFrame:
    """Views of customers with a segment label, with their genre segment."""
    labels = assigned.select(*CUSTOMER_KEY, "segment_genre_id")
    return views.join(labels, list(CUSTOMER_KEY), "inner")


def title_stats(labelled: DataFrame, min_audience: int = 1000) -> DataFrame:
    """Hours and distinct audience per segment and title group, above ``min_audience``."""
    keys = [*GROUP_KEYS, "segment_genre_id", *TITLE_KEYS]
    stats = labelled.groupBy(*keys).agg(
        (F.sum("seconds_viewed") / F.lit(3600.0)).alias("hours_viewed"),
        F.count_distinct("customer_id").alias("customers_viewed"),
    )
    return stats.where(F.col("customers_viewed") > F.lit(min_audience))


def rank_titles(stats: DataFrame) -> DataFrame:
    """Gapless ranks by hours and by audience within segment and content type.

    Ties break on the title keys ascending, NULL first, so the order is total.
    """
    tie = [F.col(c).asc_nulls_first() for c in ("tconst", "title", "gti")]
    by_hours = Window.partitionBy(*RANK_GROUP).orderBy(F.col("hours_viewed").desc(), *tie)
    by_customers = Window.partitionBy(*RANK_GROUP).orderBy(F.col("customers_viewed").desc(), *tie)
    return stats.withColumn("rank_by_hours", F.row_number().over(by_hours)).withColumn(
        "rank_by_customers", F.row_number().over(by_customers)
    )


def top_titles(ranked: DataFrame, n: int = 100) -> DataFrame:
    """Title groups in the top ``n`` of either ranking (up to 2n per group)."""
    return ranked.where(F.least("rank_by_hours", "rank_by_customers") <= F.lit(n))


def coverage(views: DataFrame, assigned: DataFrame) -> DataFrame:
    """Viewers with and without a label, and labelled customers without views.

    One full outer join of distinct viewers and assigned customers on the
    customer key, then one aggregate per market and quarter.
    """
    viewers = (
        views.where(F.col("customer_id").isNotNull())
        .select(*CUSTOMER_KEY)
        .distinct()
        .withColumn("_viewer", F.lit(True))
    )
    labelled = assigned.select(*CUSTOMER_KEY).withColumn("_labelled", F.lit(True))
    both = viewers.join(labelled, list(CUSTOMER_KEY), "full")
    counts = both.groupBy(*GROUP_KEYS).agg(
        F.count_if(F.col("_viewer")).alias("viewers"),
        F.count_if(F.col("_viewer") & F.col("_labelled")).alias("labelled"),
        F.count_if(F.col("_viewer") & F.col("_labelled").isNull()).alias("unlabelled"),
        F.count_if(F.col("_labelled") & F.col("_viewer").isNull()).alias("assigned_without_views"),
    )
    groups = views.select(*GROUP_KEYS).distinct()
    return groups.join(counts, list(GROUP_KEYS), "left").select(
        *GROUP_KEYS,
        *[
            F.coalesce(c, F.lit(0).cast("long")).alias(c)
            for c in ("viewers", "labelled", "unlabelled", "assigned_without_views")
        ],
    )
