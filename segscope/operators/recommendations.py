"""Titles that a customer's segment watches most and the customer hasn't watched yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.joins import join_small, persist_fresh
from segscope.spec import CUSTOMER_KEY, GROUP_KEYS

SEGMENT = (*GROUP_KEYS, "segment_genre_id")


def unwatched_ranks(watched, n: int):
    """The first ``n`` ranks from 1 that the array column ``watched`` (sorted ranks) lacks.

    A watched rank matters if fewer than ``n`` unwatched ones come before it, so the search ends
    after as many ranks as are asked for and skipped.
    """
    skipped = F.filter(watched, lambda rank, i: rank - i <= n)
    return F.slice(F.array_except(F.sequence(F.lit(1), F.size(skipped) + n), skipped), 1, n)


def recommend(views: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    """Each labelled customer's ``n`` titles with the largest audience in its segment among those it has no view of.

    Ties go to the smaller ``tconst``.  Customers without views get their segment's leading titles;
    a segment with too few titles gives fewer rows.  Nobody is paired with titles to choose from:
    a customer's watched titles become their ranks in the segment, and the gaps between the ranks
    are what to recommend.
    """
    customers = labels.select(*CUSTOMER_KEY, "segment_genre_id")
    seen = persist_fresh(views.select(*CUSTOMER_KEY, "tconst").distinct().join(customers, list(CUSTOMER_KEY)))
    most = seen.groupBy(*CUSTOMER_KEY).count().agg(F.max("count")).first()[0] or 0
    # Titles ranked below this are out of reach even for the customer who has watched the most.
    order = Window.partitionBy(*SEGMENT).orderBy(F.desc("audience"), "tconst")
    ranked = seen.groupBy(*SEGMENT, "tconst").agg(F.count("*").alias("audience")).withColumn("place", F.row_number().over(order))
    ranked = persist_fresh(ranked.where(F.col("place") <= most + n))

    watched = join_small(seen, ranked.select(*SEGMENT, "tconst", "place"), [*SEGMENT, "tconst"])
    watched = watched.groupBy(*CUSTOMER_KEY).agg(F.sort_array(F.collect_list("place")).alias("watched"))
    gaps = unwatched_ranks(F.coalesce("watched", F.array().cast("array<int>")), n)
    wanted = customers.join(watched, list(CUSTOMER_KEY), "left").select(*CUSTOMER_KEY, "segment_genre_id", F.posexplode(gaps).alias("rank", "place"))
    found = join_small(wanted, ranked, [*SEGMENT, "place"])
    return found.select(*CUSTOMER_KEY, "segment_genre_id", (F.col("rank") + 1).alias("rank"), "tconst", "audience")
