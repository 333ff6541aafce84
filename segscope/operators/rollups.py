"""Subtotals merged from sums and counts at the finest level.

The rows themselves, which are wide, are read once for each axis; every coarser level adds up the
few rows of the level below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.functions.numeric import q
from segscope.spec import GROUP_KEYS

LEVELS = ("segment_id", "is_high_streamer", "quartile")


def profile_sums(rows: DataFrame, metrics) -> DataFrame:
    """Sum and count of every metric's values (NULL and NaN are none) by market, quarter, segment, cohort and quartile."""
    sums = []
    for m in metrics:
        value = F.expr(f"CASE WHEN NOT isnan({q(m)}) THEN {q(m)} END")
        sums += [F.sum(value).alias(f"sum_{m}"), F.count(value).alias(f"n_{m}")]
    return rows.groupBy(*GROUP_KEYS, *LEVELS).agg(*sums)


def profile_means(sums: DataFrame, metrics) -> DataFrame:
    """Means of every metric for all subtotals of ``profile_sums``, a row for each group.

    ``grouping_level`` says how many keys are dropped, the quartile first, the segment last.
    """
    keys = list(GROUP_KEYS)
    sets = [[*keys, *LEVELS[:n]] for n in range(len(LEVELS), -1, -1)]
    means = [F.expr(f"sum({q('sum_' + m)}) / nullif(sum({q('n_' + m)}), 0)").alias(m) for m in metrics]
    dropped = sum(F.grouping(c).cast("int") for c in LEVELS)
    rolled = sums.groupingSets(sets, *keys, *LEVELS).agg(dropped.alias("grouping_level"), *means)
    return rolled.select(*keys, "grouping_level", *LEVELS, *metrics)
