"""Grouped quantiles: exact (distributed rank) and approximate (sketch).

The exact quantile of a group is its *lower* quantile: the smallest value with
at least a fraction q of the group's values at or below it.  Spark's
``percentile_disc`` gives the same value but holds every distinct value of a
group in one task's memory; one market holds about half of all customers, so
that does not scale.  :func:`exact_quantiles` instead ranks values with a
global range partitioning:

1. count each distinct (group, value): a partial aggregate, so repeated values
   shrink before the shuffle;
2. range-partition the counted values by (group, value); Spark samples the
   bounds, so partitions stay balanced even when one group dominates, and a
   partition's position is its rank order;
3. sum the counts per (partition, group) and note the first and last value; a
   running sum over that small table gives the number of values before each;
4. only the value ranges holding a target rank are re-ranked, each on its own,
   so no task ever sees more than one range partition's values.

A range is named by its values, never by a partition number: Spark samples the
bounds anew whenever it recomputes the shuffle, and the values stay right then.

:func:`approx_quantiles` is the default at scale: ``percentile_approx`` with a
rank error of at most n / accuracy, a bounded sketch per group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.functions.joins import as_local
from segscope.functions.numeric import is_missing, present


def join_on_keys(
    left: DataFrame, right: DataFrame, keys, how: str = "inner", small: bool = False
) -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal; keeps one copy of each key.

    With ``small``, the right side is inlined and broadcast when it fits the
    row limit of :func:`segscope.functions.joins.as_local`.
    """
    keys = list(keys)
    if small:
        local = as_local(right)
        if local is not None:
            right = F.broadcast(local)
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, nk in renamed.items():
        r = r.withColumnRenamed(k, nk)
    cond = None
    for k, nk in renamed.items():
        c = left[k].eqNullSafe(r[nk])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k, nk in renamed.items():
            out = out.withColumn(k, F.coalesce(left[k], r[nk]))
    return out.drop(*renamed.values())


def _stacked_values(df: DataFrame, group_cols, value_cols) -> DataFrame:
    """(group..., _col, _v) for every present value of every value column."""
    types = dict(df.dtypes)
    entries = []
    for c in value_cols:
        v = F.col(c)
        keep = ~is_missing(v) if types[c] in ("double", "float") else v.isNotNull()
        entries.append(F.when(keep, F.struct(F.lit(c).alias("_col"), v.cast("double").alias("_v"))))
    stacked = df.select(*group_cols, F.explode(F.array(*entries)).alias("_e"))
    return stacked.where(F.col("_e").isNotNull()).select(*group_cols, "_e._col", "_e._v")


# Groups with at most this many present values use Spark's percentile_disc,
# which holds a group's distinct values (with counts) in one task.
IN_TASK_GROUP_LIMIT = 500_000


def in_task_quantiles_long(stacked: DataFrame, group_cols, probs: dict[str, float]) -> DataFrame:
    """Exact lower quantiles with ``percentile_disc``; only for groups of checked size."""
    g = [*group_cols, "_col"]
    aggs = [
        F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY _v)").alias(name)
        for name, p in probs.items()
    ]
    out = stacked.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), *aggs)
    return out.withColumnRenamed("_col", "column")


def exact_quantiles_long(
    df: DataFrame,
    group_cols,
    value_cols,
    probs: dict[str, float],
    num_partitions: int | None = None,
    in_task_limit: int = IN_TASK_GROUP_LIMIT,
) -> DataFrame:
    """Exact lower quantiles of several columns in one pass.

    Returns one row per group and value column with at least one present value:
    the group columns, ``column``, ``n`` (present values) and one double column
    per entry of ``probs``.  NULL and NaN are ignored.

    Group sizes are counted first.  Groups of at most ``in_task_limit`` values
    are answered by ``percentile_disc`` in one aggregate; larger groups (or all
    groups, when there are too many to list) go through the distributed rank,
    which never gathers a group in one task.
    """
    g = [*group_cols, "_col"]
    stacked = _stacked_values(df, list(group_cols), list(value_cols))
    sizes = as_local(stacked.groupBy(*g).agg(F.count(F.lit(1)).alias("_size")))
    if sizes is None:
        return ranked_quantiles_long(stacked, group_cols, probs, num_partitions)
    biggest = sizes.agg(F.max("_size")).collect()[0][0] or 0
    if biggest <= in_task_limit:
        return in_task_quantiles_long(stacked, group_cols, probs)
    big = F.broadcast(sizes.where(F.col("_size") > in_task_limit).drop("_size"))
    small = F.broadcast(sizes.where(F.col("_size") <= in_task_limit).drop("_size"))
    ranked = ranked_quantiles_long(join_on_keys(stacked, big, g, "left_semi"), group_cols, probs, num_partitions)
    quick = in_task_quantiles_long(join_on_keys(stacked, small, g, "left_semi"), group_cols, probs)
    return ranked.unionByName(quick)


def ranked_quantiles_long(
    stacked: DataFrame,
    group_cols,
    probs: dict[str, float],
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact lower quantiles by distributed rank, for groups of any size.

    ``stacked`` holds (group..., _col, _v) rows of present values.  Output as
    :func:`exact_quantiles_long`.
    """
    g = [*group_cols, "_col"]
    spark = stacked.sparkSession
    parts_n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    counted = (
        stacked
        .groupBy(*g, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranged = counted.repartitionByRange(parts_n, *g, "_v").withColumn("_pid", F.spark_partition_id())

    parts = ranged.groupBy("_pid", *g).agg(
        F.sum("_c").alias("_pn"), F.min("_v").alias("_low"), F.max("_v").alias("_high")
    )
    by_group = Window.partitionBy(*g)
    parts = parts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_pn").over(by_group.orderBy("_low").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ),
    ).withColumn("_n", F.sum("_pn").over(by_group))

    wanted = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("_q"),
                    F.lit(Decimal(str(p))).cast("decimal(20,10)").alias("_p"),
                )
                for name, p in probs.items()
            ]
        )
    )
    targets = (
        parts.select("*", wanted.alias("_t"))
        .select(*g, "_low", "_high", "_pn", "_before", "_n", "_t._q", "_t._p")
        .withColumn(
            "_k",
            F.greatest(
                F.lit(1).cast("long"),
                F.ceil(F.col("_n").cast("decimal(38,0)") * F.col("_p")).cast("long"),
            ),
        )
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_pn")))
        .select(*g, "_low", "_high", "_q", "_k", "_before", "_n")
    )
    local = as_local(targets)
    targets = F.broadcast(local) if local is not None else targets

    candidates = join_on_keys(counted, targets, g).where(F.col("_v").between(F.col("_low"), F.col("_high")))
    running = Window.partitionBy(*g, "_q").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    picked = (
        candidates.withColumn("_cum", F.col("_before") + F.sum("_c").over(running))
        .where(F.col("_cum") >= F.col("_k"))
        .groupBy(*g, "_q")
        .agg(F.min("_v").alias("_v"), F.first("_n").alias("_n"))
    )
    return picked.groupBy(*g).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in probs],
    ).withColumnRenamed("_col", "column")


def exact_quantiles(
    df: DataFrame,
    group_cols,
    value_col: str,
    probs: dict[str, float],
    count_name: str = "n",
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact lower quantiles of one column per group, as ``value_col``'s type."""
    dtype = dict(df.dtypes)[value_col]
    out = exact_quantiles_long(df, group_cols, [value_col], probs, num_partitions)
    return out.select(
        *group_cols,
        F.col("n").alias(count_name),
        *[F.col(name).cast(dtype).alias(name) for name in probs],
    )


def approx_quantiles_long(
    df: DataFrame, group_cols, value_cols, probs: dict[str, float], accuracy: int = 1000
) -> DataFrame:
    """Approximate lower quantiles with rank error at most n / accuracy.

    Same output shape as :func:`exact_quantiles_long`.  One bounded sketch per
    group and column is merged across partitions, so no task holds a group's
    values.
    """
    names = list(probs)
    g = [*group_cols, "_col"]
    agg = (
        _stacked_values(df, list(group_cols), list(value_cols))
        .groupBy(*g)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("_v", [float(probs[n]) for n in names], accuracy).alias("_qs"),
        )
    )
    return agg.select(
        *g, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)]
    ).withColumnRenamed("_col", "column")


def approx_quantiles(
    df: DataFrame,
    group_cols,
    value_col: str,
    probs: dict[str, float],
    count_name: str = "n",
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate quantiles of one column per group, as ``value_col``'s type."""
    dtype = dict(df.dtypes)[value_col]
    out = approx_quantiles_long(df, group_cols, [value_col], probs, accuracy)
    return out.select(
        *group_cols,
        F.col("n").alias(count_name),
        *[F.col(name).cast(dtype).alias(name) for name in probs],
    )


def grouped_quantiles(df, group_cols, value_col, probs, exact: bool = True, **kw) -> DataFrame:
    if exact:
        return exact_quantiles(df, group_cols, value_col, probs, **kw)
    return approx_quantiles(df, group_cols, value_col, probs, **kw)


def grouped_quantiles_long(df, group_cols, value_cols, probs, exact: bool = True, **kw) -> DataFrame:
    """Quantiles of several columns per group, one row per group and column."""
    if exact:
        return exact_quantiles_long(df, group_cols, value_cols, probs, **kw)
    return approx_quantiles_long(df, group_cols, value_cols, probs, **kw)
