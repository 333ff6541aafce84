"""Joins to small tables, with the broadcast decided by a measured size.

Statistics per market and quarter, centroid tables and segment names are small
by construction, but their size is still checked before they are broadcast.
:func:`as_local` runs the small side once with a row cap one above the limit;
when it fits, the rows become literal data in the plan and the side is broadcast.
The statistics are never recomputed by later stages, and a retried task sees the
very same values.  Beyond the cap
the side stays a lazy DataFrame and the join is left to Spark's shuffle join,
where adaptive execution can split skewed partitions.

Never joining a low-cardinality key (market, quarter) by shuffle matters at
scale: one market holds about half of all rows, so a shuffle join on it would
send half the data to one task.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be inlined and broadcast.
DEFAULT_MAX_ROWS = 100_000


def as_local(small: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame | None:
    """The rows of ``small`` as literal data, or None when it has more than ``max_rows``."""
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return small.sparkSession.createDataFrame(rows, small.schema)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after checking its size."""
    local = as_local(small, max_rows)
    if local is not None:
        return big.join(F.broadcast(local), on, how)
    return big.join(small, on, how)


# Persisted intermediates kept at once; older ones are released.
MAX_PERSISTED = 8
_persisted: list[DataFrame] = []


def persist_fresh(df: DataFrame) -> DataFrame:
    """Persist ``df`` under a plan no other query can match.

    Spark reuses a cached table for any later plan with the same analysed form.
    Two reads of the same folder look the same even when files were added in
    between (a streaming sink appends batch after batch), so every persisted
    intermediate carries a unique literal in its plan: it is reused by the
    queries built on it, and never by an unrelated one.

    Only the most recent ``MAX_PERSISTED`` stay cached, so a long session does
    not fill executor memory or slow every plan's cache lookup; a query that
    still reads a released table recomputes it.
    """
    tag = uuid.uuid4().hex
    out = df.withColumn("__cache_tag", F.lit(tag)).drop("__cache_tag").persist(StorageLevel.MEMORY_AND_DISK)
    _persisted.append(out)
    while len(_persisted) > MAX_PERSISTED:
        _persisted.pop(0).unpersist()
    return out
