"""Running token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer_version")
COUNTS = ("n_documents", "n_tokens")


def inserts(counted: DataFrame) -> DataFrame:
    """Changes that add every row of ``counted`` (columns KEYS and n_tokens)."""
    return counted.select(*KEYS, "n_tokens", F.lit(1).alias("sign"))


def deletes(counted: DataFrame) -> DataFrame:
    """Changes that take every row of ``counted``, as it was added, out again."""
    return counted.select(*KEYS, "n_tokens", F.lit(-1).alias("sign"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace rows counted ``before`` by what they are ``after``."""
    return deletes(before).union(inserts(after))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Adds a batch of changes to the totals in ``folder``; a batch counts once, however often it is committed.

    Only sums are stored, so a hot source shuffles one row from each task.  Every attempt writes
    one file in a folder of its own, which is there whole or not at all, and ``totals`` reads one
    attempt of each batch, so a writer that dies or runs twice does no harm.
    """
    sums = changes.groupBy(*KEYS).agg(
        F.coalesce(F.sum("sign"), F.lit(0)).cast("long").alias("n_documents"),
        F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).cast("long").alias("n_tokens"),
    )
    attempt = uuid.uuid4().hex
    marked = sums.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), "*")
    marked.repartition(1).write.parquet(f"{folder.rstrip('/')}/{attempt}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """(source, lang, tokenizer_version, n_documents, n_tokens) over all batches; groups that came to nothing are left out.

    Null sources and languages are groups of their own.
    """
    deltas = spark.read.parquet(f"{folder.rstrip('/')}/*")
    chosen = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        deltas.join(chosen, ["batch", "attempt"], "left_semi")
        .groupBy(*KEYS)
        .agg(*(F.sum(c).alias(c) for c in COUNTS))
        .where("n_documents != 0 or n_tokens != 0")
    )
