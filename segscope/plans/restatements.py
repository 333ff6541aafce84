"""Correcting published labels after late profile deliveries.

A store keeps the labels of every market-quarter with the version of the deliveries they cover.
When more has been delivered, only the market-quarters concerned are scored again; the customers whose
labels differ are stored as corrections, and the labels of those market-quarters are replaced.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.plans import ledger
from segscope.plans.context import SegmentationRun
from segscope.sources import tables as tb
from segscope.sources.delimited import job_folder
from segscope.spec import CUSTOMER_KEY, GROUP_KEYS

LABELS = ("segment_genre_id", "segment_habit_id", "is_high_streamer")
SECONDS_A_DAY = 86_400
PUBLISHED_AFTER_DAYS = 7


def corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers that are in one of two label tables only, or whose labels differ, with both labels."""
    before = old.select(*CUSTOMER_KEY, *(F.col(c).alias(f"old_{c}") for c in LABELS), F.lit(True).alias("was"))
    after = new.select(*CUSTOMER_KEY, *LABELS, F.lit(True).alias("is"))
    both = before.join(after, list(CUSTOMER_KEY), "full")
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in LABELS])
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").when(~equal, "changed")
    pairs = [c for name in LABELS for c in (f"old_{name}", name)]
    return both.select(*CUSTOMER_KEY, change.alias("change"), *pairs).where("change is not null")


def restate(spark: SparkSession, root: str, profiles: DataFrame, store: str) -> DataFrame | None:
    """Brings the labels in ``store`` up to all rows of ``profiles``; returns the corrections, None without new deliveries.

    The labels and corrections of a call are stored before the ledger names them, so a call that was
    stopped changes nothing and is simply repeated.
    """
    path = f"{store}/_ledger"
    entries = ledger.latest_entries(spark, path)
    covered = {} if entries is None else {(r["marketplace_id"], r["period_end"]): r["version"] for r in entries.collect()}
    versions = ledger.delivery_versions(profiles)
    late = [(*quarter, version) for quarter, version in versions.items() if covered.get(quarter) != version]
    if not late:
        return None
    name = uuid.uuid4().hex
    quarters = F.broadcast(spark.createDataFrame(late, "marketplace_id int, period_end date, version long"))
    touched = profiles.join(quarters.drop("version"), list(GROUP_KEYS), "left_semi")
    run = SegmentationRun(spark, root, profiles=touched)
    new = run.assigned.select(*CUSTOMER_KEY, *LABELS)
    new.write.partitionBy(*GROUP_KEYS).parquet(f"{store}/labels/run={name}")
    new = spark.read.schema(new.schema).parquet(f"{store}/labels/run={name}")
    old = new.limit(0) if entries is None else ledger.published(spark, path, f"{store}/labels").join(quarters, list(GROUP_KEYS), "left_semi")
    found = corrections(old, new)
    found.write.parquet(f"{store}/corrections/run={name}")
    ledger.add_entries(quarters.withColumn("run", F.lit(name)), path)
    run.release()
    return spark.read.schema(found.schema).parquet(f"{store}/corrections/run={name}")


def delivered_on_time(profiles: DataFrame, days: int = PUBLISHED_AFTER_DAYS) -> DataFrame:
    """Rows delivered before the labels were published, ``days`` after the quarter's end at midnight UTC."""
    return profiles.where(F.unix_seconds("loaded_at") < (F.unix_date("period_end") + days) * SECONDS_A_DAY)


def restate_late_profiles(spark: SparkSession, root: str, days: int = PUBLISHED_AFTER_DAYS, store: str | None = None) -> DataFrame:
    """Customers whose labels, published ``days`` after each quarter, must be corrected for later deliveries."""
    store = store or f"{job_folder(spark, 'restatements', root)}/{uuid.uuid4().hex}"
    profiles = tb.read_table(spark, root, tb.PROFILES)
    first = restate(spark, root, delivered_on_time(profiles, days), store)
    found = restate(spark, root, profiles, store)
    return found if found is not None else first.limit(0)
