"""Spark session settings for the segmentation jobs.

The jobs rely on adaptive execution (runtime coalescing and skew-join
splitting), a UTC session time zone (dates are quarter ends, timestamps are
delivery times) and ANSI mode as Spark ships it.  Checkpoints go to the
cluster's shared ``spark.checkpoint.dir``; a job sets its own folder only when
the cluster names none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Plan graphs of ~90-column queries are large; keep few finished ones on the driver.
    "spark.sql.ui.retainedExecutions": "50",
}

# Profiles are about ninety columns wide and preparation filters on all of them;
# Catalyst's constraint propagation grows with every predicate over every alias
# and takes seconds per plan at that width, while the rules it feeds (inferred
# IS NOT NULL filters) add nothing here.  Runs turn it off for their session.
WIDE_PLAN_CONF = {"spark.sql.constraintPropagation.enabled": "false"}


def tune_for_wide_plans(spark: SparkSession) -> None:
    for k, v in WIDE_PLAN_CONF.items():
        spark.conf.set(k, v)


def build_session(app: str = "segscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **WIDE_PLAN_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return named or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is named."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
