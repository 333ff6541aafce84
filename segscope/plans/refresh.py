"""The quarterly refresh: scores, labels, sizes, profiles, transitions, titles, dashboard.

Quarters are refreshed in date order, all markets of a quarter in one pass, so that each finds the
labels of the quarter before.  A pass writes its outputs to folders of its own and then enters its
market-quarters in a ledger, with the version of the deliveries they cover.  Readers go by the
ledger: they see all outputs of a pass or none, and an output that has become empty is empty.  A
refresh that was stopped goes on with the first quarter that is not in the ledger; one without new
deliveries does nothing.  A late delivery renews its quarter and the next one, which compares itself
with it.

Layout under ``out_dir``::

    <output>/run=<pass>/marketplace_id=/period_end=/   scores, assignments, labels: parquet
                                                       labels_csv: one file, no header
                                                       reports: one sorted CSV file with header
    _ledger/                                           finished market-quarters

Folders of passes that the ledger no longer names can be deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.dates import previous_period_end
from segscope.operators import titles as ti
from segscope.operators import transitions as tr
from segscope.plans import ledger
from segscope.plans.context import SegmentationRun
from segscope.plans.reports import dashboard_of, profile_rows
from segscope.plans.scoring import segment_sizes_of, stamp_assignments
from segscope.sources import tables as tb
from segscope.sources.delimited import TEXT_OPTIONS, job_folder, write_group_files
from segscope.spec import AXES, GROUP_KEYS, HISTORY_YEARS, REFRESH_MONTHS, SNAPSHOT_COLUMNS

PARTS = list(GROUP_KEYS)
TABLES = ("genre_scores", "habit_scores", "assignments", "labels")
# Reports and the columns that their files are sorted by.
REPORTS = {
    "genre_sizes": ("segment_id",),
    "habit_sizes": ("segment_id",),
    "genre_profile": ("segment_id", "is_high_streamer", "quartile", "metric"),
    "habit_profile": ("segment_id", "is_high_streamer", "quartile", "metric"),
    "genre_transitions": ("prev_label",),
    "habit_transitions": ("prev_label",),
    "top_titles": ("segment_genre_id", "content_type", "rank_by_hours"),
    "dashboard": ("Segment", "Category", "Statistic"),
}
OUTPUTS = (*TABLES, "labels_csv", *REPORTS)
WRITES_AT_ONCE = 4
COUNTS = ("current_profiles", "prepared", "high_streamers", "assigned")


def _ledger(out_dir: str) -> str:
    return f"{out_dir}/_ledger"


def stored_output(spark: SparkSession, out_dir: str, output: str) -> DataFrame | None:
    """The published rows of a table output, None before the first refresh."""
    return ledger.published(spark, _ledger(out_dir), f"{out_dir}/{output}")


def previous_labels(run: SegmentationRun, end: dt.date, out_dir: str) -> DataFrame:
    """Labels of the quarter before ``end``: published ones, else newly computed ones, else the stored history."""
    before = previous_period_end(end, run.months)
    markets, pieces = set(run.markets), []
    published = stored_output(run.spark, out_dir, "labels")
    if published is not None:
        published = published.where((F.col("period_end") == F.lit(before)) & F.col("marketplace_id").isin(run.markets))
        found = {r[0] for r in published.select("marketplace_id").distinct().collect()}
        pieces, markets = [published], markets - found
    profiles = run.table(tb.PROFILES).where(F.col("period_end") == F.lit(before))
    profiled = {r[0] for r in profiles.select("marketplace_id").distinct().collect()} & markets
    if profiled:
        pieces.append(SegmentationRun(run.spark, run.root, sorted(profiled), [before], months=run.months, years=run.years, model=run.model).assigned)
    history = run.table(tb.LABEL_HISTORY)
    pieces.append(history.where((F.col("period_end") == F.lit(before)) & F.col("marketplace_id").isin(sorted(markets - profiled))))
    return reduce(DataFrame.unionByName, [tr.snapshot_labels(p) for p in pieces])


def transition_tables(run: SegmentationRun, end: dt.date, out_dir: str) -> dict[str, DataFrame]:
    """For each axis the matrix of transition probabilities: a row for each previous label, a column for each segment."""
    aligned = tr.align(previous_labels(run, end, out_dir), tr.snapshot_labels(run.assigned))
    matrix = tr.transition_matrix(tr.transition_probabilities(tr.transition_counts(aligned))).withColumn("period_end", F.lit(end))
    out = {}
    for axis in AXES:
        segments = sorted(r[0] for r in run.centroids(axis).select("cluster_id").distinct().collect())
        cells = [F.col("cells")[label].alias(label) for label in (*map(str, segments), "churned")]
        out[f"{axis.name}_transitions"] = matrix.where(F.col("axis") == axis.name).select(*PARTS, "prev_label", *cells)
    return out


def refresh_outputs(run: SegmentationRun, end: dt.date, out_dir: str) -> dict[str, DataFrame]:
    """All outputs of the run's markets for the quarter ``end``."""
    sizes = segment_sizes_of(run.assigned)
    profiles = profile_rows(run)
    views = ti.viewing_rows(run.scoped(run.table(tb.VIEWS)))
    snapshot = run.snapshot.select(*SNAPSHOT_COLUMNS)
    out = {
        "assignments": stamp_assignments(run.assigned, run.years).withColumn("period_end", F.col("profile_end")),
        "labels": snapshot,
        # The keys are folders, and columns of the file as well.
        "labels_csv": snapshot.select(*(F.col(c).alias(f"{c}_" if c in PARTS else c) for c in SNAPSHOT_COLUMNS), *PARTS),
        "top_titles": ti.top_titles(ti.rank_titles(ti.title_stats(ti.label_views(views, run.assigned)))),
        "dashboard": dashboard_of(run, keep_keys=True),
    }
    for axis in AXES:
        out[f"{axis.name}_scores"] = run.scores[axis.name].select(*PARTS, "customer_id", "cluster_id", "is_high_streamer", "distance", "probability")
        out[f"{axis.name}_sizes"] = sizes.where(F.col("axis") == axis.name).drop("axis")
        out[f"{axis.name}_profile"] = profiles.where(F.col("axis") == axis.name).drop("axis")
    return out | transition_tables(run, end, out_dir)


def write_output(df: DataFrame, out_dir: str, output: str, name: str) -> None:
    """Stores one output of a pass: tables in even parts, files sorted and one for each market-quarter."""
    path = f"{out_dir}/{output}/run={name}"
    if output in TABLES:
        df.hint("rebalance", *PARTS).write.partitionBy(*PARTS).parquet(path)
    else:
        write_group_files(df, path, PARTS, REPORTS.get(output, ("customer_id",)), header=output in REPORTS)


def summary_of(run: SegmentationRun) -> DataFrame:
    """Per market-quarter: current profiles, prepared rows, high streamers, assignments."""
    counted = [
        run.current.groupBy(*PARTS).agg(F.count("*").alias("current_profiles")),
        run.prepared.groupBy(*PARTS).agg(F.count("*").alias("prepared"), F.count_if(F.col("is_high_streamer") == 1).alias("high_streamers")),
        run.assigned.groupBy(*PARTS).agg(F.count("*").alias("assigned")),
    ]
    return reduce(lambda a, b: a.join(b, PARTS, "full"), counted)


def refresh_quarter(
    spark: SparkSession, root: str, out_dir: str, end: dt.date, versions: dict[int, int], months: int = REFRESH_MONTHS, years: int = HISTORY_YEARS
) -> None:
    """Refreshes the markets in ``versions`` for one quarter and enters them, with these versions, in the ledger."""
    run = SegmentationRun(spark, root, sorted(versions), [end], months=months, years=years)
    name = f"{end:%Y%m%d}-{uuid.uuid4().hex[:12]}"
    outputs = refresh_outputs(run, end, out_dir)
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(lambda output: write_output(outputs[output], out_dir, output, name), OUTPUTS))
    covered = spark.createDataFrame([(market, end, version, name) for market, version in versions.items()], "marketplace_id int, period_end date, version long, run string")
    counts = covered.join(summary_of(run), PARTS, "left")
    ledger.add_entries(counts.select(*covered.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS)), _ledger(out_dir))
    run.release()


def input_versions(spark: SparkSession, root: str, months: int, years: int) -> dict[ledger.Quarter, int]:
    """Version of all that each market-quarter's outputs depend on, the quarter before included."""
    profiles, views = (ledger.delivery_versions(tb.read_table(spark, root, t)) for t in (tb.PROFILES, tb.VIEWS))
    small = [ledger.table_version(tb.read_table(spark, root, t)) for t in (tb.GENRE_CENTROIDS, tb.HABIT_CENTROIDS, tb.SEGMENT_NAMES, tb.LABEL_HISTORY)]
    before = {(m, e): profiles.get((m, previous_period_end(e, months)), 0) for m, e in profiles}
    return ledger.combined(spark, profiles, before, views, *small, months, years, quarters=sorted(profiles))


def refresh(
    spark: SparkSession, root: str, out_dir: str, markets=None, ends=None, months: int = REFRESH_MONTHS, years: int = HISTORY_YEARS
) -> DataFrame:
    """Refreshes every market-quarter whose deliveries the ledger doesn't cover yet; returns the ledger's newest entries."""
    wanted = {
        (m, e): version
        for (m, e), version in input_versions(spark, root, months, years).items()
        if (markets is None or m in markets) and (ends is None or e in ends)
    }
    entries = ledger.latest_entries(spark, _ledger(out_dir))
    done = {} if entries is None else {(r["marketplace_id"], r["period_end"]): r["version"] for r in entries.collect()}
    pending = {q: version for q, version in wanted.items() if done.get(q) != version}
    for end in sorted({e for _, e in pending}):
        refresh_quarter(spark, root, out_dir, end, {m: v for (m, e), v in pending.items() if e == end}, months, years)
    return ledger.latest_entries(spark, _ledger(out_dir))


def segment_refresh(
    spark: SparkSession,
    root: str,
    marketplace_id: int = 7,
    end: str = "2025-06-30",
    months: int = REFRESH_MONTHS,
    years: int = HISTORY_YEARS,
    out_dir: str | None = None,
) -> DataFrame:
    """One market's quarterly refresh; returns its stored label snapshot for the quarter."""
    out_dir = out_dir or job_folder(spark, "segment_refresh", root)
    date = dt.date.fromisoformat(end)
    refresh(spark, root, out_dir, [marketplace_id], [date], months, years)
    labels = stored_output(spark, out_dir, "labels").where((F.col("marketplace_id") == marketplace_id) & (F.col("period_end") == F.lit(date)))
    return labels.select(*SNAPSHOT_COLUMNS)


def refresh_all_markets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refreshes every market and quarter of the profile table; one summary row for each."""
    entries = refresh(spark, root, out_dir or job_folder(spark, "full_refresh", root))
    return entries.select(*PARTS, *COUNTS)


def outputs_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every output that the ledger names, with its path and the rows that are stored there."""
    entries = ledger.latest_entries(spark, _ledger(out_dir)).select("run", *PARTS)
    keys = "run string, marketplace_id int, period_end date"
    counts = []
    for output in OUTPUTS:
        path = f"{out_dir}/{output}"
        if output in TABLES:
            rows = spark.read.schema(keys).parquet(path)
        else:
            rows = spark.read.options(**TEXT_OPTIONS, header=output in REPORTS, multiLine=True).schema(f"first string, {keys}").csv(path)
        counts.append(rows.groupBy("run", *PARTS).agg(F.count("*").alias("rows")).withColumn("output", F.lit(output)))
    stored = reduce(DataFrame.unionByName, counts)
    listed = entries.withColumn("output", F.explode(F.array(*map(F.lit, OUTPUTS))))
    path = F.concat_ws("/", F.lit(out_dir), "output", F.concat(F.lit("run="), "run"), *(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in PARTS))
    return listed.join(stored, ["run", *PARTS, "output"], "left").select(
        *PARTS, "output", path.alias("path"), F.coalesce("rows", F.lit(0)).alias("rows")
    )


def refresh_outputs_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refreshes every market and quarter and lists all stored outputs."""
    out_dir = out_dir or job_folder(spark, "full_refresh", root)
    refresh(spark, root, out_dir)
    return outputs_manifest(spark, out_dir)
