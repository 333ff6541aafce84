"""Jobs that keep stored results up to date: the refresh, corrections, history and themes."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import duck
from segscope.operators import history as hi
from segscope.plans import history, prepare, publishing, reference_sql, refresh, reports, restatements, scoring, titles
from segscope.sources import tables as tb
from segscope.spec import GROUP_KEYS

MARCH, JUNE, SEPTEMBER = dt.date(2025, 3, 31), dt.date(2025, 6, 30), dt.date(2025, 9, 30)
KEY = ["marketplace_id", "period_end", "customer_id"]


def small_root(spark, data_dir, folder, change=lambda profiles: profiles):
    """A data folder with the smallest tables, the profiles changed by ``change``."""
    source = os.path.join(data_dir, "sf0.001")
    os.makedirs(folder, exist_ok=True)
    for file in os.listdir(source):
        if file != f"{tb.PROFILES}.parquet" and not os.path.exists(f"{folder}/{file}"):
            os.symlink(f"{source}/{file}", f"{folder}/{file}")
    change(tb.read_table(spark, source, tb.PROFILES)).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(tb.table_path(folder, tb.PROFILES))
    return folder


def test_refreshed_outputs_hold_what_the_reports_give(spark, data_dir, scratch):
    root, out = os.path.join(data_dir, "sf0.001"), f"{scratch}/refresh-whole"
    refresh.refresh(spark, root, out, ends=[MARCH])
    listed = refresh.outputs_manifest(spark, out).toPandas()
    stored = listed.set_index(["marketplace_id", "output"])["rows"]
    assert listed["path"].is_unique and len(listed) == 13 * 5 and set(listed["period_end"]) == {MARCH}
    for outputs, name, axis in (
        (["genre_scores"], "SEGMENT_SCORES", "genre"), (["habit_scores"], "SEGMENT_SCORES", "habit"), (["labels", "labels_csv"], "QUARTILE_REPORT", None),
        (["genre_sizes"], "SEGMENT_SIZES", "genre"), (["habit_profile"], "SEGMENT_PROFILE_ROLLUP", "habit"),
    ):
        where = f"period_end = DATE '{MARCH}'" + (f" AND axis = '{axis}'" if axis else "")
        sql = f"SELECT marketplace_id, count(*) AS n FROM ({getattr(reference_sql, name + '_SQL')}) WHERE {where} GROUP BY 1"
        for market, n in duck(root, sql).itertuples(index=False):
            assert all(stored[market, output] == n for output in outputs), (outputs, market)
    path = listed.set_index(["marketplace_id", "output"])["path"][7, "genre_sizes"]
    (file,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    lines = open(f"{path}/{file}", encoding="utf-8").read().splitlines()
    assert lines[0] == "segment_id,customers,fraction" and lines[1:] == sorted(lines[1:], key=lambda line: int(line.split(",")[0]))


@pytest.fixture
def quick_outputs(monkeypatch):
    """Outputs that only count each market's profiles, in place of the reports."""

    def outputs(run, end, out_dir):
        rows = run.raw_profiles.where("customer_id is not null").groupBy(*GROUP_KEYS).agg(F.count("*").alias("customer_id"))
        return {name: rows.select("*", *(F.lit(name).alias(c) for c in refresh.REPORTS.get(name, ()))) for name in refresh.OUTPUTS}

    monkeypatch.setattr(refresh, "refresh_outputs", outputs)
    monkeypatch.setattr(refresh, "summary_of", lambda run: run.raw_profiles.groupBy(*GROUP_KEYS).agg(*(F.count("*").alias(c) for c in refresh.COUNTS)))


def listing(spark, out):
    return sorted(tuple(r) for r in refresh.outputs_manifest(spark, out).collect())


def test_stopped_refresh_goes_on_and_late_rows_renew_two_quarters(spark, data_dir, scratch, monkeypatch, quick_outputs):
    root, out = small_root(spark, data_dir, f"{scratch}/refresh-root"), f"{scratch}/refresh-stopped"
    write = refresh.write_output

    def stops_in_june(df, out_dir, output, name):
        if name.startswith("202506") and output == "dashboard":
            raise OSError("stopped for the test")
        write(df, out_dir, output, name)

    monkeypatch.setattr(refresh, "write_output", stops_in_june)
    with pytest.raises(OSError):
        refresh.refresh(spark, root, out)
    first = listing(spark, out)
    assert {r[1] for r in first} == {MARCH}
    monkeypatch.setattr(refresh, "write_output", write)
    refresh.refresh(spark, root, out)
    whole = listing(spark, out)
    assert len(whole) == 13 * 20 and set(first) < set(whole)
    refresh.refresh(spark, root, f"{scratch}/refresh-at-once")
    assert [(*r[:3], r[4]) for r in listing(spark, f"{scratch}/refresh-at-once")] == [(*r[:3], r[4]) for r in whole]
    refresh.refresh(spark, root, out)
    assert listing(spark, out) == whole
    # All rows of one market-quarter lose their customer: its outputs become empty.
    gone = (F.col("marketplace_id") == 31) & (F.col("period_end") == F.lit(JUNE))
    small_root(spark, data_dir, root, lambda p: p.withColumn("customer_id", F.when(~gone, F.col("customer_id"))))
    refresh.refresh(spark, root, out)
    now = listing(spark, out)
    assert {r[:2] for r in set(now) - set(whole)} == {(31, JUNE), (31, SEPTEMBER)} and len(now) == len(whole)
    assert {r[4] for r in now if r[:2] == (31, JUNE)} == {0}


def test_corrections_turn_published_labels_into_new_ones(spark, data_dir, scratch):
    root, store = os.path.join(data_dir, "sf0.01"), f"{scratch}/restated"
    got = restatements.restate_late_profiles(spark, root, store=store).toPandas()
    on_time = "FROM (SELECT * FROM viewer_profiles WHERE loaded_at < (period_end + INTERVAL 7 DAY)::TIMESTAMP AT TIME ZONE 'UTC')"
    labels = list(restatements.LABELS)
    runs = [duck(root, sql).rename(columns={"profile_end": "period_end"}).set_index(KEY)[labels] for sql in (
        reference_sql.SCORE_CUSTOMERS_SQL.replace("FROM viewer_profiles", on_time), reference_sql.SCORE_CUSTOMERS_SQL)]
    before, after = ({k: tuple(v) for k, v in zip(r.index, r.itertuples(index=False))} for r in runs)
    want = {k: (before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert len(want) > 10 and len(got) == len(want)
    for r in got.itertuples():
        old, new = want[r.marketplace_id, r.period_end, r.customer_id]
        assert r.change == ("added" if old is None else "removed" if new is None else "changed")
        assert old is None or old == tuple(getattr(r, f"old_{c}") for c in labels)
        assert new is None or new == tuple(getattr(r, c) for c in labels)
    assert restatements.restate(spark, root, tb.read_table(spark, root, tb.PROFILES), store) is None


def test_added_quarters_equal_a_rebuilt_history(spark, scratch):
    draw = np.random.default_rng(4)
    ends = [dt.date(2024, 12, 31), MARCH, JUNE, SEPTEMBER]
    rows = [(e, 7, "genre", c, int(draw.integers(1, 3))) for c in range(80) for e in ends if draw.random() < 0.8]
    labels = spark.createDataFrame(rows, "period_end date, marketplace_id int, axis string, customer_id long, segment int")
    path = f"{scratch}/history"
    history.write_history(labels.where(F.col("period_end") < F.lit(MARCH)), path)
    for end in (MARCH, JUNE, JUNE, SEPTEMBER):
        history.add_quarter(labels, path, end)
    stored = sorted(tuple(r) for r in history.read_history(spark, path, SEPTEMBER).drop("is_current").collect())
    assert stored == sorted(tuple(r) for r in hi.stays(labels).collect()) and sum(r[6] for r in stored) == len(rows)


def test_published_files_come_back_exactly(spark, scratch):
    # Made-up titles that a careless file would change.
    texts = [None, "", " x ", 'say "hi", you', "two\r\nlines\n", "ü漢", "\\", "a,b"]
    rows = [(7, MARCH, n % 3 or None, text) for n, text in enumerate(texts)]
    report = spark.createDataFrame(rows, "market int, quarter date, segment int, title string").repartition(3)
    groups = spark.createDataFrame([(7, MARCH), (12, MARCH)], "market int, quarter date")
    path = f"{scratch}/published"
    for part in (report, report.where("title is null"), report):
        publishing.publish(part, groups, path, ("segment", "title"))
        got = publishing.read_published(spark, path, part).orderBy("line").collect()
        want = sorted(((r.segment, r.title) for r in part.collect()), key=lambda r: tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in r))
        assert [(r.line, r.segment, r.title) for r in got] == [(n, *r) for n, r in enumerate(want, 1)]
    folder = f"{path}/market=12/quarter={MARCH}"
    (file,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert open(f"{folder}/{file}", encoding="utf-8").read() == "segment,title\n"


def same(a, b):
    return a.select(*b.columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(*b.columns)).isEmpty()


def test_jobs_store_what_they_return(spark, data_dir, scratch):
    root, out = os.path.join(data_dir, "sf0.001"), f"{scratch}/stored"
    assigned = scoring.score_customers(spark, root, f"{out}/scores")
    assert same(spark.read.parquet(f"{out}/scores/assignments"), assigned)
    scores = [spark.read.parquet(f"{out}/scores/{axis}_scores").withColumn("axis", F.lit(axis)) for axis in ("genre", "habit")]
    assert scores[0].union(scores[1]).count() == scoring.segment_scores(spark, root, f"{out}/scores").count()

    labels = reports.quartile_report(spark, root, f"{out}/labels")
    assert same(spark.read.parquet(f"{out}/labels/labels"), labels)
    files = spark.read.schema(labels.schema).csv(f"{out}/labels/labels_csv", recursiveFileLookup=True)
    assert same(files, labels) and len(files.inputFiles()) == labels.select(*GROUP_KEYS).distinct().count()

    dashboard = reports.dashboard_report(spark, root, f"{out}/dashboard")
    titles.top_titles_report(spark, os.path.join(data_dir, "sf0.001"), 5, 3, f"{out}/titles")
    for name, rows in (("dashboard", dashboard.count()), ("titles", None)):
        stored = spark.read.csv(f"{out}/{name}", header=True)
        quarters = stored.select(*GROUP_KEYS).distinct().count()
        assert len(stored.inputFiles()) == quarters and stored.count() == (rows or stored.count()) > 0


def test_profile_store_sets_conflicts_aside(spark, data_dir, scratch):
    root, out = os.path.join(data_dir, "odd"), f"{scratch}/profiles"
    current = prepare.ingest_profiles(spark, root, out)
    conflicts = spark.read.parquet(f"{out}/conflicts")
    kept, aside, keyless = (df.select(*KEY).distinct() for df in (current, conflicts, spark.read.parquet(f"{out}/quarantine")))
    assert kept.intersect(aside).isEmpty() and same(kept.union(aside).union(keyless), tb.read_table(spark, root, tb.PROFILES).select(*KEY).distinct())
