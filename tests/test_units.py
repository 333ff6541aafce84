"""Hand-computed cases for each rule, on small frames built here."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from segscope.functions import quantiles as qt
from segscope.functions.dates import previous_period_end, refresh_window_columns
from segscope.operators import clustering as cl
from segscope.operators import features as feat
from segscope.operators import reports as rep
from segscope.operators import scoring as sc
from segscope.operators import titles as ti
from segscope.operators import transitions as tr
from segscope.operators import versions as vs
from segscope.operators.ingest import current_profiles, dedupe_views
from segscope.sources.delimited import read_delimited, write_single_csv
from segscope.spec import Axis

XY = Axis("xy", ("x", "y"), "segment_xy_id", "xy_quartile")


def centroids(spark, rows):
    return spark.createDataFrame([(1, cid, float(x), float(y)) for cid, x, y in rows],
                                 "marketplace_id int, cluster_id int, x double, y double")


def points(spark, rows):
    return spark.createDataFrame(
        [(1, dt.date(2025, 3, 31), i, 1, float(x), float(y)) for i, x, y in rows],
        "marketplace_id int, period_end date, customer_id long, is_high_streamer int, x double, y double",
    )


def scores_of(spark, pts, cents, link="inverse"):
    return sc.score_axis(points(spark, pts), centroids(spark, cents), XY, link).orderBy("customer_id", "cluster_id")


def test_distances_and_links(spark):
    cents = [(1, 3, 4), (2, 6, 8), (3, 12, 16)]
    rows = scores_of(spark, [(0, 0, 0)], cents).collect()
    assert [r.distance for r in rows] == [5.0, 10.0, 20.0]
    assert [r.probability for r in rows] == pytest.approx([4 / 7, 2 / 7, 1 / 7])
    sq = scores_of(spark, [(0, 0, 0)], cents, "inverse_square").collect()
    assert [r.probability for r in sq] == pytest.approx([16 / 21, 4 / 21, 1 / 21])
    rt = scores_of(spark, [(0, 0, 0)], cents, "inverse_sqrt").collect()
    assert [r.probability for r in rt] == pytest.approx([0.453082, 0.320377, 0.226541], abs=1e-6)


def test_zero_distance_takes_all_probability(spark):
    rows = scores_of(spark, [(0, 3, 4)], [(1, 3, 4), (2, 6, 8), (3, 12, 16)]).collect()
    assert [r.distance for r in rows] == [0.0, 5.0, 15.0]
    assert [r.probability for r in rows] == [1.0, 0.0, 0.0]


def test_nearest_tie_goes_to_smallest_id(spark):
    rows = scores_of(spark, [(0, 0, 0)], [(2, 1, 0), (1, 0, 1)]).where("is_nearest").collect()
    assert [r.cluster_id for r in rows] == [1]


def test_unknown_link_is_rejected():
    with pytest.raises(ValueError):
        sc.link_function("cosine")


def test_centroid_separation(spark):
    pairs = cl.centroid_pairs(centroids(spark, [(1, 3, 4), (2, 6, 8), (3, 12, 16)]), ("x", "y"))
    row = cl.separation(pairs).collect()[0]
    assert (row.pairs, row.min_distance, row.max_distance, row.mean_distance) == (3, 5.0, 15.0, 10.0)


def test_outlier_limits_are_strict(spark):
    df = spark.createDataFrame([(599.9, 1), (600.0, 1), (None, 1), (float("nan"), 1)],
                               "minutes_per_day double, titles_viewed int")
    assert [r.minutes_per_day for r in feat.drop_outliers(df).collect()] == [599.9]


def test_rescale_uses_high_cohort_range(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2025, 3, 31), 10.0, 1), (1, dt.date(2025, 3, 31), 20.0, 1),
         (1, dt.date(2025, 3, 31), 30.0, 1), (1, dt.date(2025, 3, 31), 5.0, 0)],
        "marketplace_id int, period_end date, v double, is_high_streamer int",
    )
    ranges = feat.cohort_ranges(df, ["v"])
    from segscope.functions.numeric import rescale

    out = df.join(ranges, ["marketplace_id", "period_end"]).select(rescale("v", "v__lo", "v__hi").alias("r"))
    assert sorted(r.r for r in out.collect()) == [-25.0, 0.0, 50.0, 100.0]


def _buckets(spark, values):
    own = spark.createDataFrame(
        [(1, dt.date(2025, 3, 31), i, "genre", 1, 1, float(v)) for i, v in enumerate(values)],
        "marketplace_id int, period_end date, customer_id long, axis string, segment_id int, "
        "is_high_streamer int, p double",
    )
    summary = rep.five_number_summary(own)
    return [r.quartile for r in rep.typicality(own, summary).orderBy("p").collect()]


def test_typicality_quartiles(spark):
    assert _buckets(spark, range(1, 8)) == [1, 2, 2, 2, 3, 3, 4]
    assert _buckets(spark, range(1, 5)) == [2, 2, 3, 4]
    assert _buckets(spark, [0.4]) == [2]
    assert _buckets(spark, [0.3, 0.3, 0.3]) == [2, 2, 2]


def test_profile_means_are_means_of_ratios(spark):
    labels = spark.createDataFrame([(1, dt.date(2025, 3, 31), 1, 7), (1, dt.date(2025, 3, 31), 2, 7)],
                                   "marketplace_id int, period_end date, customer_id long, segment_genre_id int")
    profiles = spark.createDataFrame(
        [(1, dt.date(2025, 3, 31), 1, 10.0, 1, 5, 10.0, 1.0), (1, dt.date(2025, 3, 31), 2, 100.0, 1, 5, 10.0, 90.0)],
        "marketplace_id int, period_end date, customer_id long, minutes_viewed double, titles_viewed int, "
        "distinct_streaming_days int, days_since_first_stream double, minutes_tv double",
    )
    joined = rep.with_profile_metrics(labels, profiles, ("minutes_tv",))
    means = rep.segment_means(joined, metrics=("minutes_tv",)).where("segment_genre_id = 7").collect()
    assert means[0]["mean"] == pytest.approx(0.5)


def test_transition_probabilities(spark):
    schema = "period_end date, marketplace_id int, axis string, customer_id long, segment string"
    prev = spark.createDataFrame([(None, 1, "g", 1, "A"), (None, 1, "g", 2, "A"), (None, 1, "g", 3, "B")], schema)
    curr = spark.createDataFrame([(None, 1, "g", 1, "A"), (None, 1, "g", 3, "A"), (None, 1, "g", 4, "B")], schema)
    probs = tr.transition_probabilities(tr.transition_counts(tr.align(prev, curr)))
    got = {(r.prev_segment, r.curr_segment): r.probability for r in probs.collect()}
    assert got == {("A", "A"): 0.5, ("A", None): 0.5, ("B", "A"): 1.0, (None, "B"): 1.0}
    matrix = {r.prev_label: r.cells for r in tr.transition_matrix(probs).collect()}
    assert matrix["A"] == {"A": 0.5, "churned": 0.5} and matrix["new"] == {"B": 1.0}


def _views(spark, audiences):
    rows = []
    for t, n in audiences:
        rows += [(c, "Movie", t, "g", t, 60.0, 1, dt.date(2025, 3, 31), 7) for c in range(n)]
    return spark.createDataFrame(
        rows, "customer_id long, content_type string, tconst string, gti string, title string, "
        "seconds_viewed double, marketplace_id int, period_end date, segment_genre_id int")


def test_audience_limit_is_strict(spark):
    stats = ti.title_stats(_views(spark, [("a", 1000), ("b", 1001)]), 1000)
    assert [r.tconst for r in stats.collect()] == ["b"]


def test_top_titles_keep_either_ranking(spark):
    stats = spark.createDataFrame(
        [(1, dt.date(2025, 3, 31), 7, "Movie", t, t, "g", h, v) for t, h, v in [("a", 9.0, 1), ("b", 1.0, 9), ("c", 5.0, 5)]],
        "marketplace_id int, period_end date, segment_genre_id int, content_type string, tconst string, "
        "title string, gti string, hours_viewed double, customers_viewed long")
    top = ti.top_titles(ti.rank_titles(stats), 1)
    assert sorted(r.tconst for r in top.collect()) == ["a", "b"]


@pytest.mark.parametrize(
    "end,start,prev_start,prev_end",
    [
        ("2020-03-31", "2017-04-01", "2017-01-01", "2019-12-31"),
        ("2020-02-29", "2017-03-01", "2016-12-01", "2019-11-30"),
        ("2020-06-30", "2017-07-01", "2017-04-01", "2020-03-31"),
    ],
)
def test_refresh_windows(spark, end, start, prev_start, prev_end):
    d = dt.date.fromisoformat
    row = spark.createDataFrame([(d(end),)], "e date").select(*refresh_window_columns(F.col("e"))).collect()[0]
    assert (row.period_start, row.prev_period_start, row.prev_period_end) == (d(start), d(prev_start), d(prev_end))
    assert previous_period_end(d(end)) == d(prev_end)


def test_positional_reader_nulls_bad_fields(spark, scratch):
    path = os.path.join(scratch, "positional.tsv")
    with open(path, "w") as fh:
        fh.write("x\t3\n4\tzz\n5\n")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType())])
    rows = [tuple(r) for r in read_delimited(spark, path, schema, sep="\t").collect()]
    assert rows == [(None, 3.0), (4, None), (5, None)]
    with pytest.raises(ValueError):
        read_delimited(spark, os.path.join(scratch, "missing.tsv"), schema)


def test_restore_removes_every_marker(spark):
    # A made-up store listing: one key's history, a repeated page row, and a key differing in case.
    ts = dt.datetime
    rows = [
        ("b", "segments/labels/k", "v1", False, False, ts(2024, 1, 1), 10, "e1"),
        ("b", "segments/labels/k", "m1", True, False, ts(2024, 1, 2), None, None),
        ("b", "segments/labels/k", "v2", False, False, ts(2024, 1, 3), 20, "e2"),
        ("b", "segments/labels/k", "m2", True, True, ts(2024, 1, 4), None, None),
        ("b", "segments/labels/k", "m2", True, True, ts(2024, 1, 4), None, None),
        ("b", "Segments/labels/k", "x1", True, True, ts(2024, 1, 4), None, None),
    ]
    listing = spark.createDataFrame(
        rows, "bucket string, object_key string, version_id string, is_delete_marker boolean, is_latest boolean, "
        "last_modified timestamp, size_bytes long, etag string")
    entries = vs.distinct_entries(vs.under_prefix(listing, "b", "segments/labels/"))
    assert sorted(r.version_id for r in vs.restore_plan(entries).collect()) == ["m1", "m2"]
    out = vs.restore_result(entries).collect()
    assert [(r.object_key, r.markers_removed, r.restored_version_id) for r in out] == [("segments/labels/k", 2, "v2")]


def test_current_profiles_rules(spark):
    # Made-up deliveries: a re-delivery, an exact repeat, a conflict and a keyless row.
    t1, t2 = dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1)
    rows = [
        (1, 10.0, " us", t1), (1, 11.0, "US", t2),
        (2, float("nan"), "us", t1), (2, float("nan"), "us", t1),
        (3, 1.0, "us", t2), (3, 2.0, "us", t2),
        (None, 5.0, "us", t1),
    ]
    raw = spark.createDataFrame(
        [(7, dt.date(2025, 3, 31), c, m, cc, t) for c, m, cc, t in rows],
        "marketplace_id int, period_end date, customer_id long, minutes_viewed double, country_code string, "
        "loaded_at timestamp")
    got = {r.customer_id: (r.minutes_viewed, r.country_code) for r in current_profiles(raw).collect()}
    assert set(got) == {1, 2} and got[1] == (11.0, "US") and math.isnan(got[2][0])


def test_view_copies_keep_first_delivery(spark):
    # Made-up deliveries: a late copy, a revised row and a keyless row.
    t1, t2 = dt.datetime(2025, 4, 1), dt.datetime(2025, 6, 1)
    views = spark.createDataFrame(
        [(1, "a", 60.0, t2), (1, "a", 60.0, t1), (1, "a", 61.0, t2), (None, "a", 60.0, t1)],
        "customer_id long, tconst string, seconds_viewed double, loaded_at timestamp")
    rows = sorted((r.seconds_viewed, r.loaded_at) for r in dedupe_views(views).collect())
    assert rows == [(60.0, t1), (61.0, t2)]


def test_exact_quantiles_match_numpy_and_ignore_partitioning(spark):
    rng = np.random.default_rng(7)
    vals = [("hot", float(v)) for v in rng.integers(0, 50, 3000)] + [("cold", float(v)) for v in rng.normal(size=37)]
    vals += [("hot", float("nan")), ("cold", None)]
    df = spark.createDataFrame(vals, "g string, v double")
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    results = []
    # In-task path, distributed rank on two partitionings, and a mix of both.
    for parts, limit in ((None, 10**6), (3, 0), (16, 0), (5, 100)):
        out = qt.exact_quantiles_long(df, ["g"], ["v"], probs, num_partitions=parts, in_task_limit=limit).collect()
        results.append({r.g: (r.n, r.q1, r.q2, r.q3) for r in out})
    assert all(r == results[0] for r in results)
    for g in ("hot", "cold"):
        xs = np.sort([v for k, v in vals if k == g and v is not None and not math.isnan(v)])
        want = tuple(xs[math.ceil(p * len(xs)) - 1] for p in (0.25, 0.5, 0.75))
        assert results[0][g] == (len(xs), *want)


def test_approximate_quantiles_stay_within_rank_bound(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(size=20000)
    df = spark.createDataFrame([(1, float(v)) for v in xs], "g int, v double")
    row = qt.approx_quantiles(df, ["g"], "v", {"m": 0.5}).collect()[0]
    rank = int(np.searchsorted(np.sort(xs), row.m, side="right"))
    assert abs(rank - math.ceil(0.5 * len(xs))) <= 0.001 * len(xs) + 1


def test_silhouette_matches_pairwise(spark):
    rng = np.random.default_rng(11)
    pts = [(i, int(i % 3), float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(60, 2)) + 0.0)]
    pts = [(i, c, x + 3 * c, y) for i, c, x, y in pts]
    df = spark.createDataFrame([(1, i, c, x, y) for i, c, x, y in pts], "g int, id long, c int, x double, y double")
    got = cl.silhouette(df, ("x", "y"), ["g"], "c", ["id"]).collect()[0].silhouette
    arr = np.array([[x, y] for _, _, x, y in pts])
    lab = np.array([c for _, c, _, _ in pts])
    d = ((arr[:, None, :] - arr[None, :, :]) ** 2).sum(2)
    s = []
    for i in range(len(arr)):
        own = (lab == lab[i]) & (np.arange(len(arr)) != i)
        a = d[i, own].mean()
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append(0.0 if a == b else (b - a) / max(a, b))
    assert got == pytest.approx(np.mean(s), rel=1e-9)


def test_single_file_export_replaces_and_cleans(spark, scratch):
    folder = os.path.join(scratch, "export")
    target = os.path.join(folder, "one.csv")
    df = spark.range(50).repartition(4).selectExpr("id", "id * 2 AS twice")
    for _ in range(2):
        write_single_csv(df, target)
    assert os.listdir(folder) == ["one.csv"] or sorted(os.listdir(folder)) == [".one.csv.crc", "one.csv"]
    with open(target) as fh:
        assert len(fh.read().strip().splitlines()) == 50


def test_profile_merges_are_order_independent_and_rerun_safe(spark, scratch, data_dir):
    from segscope.plans import ingest as ig
    from segscope.sources import tables as tb

    raw = tb.read_table(spark, os.path.join(data_dir, "sf0.001"), tb.PROFILES)
    early = raw.where(F.col("loaded_at") < F.lit(dt.datetime(2025, 8, 1)))
    late = raw.where(F.col("loaded_at") >= F.lit(dt.datetime(2025, 8, 1)))
    results = []
    for name, order in (("forward", [early, late, late]), ("backward", [late, early])):
        folder = os.path.join(scratch, f"profile_store_{name}")
        for i, part in enumerate(order):
            ig.ingest_profile_batch(spark, part, folder, f"b{i}")
        results.append(sorted(map(tuple, ig.read_current_profiles(spark, folder).select(
            "marketplace_id", "period_end", "customer_id", "minutes_viewed", "country_code").collect()),
            key=str))
    expected = sorted(map(tuple, current_profiles(raw).select(
        "marketplace_id", "period_end", "customer_id", "minutes_viewed", "country_code").collect()), key=str)
    assert len(expected) > 0
    assert [str(r) for r in results[0]] == [str(r) for r in expected]
    assert [str(r) for r in results[1]] == [str(r) for r in expected]


def test_view_merges_are_rerun_safe(spark, scratch, data_dir):
    from segscope.plans import ingest as ig
    from segscope.sources import tables as tb

    raw = tb.read_table(spark, os.path.join(data_dir, "sf0.001"), tb.VIEWS)
    folder = os.path.join(scratch, "view_store")
    for i in range(2):
        ig.ingest_view_batch(spark, raw, folder, f"b{i}")
    assert ig.read_views(spark, folder).count() == dedupe_views(raw).count()


def test_snapshot_table_upsert_and_partition_read(spark, scratch):
    from segscope.plans import exports as ex
    from segscope.spec import SNAPSHOT_SCHEMA

    # Made-up snapshot rows for two quarters of one market.
    q1, q2 = dt.date(2025, 3, 31), dt.date(2025, 6, 30)
    rows = [(7, "US", i, 701, 751, 1, 2, 3, q) for i, q in ((1, q1), (2, q1), (3, q2))]
    first = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    table = os.path.join(scratch, "label_history_table")
    ex.upsert_label_history(first, table)
    replacement = spark.createDataFrame([(7, "US", 9, 702, 752, 0, 1, 1, q2)], SNAPSHOT_SCHEMA)
    for _ in range(2):
        ex.upsert_label_history(replacement, table)
    stored = ex.read_label_history(spark, table)
    assert sorted(r.customer_id for r in stored.collect()) == [1, 2, 9]
    part = ex.read_snapshot(spark, table, 7, "2025-03-31")
    assert sorted(r.customer_id for r in part.collect()) == [1, 2]
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
