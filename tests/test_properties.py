"""Laws the jobs must keep, checked on the stored tables."""

import pytest
from pyspark.sql import functions as F

from oracle import data_root
from segscope.plans import prepare, scoring, transitions
from segscope.plans.context import SegmentationRun
from segscope.spec import CUSTOMER_KEY


@pytest.fixture(scope="module")
def run(spark):
    return SegmentationRun(spark, data_root("sf0.01"))


def test_probabilities_sum_to_one_and_label_is_most_probable(run):
    for axis, scores in run.scores.items():
        per_row = scores.groupBy(*CUSTOMER_KEY).agg(
            F.sum("probability").alias("total"),
            F.max("probability").alias("top"),
            F.max(F.when(F.col("is_nearest"), F.col("probability"))).alias("label_p"),
        )
        bad = per_row.where((F.abs(F.col("total") - 1) > 1e-9) | (F.col("label_p") < F.col("top") - 1e-12))
        assert bad.count() == 0, axis


def test_transition_rows_sum_to_one(spark):
    probs = transitions.transition_report(spark, data_root("sf0.01"))
    sums = probs.groupBy("marketplace_id", "axis", "prev_segment").agg(F.sum("probability").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_scaled_high_cohort_spans_0_to_100(spark):
    scaled = prepare.rescale_features(spark, data_root("sf0.01")).where("is_high_streamer = 1")
    ranges = scaled.groupBy("marketplace_id", "period_end").agg(
        F.min("minutes_viewed").alias("lo"), F.max("minutes_viewed").alias("hi")
    ).collect()
    assert ranges and all(r.lo == pytest.approx(0.0, abs=1e-9) and r.hi == pytest.approx(100.0) for r in ranges)


def test_segment_fractions_sum_to_one(spark):
    sizes = scoring.segment_sizes(spark, data_root("sf0.01"))
    sums = sizes.groupBy("marketplace_id", "period_end", "axis").agg(F.sum("fraction").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_scoring_plan_has_no_python_or_cartesian_product(run):
    plan = run.scores["genre"]._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_adds_no_shuffle_after_ingest(run):
    plan = run.assigned._jdf.queryExecution().optimizedPlan().toString()
    executed = run.assigned._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in executed.splitlines() if "Exchange hashpartitioning" in line]
    # The only hash shuffle is the one that groups deliveries by customer key.
    assert shuffles and all("customer_id" in line for line in shuffles), plan


def _within_rank_bound(values, got, q):
    xs = sorted(values)
    n = len(xs)
    target = max(1, -(-int(q * 1000000) * n // 1000000))
    lo = sum(1 for x in xs if x < got) + 1
    hi = sum(1 for x in xs if x <= got)
    slack = 0.001 * n + 1
    return got in xs and (lo - slack <= target <= hi + slack)


def test_approximate_summary_keeps_rank_bound(spark, run):
    from segscope.plans import reports

    own = {}
    for r in run.own.collect():
        own.setdefault((r.marketplace_id, r.period_end, r.axis, r.segment_id, r.is_high_streamer), []).append(r.p)
    approx = reports.five_number_summary_approx(spark, data_root("sf0.01")).collect()
    assert approx
    for r in approx:
        values = own[(r.marketplace_id, r.period_end, r.axis, r.segment_id, r.is_high_streamer)]
        assert r.customers == len(values) and r.p_min == min(values) and r.p_max == max(values)
        for name, q in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert _within_rank_bound(values, r[name], q), (name, r)


def test_approximate_medians_keep_rank_bound(spark):
    from segscope.operators import features as feat
    from segscope.plans.prepare import profile_medians_approx

    run = SegmentationRun(spark, data_root("sf0.01"))
    values = {}
    for r in run.current.select("marketplace_id", "period_end", "minutes_viewed").collect():
        if r.minutes_viewed is not None and r.minutes_viewed == r.minutes_viewed:
            values.setdefault((r.marketplace_id, r.period_end), []).append(r.minutes_viewed)
    rows = profile_medians_approx(spark, data_root("sf0.01")).collect()
    assert rows and all(_within_rank_bound(values[(r.marketplace_id, r.period_end)], r.median_minutes, 0.5) for r in rows)
