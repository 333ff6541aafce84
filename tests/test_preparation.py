"""Prepared values of a few profiles whose results are worked out by hand."""

import datetime as dt
import math

import pytest

from segscope.plans import prepare
from segscope.sources.tables import PROFILES, table_path
from segscope.spec import PROFILE_SCHEMA

EARLY, LATE = dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up profiles: one delivered twice, one at the limit of titles, one at that of minutes per day."""
    folder = str(tmp_path_factory.mktemp("profiles"))
    own = [
        (1, 1.0, 1, 5, 1.0, EARLY), (1, 100.0, 10, 10, 50.0, LATE), (2, 200.0, 1000, 5, 10.0, EARLY),
        (3, 400.0, 30, 20, 600.0, EARLY), (4, 50.0, 40, 4, 5.0, EARLY), (None, 9.0, 9, 9, 9.0, EARLY),
    ]
    rows = []
    for customer, minutes, titles, days, daily, loaded in own:
        values = {"customer_id": customer, "encrypted_customer_id": "x", "minutes_viewed": minutes, "titles_viewed": titles,
                  "distinct_streaming_days": days, "minutes_per_day": daily, "days_since_first_stream": 20.0}
        rows.append((*(values.get(name, 5.0) for name in PROFILE_SCHEMA.names), 7, "US", dt.date(2025, 3, 31), loaded))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in PROFILE_SCHEMA]
    schema = ", ".join([*types, "marketplace_id int", "country_code string", "period_end date", "loaded_at timestamp"])
    spark.createDataFrame(rows, schema).write.parquet(table_path(folder, PROFILES))
    return folder


def test_active_day_rate(spark, root):
    rates = {r.customer_id: r.days_active_rate for r in prepare.active_day_rate(spark, root).collect()}
    assert rates == {1: 0.5, 2: 0.25, 3: 1.0, 4: 0.2}


def test_outliers_are_dropped(spark, root):
    kept = prepare.drop_outliers(spark, root).collect()
    assert sorted((r.customer_id, r.minutes_per_day, r.titles_viewed) for r in kept) == [(1, 50.0, 10), (4, 5.0, 40)]


def test_log_features(spark, root):
    logs = {r.customer_id: (r.log_minutes_viewed, r.log_days_active_rate) for r in prepare.log_features(spark, root).collect()}
    assert logs.keys() == {1, 4}
    assert logs[1] == pytest.approx((math.log(100.001), math.log(0.501)))


def test_column_stats(spark, root):
    stats = {r.column_name: (r.n, r.mean, r.min, r.max) for r in prepare.profile_column_stats(spark, root).collect()}
    assert len(stats) == len(PROFILE_SCHEMA) - 2
    assert stats["minutes_viewed"] == (4, 187.5, 50.0, 400.0) and stats["comedy"] == (4, 5.0, 5.0, 5.0)


def test_medians(spark, root):
    (row,) = prepare.profile_medians(spark, root).collect()
    assert tuple(row)[2:] == (4, 100.0, 4, 30)


def test_approximate_medians_of_few_rows_are_exact(spark, root):
    (row,) = prepare.profile_medians_approx(spark, root).collect()
    assert tuple(row)[2:] == (4, 100.0, 4, 30)


def test_shares_are_percent_of_minutes(spark, root):
    shares = {r.customer_id: (r.comedy, r.minutes_tv) for r in prepare.share_of_minutes(spark, root).collect()}
    assert shares == {1: (5.0, 5.0), 4: (10.0, 10.0)}
