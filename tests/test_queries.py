"""Jobs compared with the reference SQL in DuckDB over the stored tables."""

import pytest

from oracle import assert_same_rows, data_root, duck
from segscope.plans import (
    reference_sql,
    titles,
)


@pytest.mark.parametrize("name", ["title_stats", "title_ranks", "top_titles_report"])
def test_title_reports_at_low_audience_limit(spark, name):
    root = data_root("sf0.01")
    sql = getattr(reference_sql, name.upper() + "_SQL").replace("customers_viewed > 1000", "customers_viewed > 5")
    sql = sql.replace("rank_by_hours <= 100 OR rank_by_customers <= 100", "rank_by_hours <= 3 OR rank_by_customers <= 3")
    fn = getattr(titles, name)
    got = fn(spark, root, min_audience=5, n=3) if name == "top_titles_report" else fn(spark, root, min_audience=5)
    expected = duck(root, sql)
    assert len(expected) > 0
    assert_same_rows(got, expected)
