import pytest

from gridledger.plans import feed
from gridledger.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

QUERIES = ["forward_strip", "model_feed", "carry_expired_prompt", "roll_prompt", "benchmark_expiry", "prompt_month_series",
           "daily_curve_report"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(feed, name)(spark, sf001)
    assert_same_rows(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_odd_tables(spark, odd_dir, name):
    df = getattr(feed, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, reference_sql(name))
