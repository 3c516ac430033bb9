import pytest

from gridledger.plans import curves
from gridledger.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

QUERIES = ["curve_points", "power_curves", "gas_curves", "curve_history_panel"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(curves, name)(spark, sf001)
    assert_same_rows(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_odd_tables(spark, odd_dir, name):
    df = getattr(curves, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, reference_sql(name))
