"""Resumable price fetching, against recorded exchanges and against a made-up API."""

import pytest

from gridledger.plans.price_fetch import price_fetch_job, run_price_fetch
from gridledger.plans.reference_sql import reference_sql
from gridledger.sources.price_api import live_calls
from tests.compare import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(price_fetch_job(spark, folder), folder, reference_sql("price_fetch_job"))


def test_open_requests_resume_on_the_next_run(spark, tmp_path):
    plan = spark.sql("SELECT id AS plant_id, DATE'2024-01-01' AS start_date, DATE'2024-02-01' AS end_date, "
                     "concat('NODE', id) AS location_ids FROM range(2)")
    # Made-up API: the second node fails until the service is back.
    broken = live_calls(lambda start, end, node: (200, "{}") if node == "NODE0" else (503, ""), callers=2)
    mended = live_calls(lambda start, end, node: (200, "{}"), callers=2)
    landed = run_price_fetch(spark, plan, broken, str(tmp_path), 1)
    assert spark.read.parquet(str(tmp_path / "open_requests_1")).select("plant_id", "attempt").collect() == [(1, 4)]
    landed = run_price_fetch(spark, plan, mended, str(tmp_path), 2, landed)
    got = sorted(tuple(r) for r in landed.select("plant_id", "attempt", "run", "status_code").collect())
    assert got == [(0, 1, 1, 200), (1, 1, 1, 503), (1, 2, 1, 503), (1, 3, 1, 503), (1, 4, 2, 200)]
    assert spark.read.parquet(str(tmp_path / "open_requests_2")).count() == 0
