"""Price backfill against a fake in-process API built from invented answers and the sample responses."""

import os
import tempfile

from pyspark.sql import functions as F

from gridledger.plans.inputs import Inputs
from gridledger.plans.jobs import run_price_backfill
from gridledger.plans.reference_sql import reference_sql
from gridledger.sources.price_api import fetch_responses, request_chunks
from tests.compare import assert_same_rows


def test_request_chunks_cover_range_once(spark):
    plan = spark.createDataFrame([("A,B",)], "location_ids string").select(
        F.lit("2023-03-01").cast("date").alias("start_date"), F.lit("2023-04-01").cast("date").alias("end_date"),
        "location_ids")
    chunks = sorted((r.start_date, r.end_date) for r in request_chunks(plan, 10).collect())
    assert chunks == [("2023-03-01", "2023-03-10"), ("2023-03-11", "2023-03-20"), ("2023-03-21", "2023-03-30"),
                      ("2023-03-31", "2023-04-01")]


def test_fetch_with_retries_then_backfill_equals_landed_table(spark, sf0001):
    responses = Inputs(spark, sf0001).responses
    ok = {(r.start_date, r.end_date, r.location_ids): r.body
          for r in responses.where("status_code = 200").select("start_date", "end_date", "location_ids", "body").collect()}
    first = sorted(ok)[0]

    def fake_fetch(start, end, locations):
        # Invented behaviour: one request is rate-limited on every first attempt of a task.
        if (start, end, locations) == first and not os.environ.get("GRIDLEDGER_FAKE_SEEN"):
            os.environ["GRIDLEDGER_FAKE_SEEN"] = "1"
            return 429, '{"error": "too many requests"}'
        return 200, ok[(start, end, locations)]

    requests = spark.createDataFrame(list(ok), "start_date string, end_date string, location_ids string")
    fetched = fetch_responses(requests, fake_fetch, max_attempts=3, callers=2).cache()
    assert fetched.where("status_code = 200").count() == len(ok)
    assert fetched.select("response_id").distinct().count() == fetched.count()
    out = tempfile.mkdtemp(prefix="gridledger-test-")
    hourly = run_price_backfill(spark, fetched, out)
    assert_same_rows(hourly, sf0001, reference_sql("price_backfill_job"))


def test_planned_fetch_backfill_equals_backfill_of_the_landed_table(spark, sf0001):
    from gridledger.plans.jobs import run_price_fetch_backfill

    i = Inputs(spark, sf0001)

    def key(start, end, locations):
        return start, end, ",".join(sorted(x.strip() for x in locations.split(",")))

    answers = {key(r.start_date, r.end_date, r.location_ids): r.body
               for r in i.responses.where("status_code = 200").collect()}

    def fake_api(start, end, locations):
        # Invented API: answers from recorded bodies, 404 for anything it has not recorded.
        body = answers.get(key(start, end, locations))
        return (200, body) if body is not None else (404, "not found")

    out = tempfile.mkdtemp(prefix="gridledger-test-")
    hourly = run_price_fetch_backfill(spark, i.revenue, i.plants, fake_api, out, days_per_request=40)
    assert hourly.count() > 0
    assert_same_rows(hourly, sf0001, reference_sql("price_backfill_job"))
