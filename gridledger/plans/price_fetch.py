"""Fetching planned price requests from the API: every reply is landed, and open requests are resumed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.price_reports import price_request_plan
from gridledger.plans.inputs import Inputs
from gridledger.session import run_folder
from gridledger.sinks.history import insert_new, write_list
from gridledger.sources.price_api import Caller, recorded_calls
from gridledger.sources.prices import parsed_body

REQUEST_KEYS = ["plant_id", "start_date"]


def open_requests(plan: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Planned requests without a landed reply of status 200, with the number of their next attempt."""
    if landed is None:
        return plan.withColumn("attempt", F.lit(1))
    tried = landed.groupBy(*REQUEST_KEYS).agg(F.max("attempt").alias("tried"), F.max(F.col("status_code") == 200).alias("done"))
    return plan.join(tried, REQUEST_KEYS, "left").where(~F.coalesce("done", F.lit(False))).select(
        *plan.columns, (F.coalesce("tried", F.lit(0)) + 1).alias("attempt"))


def run_price_fetch(spark: SparkSession, plan: DataFrame, call: Caller, out_dir: str, run: int,
                    landed: DataFrame | None = None, max_calls: int = 3) -> DataFrame:
    """Call every open request of ``plan`` until it succeeds, at most ``max_calls`` times; returns all landed replies.

    ``landed`` holds the replies of earlier runs into the same ``out_dir``.
    Calls go out in waves, one call per open request; a wave's raw replies are
    landed, once each, before the next wave asks what is still open. Outputs:
    replies, and open_requests_<run> with the requests left for the next run.
    """
    for _ in range(max_calls):
        replies = call(open_requests(plan, landed)).withColumn("run", F.lit(run))
        landed = insert_new(spark, replies, os.path.join(out_dir, "replies"), [*REQUEST_KEYS, "attempt"], "start_date", "month")
    write_list(open_requests(plan, landed), os.path.join(out_dir, f"open_requests_{run}"))
    return landed


def price_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs of the request plan against recorded API exchanges: every landed reply and its number of price records."""
    i = Inputs(spark, tables_dir)
    out = run_folder(spark, "price_fetch_job")
    plan = price_request_plan(i.revenue, i.plants).checkpoint(eager=True)
    landed = None
    for run in (1, 2):
        landed = run_price_fetch(spark, plan, recorded_calls(i.table("price_exchanges")), out, run, landed)
    good = landed.withColumn("good_body", F.when(F.col("status_code") == 200, F.col("body")))
    return good.select("plant_id", "start_date", "attempt", "end_date", "location_ids", "run", "exchange_id", "status_code",
                       F.size(parsed_body("good_body")["lmp"]).cast("long").alias("records"))
