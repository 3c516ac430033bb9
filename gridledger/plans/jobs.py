"""Whole jobs: settle, build curve histories, cut the model feed and land prices, with their sinks.

Each ``run_*`` function takes input DataFrames and an output folder; the
``(spark, tables_dir)`` wrappers run a job over an input folder into a fresh
folder inside the cluster's shared checkpoint folder and return the
resulting history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions import snapshot_label
from gridledger.operators import curves, feed
from gridledger.operators import settlement as settle_ops
from gridledger.operators.ledger_checks import select_feed_files
from gridledger.operators.workbook_checks import quarantine_workbooks
from gridledger.plans.inputs import Inputs
from gridledger.session import run_folder
from gridledger.sinks.history import added_since, export_csv, follow, insert_new, last_commit, upsert, write_list, write_snapshot
from gridledger.operators.price_reports import price_request_plan
from gridledger.sources import prices as price_source
from gridledger.sources.price_api import Fetch, fetch_responses, request_chunks
from gridledger.streaming.settlement_inbox import apply_workbooks, both_sheets, settlement_history

CURVE_KEYS = ["trade_date", "strip"]
SETTLEMENT_KEYS = ["plant_id", "date"]
MODEL_COLUMNS = ["trade_date", "series", "slot", "strip", "price"]


def land_responses(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Land raw API responses once, keyed by response_id (a replay adds nothing new).

    Responses never change once received, so landing only appends unseen
    ids, partitioned by request day; stored bodies are never rewritten.
    """
    return insert_new(spark, responses, path, ["response_id"], "requested_at", grain="day")


def landed_prices(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Land responses and return the price records of all landed ones; only bodies that are new are parsed.

    Outputs under ``out_dir``: landed_responses and price_records.
    """
    landed = os.path.join(out_dir, "landed_responses")
    land_responses(spark, responses, landed)
    return follow(spark, landed, os.path.join(out_dir, "price_records"),
                  lambda new: price_source.price_records(new, "location_ids"), "instant")


def settle_workbooks(spark: SparkSession, batch: DataFrame, responses: DataFrame, plants: DataFrame, out_dir: str) -> DataFrame:
    """Settle the days of a batch of workbooks, and those with new prices; returns these days' rows.

    Workbooks and responses may come in any order and split in any way: the
    daily history ends up the same.
    """
    records = landed_prices(spark, responses, out_dir)
    source = os.path.join(out_dir, "price_records")
    priced = last_commit(spark, os.path.join(out_dir, "history")).progress.get("prices", 0)
    repriced = price_source.plant_price_records(added_since(spark, source, priced), plants).select("plant_id", "date").distinct()
    return apply_workbooks(spark, batch, settle_ops.daily_price_stats(records, plants), out_dir, repriced,
                           {"prices": last_commit(spark, source).number})


def run_settlement_job(spark: SparkSession, revenue: DataFrame, generation: DataFrame, responses: DataFrame,
                       plants: DataFrame, out_dir: str) -> DataFrame:
    """Settle every workbook and response, export the rows and upsert the daily history.

    Outputs under ``out_dir``: landed_responses and their price_records,
    sheet_days (each sheet's latest workbook per day), history (keyed by
    plant_id and date), export (the settled days as CSV with header),
    consumed_workbooks (for clean-up) and quarantine (workbooks failing the
    pre-settlement checks, with reasons, written apart from the settled rows).
    """
    write_list(quarantine_workbooks(revenue, generation), os.path.join(out_dir, "quarantine"))
    settled = settle_workbooks(spark, both_sheets(revenue, generation), responses, plants, out_dir)
    export_csv(settled.select(*settle_ops.SETTLEMENT_COLUMNS), os.path.join(out_dir, "export"), sort_by=SETTLEMENT_KEYS)
    consumed = revenue.select("source_file").unionByName(generation.select("source_file")).distinct()
    write_list(consumed, os.path.join(out_dir, "consumed_workbooks"))
    return settlement_history(spark, out_dir)


def run_curve_job(spark: SparkSession, ledger: DataFrame, instruments: DataFrame, feed_name: str,
                  out_dir: str) -> DataFrame:
    """Build one feed's wide curves, export them and upsert the curve history.

    The history keeps each row's winning file and its time, so a row is only
    replaced by a report that is not older: applying reports one by one, all
    at once, out of order or twice gives the same history. The list of
    processed report files is written only after the history commit, for
    archiving.
    """
    files = select_feed_files(ledger).where(F.col("feed") == feed_name).select("source_file", "file_mtime")
    wide = curves.feed_curves(ledger, instruments, feed_name, with_source=True).checkpoint(eager=True)
    columns = [c for c in wide.columns if c not in ("source_file", "file_mtime")]
    export_csv(wide.select(*columns), os.path.join(out_dir, "export"), sort_by=CURVE_KEYS)
    history = upsert(spark, wide, os.path.join(out_dir, "history"), CURVE_KEYS, "trade_date",
                     version=["file_mtime", "source_file"])
    write_list(files, os.path.join(out_dir, "processed_files"))
    return history.select(*columns)


def run_model_feed_job(spark: SparkSession, power_history: DataFrame, gas_history: DataFrame,
                       ledger: DataFrame, instruments: DataFrame, out_dir: str) -> DataFrame:
    """Cut the model feed for every trade date of the histories and keep one snapshot per date.

    The benchmark expiry is searched in all gas reports before any trade-date
    filter. A rerun replaces only the dates it writes.
    """
    inst = curves.instrument_list(instruments)
    benchmark = next(i.column_name for i in inst if i.role == "benchmark")
    expiries = feed.benchmark_expiries(ledger, inst)
    long = feed.wide_to_long(power_history, gas_history, [i.column_name for i in inst if i.feed == "power"],
                             [i.column_name for i in inst if i.feed == "gas"])
    rows = feed.model_feed(long, expiries, benchmark)
    snap = rows.withColumn("snapshot_label", snapshot_label("trade_date"))
    stored = write_snapshot(spark, snap, os.path.join(out_dir, "snapshots"))
    return stored.select(*MODEL_COLUMNS)


def run_price_backfill(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Land responses once, parse new bodies and upsert one price per location and hour.

    When copies of a location-hour disagree, the latest response wins
    (requested_at, then response_id), also across runs.
    """
    landed_prices(spark, responses, out_dir)
    source, path = os.path.join(out_dir, "price_records"), os.path.join(out_dir, "hourly_prices")
    new = added_since(spark, source, last_commit(spark, path).progress.get("records", 0))
    history = upsert(spark, price_source.latest_prices(new), path, ["location", "instant"], "date",
                     version=["requested_at", "response_id"], progress={"records": last_commit(spark, source).number})
    return history.select("location", "date", "instant", "market_time", "rt_lmp")


def run_price_fetch_backfill(spark: SparkSession, revenue: DataFrame, plants: DataFrame, fetch: Fetch,
                             out_dir: str, days_per_request: int = 40, max_attempts: int = 3,
                             callers: int = 4) -> DataFrame:
    """Plan, fetch, land and merge hourly prices for every plant month with revenue intervals.

    Requests are planned per plant and month, split into date chunks, run on
    executors with retries (``callers`` bounds the concurrent requests), and
    every attempt is landed once by its deterministic id before successful
    bodies are parsed and merged into the hourly table.
    """
    plan = price_request_plan(revenue, plants)
    requests = request_chunks(plan, days_per_request)
    fetched = fetch_responses(requests, fetch, max_attempts=max_attempts, callers=callers).checkpoint(eager=True)
    return run_price_backfill(spark, fetched, out_dir)


def settlement_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole settlement job over every workbook and response."""
    i = Inputs(spark, tables_dir)
    return run_settlement_job(spark, i.revenue, i.generation, i.responses, i.plants,
                              run_folder(spark, "settlement_daily_job"))


def power_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole power-curve job over every power report."""
    i = Inputs(spark, tables_dir)
    return run_curve_job(spark, i.ledger, i.instruments, "power", run_folder(spark, "power_curve_job"))


def gas_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole gas-curve job over every gas report."""
    i = Inputs(spark, tables_dir)
    return run_curve_job(spark, i.ledger, i.instruments, "gas", run_folder(spark, "gas_curve_job"))


def model_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both curve histories, then cut and snapshot the model feed for every trade date."""
    i = Inputs(spark, tables_dir)
    ledger = i.ledger
    out = run_folder(spark, "model_feed_job")
    power = run_curve_job(spark, ledger, i.instruments, "power", os.path.join(out, "power"))
    gas = run_curve_job(spark, ledger, i.instruments, "gas", os.path.join(out, "gas"))
    return run_model_feed_job(spark, power, gas, ledger, i.instruments, out)


def model_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model feed rows stored as dated snapshots, with their snapshot label."""
    i = Inputs(spark, tables_dir)
    ledger = i.ledger
    inst = curves.instrument_list(i.instruments)
    benchmark = next(x.column_name for x in inst if x.role == "benchmark")
    rows = feed.model_feed(curves.long_curves(ledger, i.instruments), feed.benchmark_expiries(ledger, inst), benchmark)
    snap = rows.withColumn("snapshot_label", snapshot_label("trade_date"))
    stored = write_snapshot(spark, snap, os.path.join(run_folder(spark, "model_snapshot"), "snapshots"))
    return stored.select("snapshot_label", *MODEL_COLUMNS)


def price_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every response and keep one real-time price per location and hour."""
    i = Inputs(spark, tables_dir)
    return run_price_backfill(spark, i.responses, run_folder(spark, "price_backfill_job"))


def settlement_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert settlement rows of re-sent workbooks into a history built from the originals."""
    i = Inputs(spark, tables_dir)
    revised = F.col("source_file").contains("_rev")
    out = run_folder(spark, "settlement_history_upsert")
    target = settle_ops.daily_settlement(i.revenue.where(~revised), i.generation.where(~revised), i.responses, i.plants)
    batch = settle_ops.daily_settlement(i.revenue.where(revised), i.generation.where(revised), i.responses, i.plants)
    path = os.path.join(out, "history")
    upsert(spark, target, path, SETTLEMENT_KEYS, "date")
    return upsert(spark, batch, path, SETTLEMENT_KEYS, "date").select(*settle_ops.SETTLEMENT_COLUMNS)


def curve_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert power curves of corrected reports into a history built from the original reports."""
    i = Inputs(spark, tables_dir)
    corrected = F.col("source_file").contains("_corrected")
    out = run_folder(spark, "curve_history_upsert")
    target = curves.power_curves(i.ledger.where(~corrected), i.instruments)
    batch = curves.power_curves(i.ledger.where(corrected), i.instruments)
    path = os.path.join(out, "history")
    upsert(spark, target, path, CURVE_KEYS, "trade_date")
    return upsert(spark, batch, path, CURVE_KEYS, "trade_date").select(*target.columns)


