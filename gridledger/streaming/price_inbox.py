"""Streaming price landing: API responses arriving over time are merged into the hourly price table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridledger.sinks.history import insert_new, read_history, upsert
from gridledger.sources.prices import latest_prices
from gridledger.sources.tables import SCHEMAS
from gridledger.streaming.common import file_stream, run_available, side_by_side

RESPONSE_SCHEMA = SCHEMAS["price_responses"]
HOURLY_COLUMNS = ["location", "date", "instant", "market_time", "rt_lmp"]


def apply_responses(spark: SparkSession, batch: DataFrame, out_dir: str) -> None:
    """Land a batch of responses once (keyed by response_id) and merge its records into the hourly table."""
    side_by_side(
        spark,
        lambda: insert_new(spark, batch, os.path.join(out_dir, "landed_responses"), ["response_id"], "requested_at"),
        lambda: upsert(spark, latest_prices(batch), os.path.join(out_dir, "hourly_prices"), ["location", "instant"], "date",
                       version=["requested_at", "response_id"]))


def run_price_inbox(spark: SparkSession, inbox: str, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Merge every response file in ``inbox`` not yet seen by ``checkpoint``; stops when caught up."""
    stream = file_stream(spark, inbox, RESPONSE_SCHEMA, max_files_per_trigger)
    run_available(stream, lambda df, _epoch: apply_responses(spark, df, out_dir), checkpoint)


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_history(spark, os.path.join(out_dir, "hourly_prices")).select(*HOURLY_COLUMNS)
