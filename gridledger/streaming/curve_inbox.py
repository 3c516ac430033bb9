"""Streaming curve ingestion: settlement report files become power and gas history upserts."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import curves
from gridledger.session import stored
from gridledger.sinks.history import read_history, upsert
from gridledger.sources.ledger import FEED_PREFIXES, feed_files, own_trade_date
from gridledger.sources.tables import SCHEMAS
from gridledger.streaming.common import file_stream, run_available, side_by_side

LEDGER_SCHEMA = SCHEMAS["cleared_settlements"]
CURVE_KEYS = ["trade_date", "strip"]


def report_files(batch: DataFrame) -> DataFrame:
    """One row per report file of a known feed: feed, file_mtime, rows_read and the file's own trade date."""
    texts = feed_files(batch).groupBy("source_file", "feed", "trade_date").agg(
        F.max("file_mtime").alias("file_mtime"), F.count(F.lit(1)).alias("rows"))
    return texts.groupBy("source_file", "feed").agg(
        F.max("file_mtime").alias("file_mtime"), F.sum("rows").alias("rows_read"), own_trade_date().alias("file_trade_date"))


def ingest_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What each report file yielded: rows read, mapped rows and distinct curve keys; ``lines`` are the mapped lines of ``files``."""
    mapped = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("mapped_rows"),
        F.count_distinct(F.when(F.col("trade_date").isNotNull() & F.col("strip").isNotNull(),
                                F.struct("trade_date", "strip"))).alias("curve_keys"),
    )
    j = files.join(mapped, "source_file", "left")
    return j.select("source_file", "feed", "file_mtime", "rows_read",
                    F.coalesce(F.col("mapped_rows"), F.lit(0)).alias("mapped_rows"),
                    F.coalesce(F.col("curve_keys"), F.lit(0)).alias("curve_keys"))


def apply_reports(spark: SparkSession, batch: DataFrame, instruments: DataFrame, out_dir: str) -> None:
    """Upsert one batch of whole report files into both curve histories and the ingest log.

    A batch reads its files again at every use, so they are read twice only: for the facts of each file, and for the lines
    of configured instruments, which both histories and the log share. Most lines are of no configured instrument.
    """
    files = stored(report_files(batch), "files")
    lines = stored(curves.mapped_lines(batch, instruments, files=files), "lines")

    def load_curves(feed_name: str) -> None:
        wide = curves.feed_curves(lines, instruments, feed_name, with_source=True)
        upsert(spark, wide, os.path.join(out_dir, feed_name, "history"), CURVE_KEYS, "trade_date",
               version=["file_mtime", "source_file"])

    def load_log() -> None:
        upsert(spark, ingest_log(files, lines).withColumn("logged", F.to_date("file_mtime")),
               os.path.join(out_dir, "ingest_log"), ["source_file"], "logged")

    configured = {i.feed for i in curves.instrument_list(instruments)}
    side_by_side(spark, *[partial(load_curves, f) for f in FEED_PREFIXES if f in configured], load_log)


def run_curve_inbox(spark: SparkSession, inbox: str, instruments: DataFrame, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, clean_source: str | None = None,
                    archive_dir: str | None = None) -> None:
    """Apply every report file in ``inbox`` not yet seen by ``checkpoint``; stops when caught up."""
    instruments = instruments.checkpoint(eager=True)
    stream = file_stream(spark, inbox, LEDGER_SCHEMA, max_files_per_trigger, clean_source, archive_dir)
    run_available(stream, lambda df, _epoch: apply_reports(spark, df, instruments, out_dir), checkpoint)


def curve_history(spark: SparkSession, out_dir: str, feed_name: str) -> DataFrame:
    """The stored curve history of one feed, in the columns of the wide curves."""
    h = read_history(spark, os.path.join(out_dir, feed_name, "history"))
    return h.drop("source_file", "file_mtime")


def ingest_log_table(spark: SparkSession, out_dir: str) -> DataFrame:
    h = read_history(spark, os.path.join(out_dir, "ingest_log"))
    return h.select("source_file", "feed", "file_mtime", "rows_read", "mapped_rows", "curve_keys")


