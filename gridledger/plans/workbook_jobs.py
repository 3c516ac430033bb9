"""Jobs that start from delivered Excel files: plant settlement workbooks and exchange settlement reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import curves
from gridledger.operators import settlement as settle_ops
from gridledger.plans.inputs import Inputs
from gridledger.plans.jobs import SETTLEMENT_KEYS, settle_workbooks
from gridledger.session import run_folder
from gridledger.sinks.history import export_csv, upsert, write_list
from gridledger.sources.workbooks import (
    SETTLEMENT_LAYOUT, decode_workbooks, report_lines, scan_workbooks, workbook_intervals)
from gridledger.streaming.settlement_inbox import settlement_history

STRIP_KEYS = ["feed", "trade_date", "strip"]
POINT_COLUMNS = ["trade_date", "series", "strip", "feed", "price", "expiration_date", "source_file"]


def run_workbook_settlement(spark: SparkSession, files: DataFrame, responses: DataFrame, plants: DataFrame,
                            out_dir: str) -> DataFrame:
    """Settle delivered plant workbooks and upsert the daily history.

    ``files`` has source_file, plant_id, received_at and content. Outputs
    under ``out_dir``: quarantine (files that can't be used, with the reason),
    landed_responses, price_records, sheet_days and history, export (the settled days as CSV
    with header) and consumed_workbooks, written last, for clean-up. The latest
    workbook holding a day settles it, in whatever order the files come.
    """
    scanned = scan_workbooks(files, SETTLEMENT_LAYOUT).checkpoint(eager=True)
    unusable = F.col("problem").isNotNull()
    write_list(scanned.where(unusable).select("source_file", "received_at", "problem"), os.path.join(out_dir, "quarantine"))
    settled = settle_workbooks(spark, workbook_intervals(scanned), responses, plants, out_dir)
    export_csv(settled.select(*settle_ops.SETTLEMENT_COLUMNS), os.path.join(out_dir, "export"), sort_by=SETTLEMENT_KEYS)
    write_list(scanned.where(~unusable).select("source_file").distinct(), os.path.join(out_dir, "consumed_workbooks"))
    return settlement_history(spark, out_dir)


def run_workbook_curves(spark: SparkSession, files: DataFrame, instruments: DataFrame, out_dir: str) -> DataFrame:
    """Build the curves of delivered report workbooks and upsert the curve history.

    ``files`` has source_file, file_mtime and content. The history holds one
    row per feed, trade date and strip with the prices of all its curves, so a
    later report replaces them whole, in whatever order the files come.
    Outputs under ``out_dir``: export (CSV with header), history and, written
    last, processed_files for archiving.
    """
    lines = report_lines(decode_workbooks(files)).checkpoint(eager=True)
    winners = curves.winning_lines(curves.mapped_lines(lines, instruments))
    quote = F.struct("series", "price", F.col("expiry").alias("expiration_date"))
    strips = winners.groupBy(*STRIP_KEYS).agg(
        F.max("file_mtime").alias("file_mtime"), F.max("source_file").alias("source_file"),
        F.collect_list(quote).alias("quotes")).checkpoint(eager=True)

    def points(rows: DataFrame) -> DataFrame:
        return rows.select(*STRIP_KEYS, "source_file", F.inline("quotes")).select(*POINT_COLUMNS)

    export_csv(points(strips), os.path.join(out_dir, "export"), sort_by=["trade_date", "series", "strip"])
    history = upsert(spark, strips, os.path.join(out_dir, "history"), STRIP_KEYS, "trade_date",
                     version=["file_mtime", "source_file"])
    write_list(files.select("source_file", "file_mtime").distinct(), os.path.join(out_dir, "processed_files"))
    return points(history)


def workbook_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every delivered plant workbook: one row per plant and day."""
    i = Inputs(spark, tables_dir)
    files = i.table("plant_workbooks").withColumnRenamed("file_name", "source_file")
    return run_workbook_settlement(spark, files, i.responses, i.plants, run_folder(spark, "workbook_settlement_job"))


def workbook_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the forward-curve history from every delivered report workbook."""
    i = Inputs(spark, tables_dir)
    files = i.table("report_workbooks").withColumnRenamed("file_name", "source_file")
    return run_workbook_curves(spark, files, i.instruments, run_folder(spark, "workbook_curve_job"))
