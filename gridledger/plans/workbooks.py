"""Workbook check queries and mail-folder queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import workbook_checks as ops
from gridledger.plans.inputs import Inputs
from gridledger.session import run_folder, shared_folder
from gridledger.sources import mail


def workbook_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet's grand total against its interval rows."""
    i = Inputs(spark, tables_dir)
    return ops.workbook_total_check(i.revenue, i.generation)


def interval_label_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label profile of every workbook sheet."""
    i = Inputs(spark, tables_dir)
    return ops.interval_label_validation(i.revenue, i.generation)


def interval_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval labels repeated within a sheet."""
    i = Inputs(spark, tables_dir)
    return ops.interval_key_violations(i.revenue, i.generation)


def quarantine_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks to hold back from settling, with reasons.

    The quarantined names and the names cleared for settling are written
    apart, into a fresh run folder, before the rows are returned.
    """
    i = Inputs(spark, tables_dir)
    out = run_folder(spark, "quarantine_workbooks")
    return ops.write_quarantine(spark, i.revenue, i.generation, out)


def plant_month_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-hour coverage of each plant's latest monthly workbook."""
    i = Inputs(spark, tables_dir)
    return ops.plant_month_completeness(i.revenue, i.generation)


def latest_attachment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First attachment of each folder's latest message, saved under a unique name for the settlement job."""
    shared_folder(spark)
    latest = mail.latest_attachment(Inputs(spark, tables_dir).mail).checkpoint(eager=True)
    mail.save_attachments(latest, os.path.join(run_folder(spark, "latest_attachment"), "attachments"))
    return latest


def statement_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workbook attachment of every message."""
    return mail.statement_attachments(Inputs(spark, tables_dir).mail)
