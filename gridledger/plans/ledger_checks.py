"""Settlement-report check queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import ledger_checks as ops
from gridledger.plans.inputs import Inputs


def select_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report files each feed reads, by name prefix."""
    return ops.select_feed_files(Inputs(spark, tables_dir).ledger)


def ledger_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date formats and unparseable date values per report."""
    return ops.ledger_date_formats(Inputs(spark, tables_dir).ledger)


def ledger_trade_date_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's own trade date and the blank cells it fills."""
    return ops.ledger_trade_date_fill(Inputs(spark, tables_dir).ledger)


def ledger_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated contract lines and lines without a usable strip."""
    i = Inputs(spark, tables_dir)
    return ops.ledger_key_violations(i.ledger, i.instruments)


def ledger_unmapped_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub and product labels the instrument map does not cover."""
    i = Inputs(spark, tables_dir)
    return ops.ledger_unmapped_instruments(i.ledger, i.instruments)


def corrected_file_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines corrected reports changed, added or removed."""
    return ops.corrected_file_diff(Inputs(spark, tables_dir).ledger)


def trade_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays on which a feed delivered no report."""
    return ops.trade_date_gaps(Inputs(spark, tables_dir).ledger)
