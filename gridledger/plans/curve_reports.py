"""Curve-history report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import curve_reports as ops
from gridledger.operators import curves
from gridledger.plans.inputs import Inputs


def curve_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of every curve point against its previous settlement."""
    i = Inputs(spark, tables_dir)
    return ops.curve_day_change(curves.curve_points(i.ledger, i.instruments))


def outright_gas_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outright gas prices: benchmark plus basis per location."""
    i = Inputs(spark, tables_dir)
    return ops.outright_gas_curves(curves.gas_curves(i.ledger, i.instruments), curves.instrument_list(i.instruments))


def latest_curve_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent settled curve of every series."""
    i = Inputs(spark, tables_dir)
    return ops.latest_curve_snapshot(curves.curve_points(i.ledger, i.instruments))


def peak_offpeak_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and off-peak prices of each power hub with their spread."""
    i = Inputs(spark, tables_dir)
    return ops.peak_offpeak_pairs(spark, curves.curve_points(i.ledger, i.instruments),
                                  curves.instrument_list(i.instruments))


def latest_file_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning report file and competing files per curve key."""
    i = Inputs(spark, tables_dir)
    return ops.latest_file_wins(i.ledger, i.instruments)


def curve_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of each priced curve per trade date."""
    i = Inputs(spark, tables_dir)
    return ops.curve_coverage(i.ledger, i.instruments)


def curve_history_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade dates of each curve history that stay in full, as month-ends or not at all."""
    i = Inputs(spark, tables_dir)
    return ops.curve_history_retention(i.ledger, i.instruments)
