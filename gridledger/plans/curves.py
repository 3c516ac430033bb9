"""Forward-curve queries over the cleared settlement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import curves as ops
from gridledger.plans.inputs import Inputs


def curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mapped instrument's price per trade date and strip, from the winning report."""
    i = Inputs(spark, tables_dir)
    return ops.curve_points(i.ledger, i.instruments)


def power_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide power forward curves per trade date and strip."""
    i = Inputs(spark, tables_dir)
    return ops.power_curves(i.ledger, i.instruments)


def gas_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide gas forward curves with benchmark expiry per trade date and strip."""
    i = Inputs(spark, tables_dir)
    return ops.gas_curves(i.ledger, i.instruments)


def curve_history_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All power and gas curves on one panel."""
    i = Inputs(spark, tables_dir)
    return ops.curve_history_panel(i.ledger, i.instruments)
