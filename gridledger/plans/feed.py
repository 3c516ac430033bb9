"""Model-feed queries: forward strips, benchmark expiry and the prompt-month roll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import curves, feed
from gridledger.plans.inputs import Inputs


class CurveInputs:
    """Long power and gas curves, the instrument list and the benchmark expiries of one input folder.

    Curves parse dates only on mapped lines; the expiry search reads the
    benchmark lines. Both use the same cached per-file trade-date table.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        i = Inputs(spark, tables_dir)
        self.ledger = i.ledger
        self.instruments = curves.instrument_list(i.instruments)
        self.raw_instruments = i.instruments
        self.long = curves.long_curves(self.ledger, i.instruments)
        self.benchmark = next(x.column_name for x in self.instruments if x.role == "benchmark")
        self.expiries = feed.benchmark_expiries(self.ledger, self.instruments)


def forward_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mapped curve from the prompt month onward, for every trade date."""
    c = CurveInputs(spark, tables_dir)
    return feed.forward_strip(c.long)


def model_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's five expiry-adjusted input curves per trade date, slotted by month offset."""
    c = CurveInputs(spark, tables_dir)
    return feed.model_feed(c.long, c.expiries, c.benchmark)


def carry_expired_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model feed with the expired prompt slot carried at its last settled price."""
    c = CurveInputs(spark, tables_dir)
    return feed.carry_expired_prompt(c.long, c.expiries, c.benchmark)


def roll_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gas trade date, whether the benchmark's prompt month has expired and is dropped."""
    c = CurveInputs(spark, tables_dir)
    return feed.roll_prompt(curves.gas_curves(c.ledger, c.raw_instruments), c.expiries, c.benchmark)


def benchmark_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade month, the governing benchmark expiry and the trade dates after it."""
    c = CurveInputs(spark, tables_dir)
    return feed.benchmark_expiry_report(c.ledger, c.expiries)


def prompt_month_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous front-month history per curve, the benchmark rolled after expiry."""
    c = CurveInputs(spark, tables_dir)
    return feed.prompt_month_series(c.long, c.expiries, c.benchmark)


def daily_curve_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompt price, its daily change and the forward averages of every curve."""
    c = CurveInputs(spark, tables_dir)
    return feed.daily_curve_report(c.long, c.expiries, c.benchmark)
