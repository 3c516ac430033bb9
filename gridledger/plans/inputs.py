"""Input loading shared by the runnable queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridledger.session import apply_job_settings
from gridledger.sources.tables import read_table


class Inputs:
    """Lazily read input tables of one folder; dimension tables are size-checked broadcasts."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        apply_job_settings(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def revenue(self) -> DataFrame:
        return self.table("revenue_intervals")

    @property
    def generation(self) -> DataFrame:
        return self.table("generation_intervals")

    @property
    def responses(self) -> DataFrame:
        return self.table("price_responses")

    @property
    def ledger(self) -> DataFrame:
        return self.table("cleared_settlements")

    @property
    def mail(self) -> DataFrame:
        return self.table("mail_messages")

    @cached_property
    def plants(self) -> DataFrame:
        return self.table("plants")

    @property
    def instruments(self) -> DataFrame:
        return self.table("instrument_map")
