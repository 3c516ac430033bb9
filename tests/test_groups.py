"""Checks that group by nearly unique keys keep few rows in each task."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridledger.functions import groups
from gridledger.operators import ledger_checks
from gridledger.sources.tables import SCHEMAS

AT = dt.datetime(2023, 4, 2, 7)


def _intervals(spark, table):
    """Forty workbooks of fifty quarter hours, of which each holds one twice."""
    start = dt.datetime(2023, 3, 1)
    rows = [(f"book{b}.xlsx", i, b, str(start + dt.timedelta(minutes=15 * max(i, 1))), None, AT) for b in range(40) for i in range(50)]
    return spark.createDataFrame(rows, SCHEMAS[table])


def _tasks(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(groups, "TASK_ROWS", 100)


def test_repeated_contract_lines_are_found_in_many_tasks(spark, small_tasks):
    rows = [(f"report{b}.xlsx", AT, i, "3/28/2023", "Henry", "Futures", f"{max(i, 1)}/1/2023", None, None, None, None)
            for b in range(200) for i in range(13)]
    instruments = spark.createDataFrame([], SCHEMAS["instrument_map"])
    found = ledger_checks.ledger_key_violations(spark.createDataFrame(rows, SCHEMAS["cleared_settlements"]), instruments)
    assert found.count() == 200 and {r.rows for r in found.collect()} == {2}
    assert _tasks(found) > 12
