"""Jobs from Excel files: any order of deliveries gives the same histories."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridledger.functions import market_hours, serial_date_text
from gridledger.plans import workbook_jobs
from gridledger.plans.inputs import Inputs
from gridledger.sources.workbooks import SETTLEMENT_LAYOUT, scan_workbooks


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _parts(files):
    """The files in two deliveries, later ones first."""
    late = F.xxhash64("source_file") % 2 == 0
    return [files.where(late | F.col("source_file").contains("_rev") | F.col("source_file").contains("_corrected")),
            files.where(~late)]


def test_workbooks_settle_the_same_in_any_order(spark, sf0001, tmp_path):
    i = Inputs(spark, sf0001)
    files = i.table("plant_workbooks").withColumnRenamed("file_name", "source_file")
    run = lambda some, name: workbook_jobs.run_workbook_settlement(spark, some, i.responses, i.plants, str(tmp_path / name))
    whole = _rows(run(files, "whole"))
    for part in _parts(files):
        history = run(part, "parts")
    assert whole and _rows(history) == whole
    assert _rows(run(files, "parts")) == whole


def test_report_workbooks_build_the_same_curves_in_any_order(spark, sf0001, tmp_path):
    i = Inputs(spark, sf0001)
    files = i.table("report_workbooks").withColumnRenamed("file_name", "source_file")
    run = lambda some, name: workbook_jobs.run_workbook_curves(spark, some, i.instruments, str(tmp_path / name))
    whole = _rows(run(files, "whole"))
    for part in _parts(files):
        history = run(part, "parts")
    assert whole and _rows(history) == whole
    assert os.path.isdir(tmp_path / "whole" / "processed_files")


def test_unusable_files_say_why(spark):
    # Made-up contents: a saved web page and a file without content.
    files = spark.createDataFrame([("page.xlsx", 1, bytearray(b"<html>")), ("none.xlsx", None, None)],
                                  "source_file string, plant_id long, content binary")
    got = scan_workbooks(files, SETTLEMENT_LAYOUT).select("source_file", "plant_id", "sheet", "problem")
    assert _rows(got) == [("none.xlsx", None, None, "not a workbook"), ("page.xlsx", 1, None, "not a workbook")]


@pytest.mark.parametrize("text,expected", [("45000", "2023-03-15"), ("45000.0", "2023-03-15"), ("3/15/2023", "3/15/2023"), (None, None)])
def test_day_numbers_become_dates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(serial_date_text("t")).first()
    assert row[0] == expected


def test_market_hours_at_clock_changes(spark):
    walls = [dt.datetime(2023, 11, 5, 1, 45), dt.datetime(2023, 3, 12, 2, 15), dt.datetime(2023, 7, 1, 9, 0)]
    rows = spark.createDataFrame([(w,) for w in walls], "w timestamp_ntz")
    first, second = market_hours("w")
    got = [tuple(r) for r in rows.select(first.cast("string"), second.cast("string")).collect()]
    assert got == [("2023-11-05 06:00:00", "2023-11-05 07:00:00"), (None, None), ("2023-07-01 14:00:00", "2023-07-01 14:00:00")]
