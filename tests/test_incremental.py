"""Data that arrives later, in another order or in empty batches; all rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridledger.functions import label_is_valid
from gridledger.operators.curve_reports import peak_offpeak_pairs
from gridledger.operators.curves import Instrument
from gridledger.plans.inputs import Inputs
from gridledger.plans.jobs import run_settlement_job
from gridledger.sources.mail import latest_attachment
from gridledger.sources.price_api import fetch_responses
from gridledger.sources.prices import price_records

MAIL = "folder string, message_id long, received_at timestamp, attachments array<struct<name: string, content: binary>>"


def test_mail_that_arrives_during_a_session_is_seen(spark, tmp_path):
    path = str(tmp_path / "mail")
    for day in (1, 2):
        row = ("a", day, dt.datetime(2024, 1, day), [(f"{day}.xlsx", b"x")])
        spark.createDataFrame([row], MAIL).write.mode("append").parquet(path)
        assert latest_attachment(spark.read.parquet(path)).first().attachment_name == f"{day}.xlsx"


def test_settlement_history_does_not_depend_on_the_order_of_workbooks(spark, sf0001, tmp_path):
    i = Inputs(spark, sf0001)
    revised = F.col("source_file").contains("_rev")
    out = str(tmp_path / "later_first")
    for part in (revised, ~revised):
        got = run_settlement_job(spark, i.revenue.where(part), i.generation.where(part), i.responses, i.plants, out)
    whole = run_settlement_job(spark, i.revenue, i.generation, i.responses, i.plants, str(tmp_path / "at_once"))
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_a_later_fetch_of_the_same_request_gets_new_ids(spark):
    requests = spark.createDataFrame([("2024-01-01", "2024-01-02", "A,B")], "start_date string, end_date string, location_ids string")
    ids = [{r.response_id for r in fetch_responses(requests, lambda *_: (status, "{}"), max_attempts=2).collect()}
           for status in (500, 200)]
    assert len(ids[0]) == 2 and len(ids[1]) == 1 and not ids[0] & ids[1]


@pytest.mark.parametrize("body", ["", "  ", '{"lmp": []} trailing', "<html>"])
def test_a_successful_response_must_be_one_json_object(spark, body):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 200, body)], "response_id long, requested_at timestamp, status_code int, body string")
    with pytest.raises(Exception, match="JSON|MALFORMED"):
        price_records(rows).collect()


def test_labels_near_the_format_are_not_valid(spark):
    labels = ["2023-03-01 00:00:00", "2023-03-01 00:00:0Z", "2023-03-01 00:00:0 ", "2023-13-01 00:00:00", "2023-03-01T00:00:00"]
    rows = spark.createDataFrame([(x,) for x in labels], "label string").select(label_is_valid("label").alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False, False, False, False]


def test_a_peak_without_off_peak_row_is_no_pair(spark):
    inst = [Instrument("a", "North", "p", "power", "peak", 1), Instrument("b", "North Off-Peak", "p", "power", "off_peak", 2),
            Instrument("c", "South", "p", "power", "peak", 3)]
    points = spark.createDataFrame([("power", s, 1.0) for s in "abc"], "feed string, series string, price double").withColumns(
        {"trade_date": F.lit("2024-01-01").cast("date"), "strip": F.lit("2024-02-01").cast("date")})
    assert [r.hub for r in peak_offpeak_pairs(spark, points, inst).collect()] == ["North"]
