"""Commits of keyed histories, and jobs whose inputs arrive in parts. All rows are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridledger.plans import jobs
from gridledger.sources import prices
from gridledger.sources.prices import price_records
from gridledger.sources.tables import SCHEMAS

ROWS = "k string, d date, v int"


def rows_of(spark, *values):
    return spark.createDataFrame([(k, dt.date(2024, month, 1), v) for k, month, v in values], ROWS)


PLANTS = "plant_id long, node_location string, hub_location string"


def response(number, day, price):
    records = [{"location": place, "date": f"2024-03-0{day}", "timestamp": f"2024-03-0{day}T01:00:00.000-06:00", "rt_lmp": price + i}
               for i, place in enumerate(("HUB", "NODE"))]
    return (number, dt.datetime(2024, 4, number), "2024-03-01", "2024-04-01", "NODE,HUB", 200, json.dumps({"lmp": records, "count": 2}) + "\n")


def sheet(spark, measure, rows):
    return spark.createDataFrame(
        [(file, i, 1, f"2024-03-0{day} 00:00:00", Decimal(value), dt.datetime(2024, 4, received)) for i, (file, day, value, received) in enumerate(rows)],
        f"source_file string, sheet_row int, plant_id long, interval_label string, {measure} decimal(18,6), received_at timestamp_ntz")


def test_any_split_of_workbooks_and_responses_leaves_the_same_history(spark, tmp_path):
    # The second workbook is re-sent for day 1 with its revenue sheet only.
    revenue = sheet(spark, "amount", [("first", 1, 10, 1), ("first", 2, 20, 1), ("again", 1, 11, 2)])
    generation = sheet(spark, "output_mw", [("first", 1, 5, 1), ("first", 2, 4, 1)])
    plants = spark.createDataFrame([(1, "NODE", "HUB")], PLANTS)
    responses = spark.createDataFrame([response(1, 1, 30), response(2, 2, 40), response(3, 1, 50)], SCHEMAS["price_responses"])
    results = []
    for name, parts in {"at once": [(["first", "again"], [1, 2, 3])], "in order": [(["first"], [1]), (["again"], [2, 3])],
                        "reversed": [(["again"], [3]), (["first"], []), ([], [2, 1])]}.items():
        for files, ids in parts:
            got = jobs.run_settlement_job(
                spark, revenue.where(F.col("source_file").isin(files)), generation.where(F.col("source_file").isin(files)),
                responses.where(F.col("response_id").isin(ids)), plants, str(tmp_path / name))
        results.append(sorted(tuple(r) for r in got.collect()))
    assert results[0] == results[1] == results[2]
    assert [(r[1].day, float(r[2]), float(r[3]), float(r[5])) for r in results[0]] == [(1, 11, 5, 51), (2, 20, 4, 41)]


def test_bodies_are_parsed_in_the_run_that_lands_them(spark, tmp_path, monkeypatch):
    responses = spark.createDataFrame([response(1, 1, 30), response(2, 2, 40)], SCHEMAS["price_responses"])
    first = sorted(map(tuple, jobs.run_price_backfill(spark, responses, str(tmp_path)).collect()))
    monkeypatch.setattr(prices, "parsed_body", lambda *_: (_ for _ in ()).throw(AssertionError("parsed again")))
    again = jobs.run_price_backfill(spark, responses, str(tmp_path))
    assert sorted(map(tuple, again.collect())) == first and len(first) == 4


@pytest.mark.parametrize("body,good", [
    ('{"lmp": [], "count": 0}\r\n\t ', True), ('\n{"lmp": []}\n', True), ('{"lmp":[],"count":0} trailing }', False), ('{"lmp": []}]', False),
    ('{"lmp": []}, {"lmp": []}', False), ('{"lmp": []}}', False), ("[]", False), ("{", False)])
def test_the_whole_body_must_be_one_json_object(spark, body, good):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 200, body)], "response_id long, requested_at timestamp, status_code int, body string")
    if good:
        assert price_records(rows).count() == 0 and price_records(rows).collect() == []
    else:
        with pytest.raises(Exception, match="JSON|MALFORMED"):
            price_records(rows).collect()
