"""Date and clock helpers on small invented values."""

import datetime as dt

from pyspark.sql import functions as F
from gridledger.functions import parse_feed_date, parse_instant, to_market_time


def test_report_dates_in_both_layouts_and_nothing_else(spark):
    values = ["1/26/2023", "01/05/2023", "2023-03-28", "2023-3-8", "13/1/2023", "2/30/2023", "3/28/2023 ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_feed_date("s")).collect()]
    assert got == [dt.date(2023, 1, 26), dt.date(2023, 1, 5), dt.date(2023, 3, 28), None, None, None, None, None]


def test_instants_convert_to_market_wall_time(spark):
    df = spark.createDataFrame([("2022-11-06T01:00:00.000-05:00",), ("2022-11-06T01:00:00.000-06:00",),
                                ("2023-07-01T12:00:00.000Z",)], "s string")
    got = [r[0] for r in df.select(to_market_time(parse_instant("s"))).collect()]
    assert got == [dt.datetime(2022, 11, 6, 1), dt.datetime(2022, 11, 6, 1), dt.datetime(2023, 7, 1, 7)]
    assert df.select(F.count_distinct(parse_instant("s"))).first()[0] == 3
