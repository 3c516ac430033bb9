"""Edge cases on small hand-built frames. All plants, prices and reports here are invented."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridledger.functions import next_month_start
from gridledger.operators import curves, feed
from gridledger.operators import settlement as ops
from gridledger.sources.tables import SCHEMAS

D = Decimal
RECEIVED = dt.datetime(2023, 4, 2, 7, 0)


def _revenue(spark, rows):
    return spark.createDataFrame(
        [(f, i + 2, 1, lab, None if v is None else D(str(v)), t) for i, (f, lab, v, t) in enumerate(rows)],
        SCHEMAS["revenue_intervals"])


def _generation(spark, rows):
    return spark.createDataFrame(
        [(f, i + 2, 1, lab, None if v is None else D(str(v)), t) for i, (f, lab, v, t) in enumerate(rows)],
        SCHEMAS["generation_intervals"])


def test_total_row_is_dropped_anywhere(spark):
    rev = _revenue(spark, [("a.xlsx", "(All)", 30, RECEIVED), ("a.xlsx", "2023-03-01 00:00:00", 10, RECEIVED),
                           ("a.xlsx", "2023-03-01 00:15:00", 20, RECEIVED), ("a.xlsx", "(All)", 99, RECEIVED),
                           ("a.xlsx", None, None, RECEIVED)])
    assert [(r.date, float(r.gen_revenue)) for r in ops.daily_revenue(rev).collect()] == [(dt.date(2023, 3, 1), 30.0)]


def test_bad_label_fails(spark):
    rev = _revenue(spark, [("a.xlsx", "not a time", 1, RECEIVED)])
    with pytest.raises(PySparkException, match="unparseable interval label"):
        ops.daily_revenue(rev).collect()


def test_latest_workbook_replaces_the_day_and_all_null_sums_to_zero(spark):
    later = RECEIVED + dt.timedelta(days=3)
    rev = _revenue(spark, [("a.xlsx", "2023-03-01 00:00:00", 10, RECEIVED), ("a.xlsx", "2023-03-02 00:00:00", 5, RECEIVED),
                           ("a_rev1.xlsx", "2023-03-01 00:00:00", 7, later), ("a_rev1.xlsx", "2023-03-01 00:15:00", 7, later)])
    gen = _generation(spark, [("a.xlsx", "2023-03-01 00:00:00", None, RECEIVED)])
    got = {r.date: (float(r.gen_revenue)) for r in ops.daily_revenue(rev).collect()}
    assert got == {dt.date(2023, 3, 1): 14.0, dt.date(2023, 3, 2): 5.0}
    g = ops.daily_generation(gen).collect()[0]
    assert float(g.gen_mw) == 0.0 and g.gen_mw_max is None


def _responses(spark, records_by_response):
    rows = []
    for rid, (requested_at, locations, records) in records_by_response.items():
        body = '{"lmp": [' + ", ".join(
            f'{{"location": "{loc}", "date": "{d}", "timestamp": "{ts}", "rt_lmp": {"null" if p is None else p}}}'
            for loc, d, ts, p in records) + f'], "count": {len(records)}}}'
        rows.append((rid, requested_at, "2022-11-01", "2022-11-30", locations, 200, body))
    return spark.createDataFrame(rows, SCHEMAS["price_responses"])


def _plants(spark):
    return spark.createDataFrame(
        [(1, "P1", "Made-up plant", "NODE_A", "HUB_X", "solar", D("10"), dt.date(2020, 1, 1), None, "US/Central")],
        SCHEMAS["plants"])


def test_missing_hour_and_clock_change_pair_on_instant(spark):
    recs = [
        ("NODE_A", "2022-11-06", "2022-11-06T00:00:00.000-05:00", 30), ("HUB_X", "2022-11-06", "2022-11-06T00:00:00.000-05:00", 20),
        ("NODE_A", "2022-11-06", "2022-11-06T01:00:00.000-05:00", 50),
        ("NODE_A", "2022-11-06", "2022-11-06T01:00:00.000-06:00", -5), ("HUB_X", "2022-11-06", "2022-11-06T01:00:00.000-06:00", 5),
        ("OTHER", "2022-11-06", "2022-11-06T01:00:00.000-06:00", 999),
    ]
    responses = _responses(spark, {1: (RECEIVED, "HUB_X, NODE_A", recs)})
    hourly = ops.hourly_basis(responses, _plants(spark)).orderBy("instant").collect()
    assert [r.market_time for r in hourly] == [dt.datetime(2022, 11, 6, 0), dt.datetime(2022, 11, 6, 1),
                                               dt.datetime(2022, 11, 6, 1)]
    assert [None if r.basis is None else float(r.basis) for r in hourly] == [10.0, None, -10.0]
    stats = ops.daily_price_stats(responses, _plants(spark)).collect()[0]
    assert (float(stats.lmp_min), float(stats.lmp_max), stats.basis) == (-5.0, 50.0, 0.0)


def test_latest_response_wins_a_disagreeing_hour(spark):
    ts = "2022-11-07T10:00:00.000-06:00"
    responses = _responses(spark, {
        1: (RECEIVED, "NODE_A,HUB_X", [("NODE_A", "2022-11-07", ts, 1)]),
        2: (RECEIVED + dt.timedelta(hours=1), "NODE_A,HUB_X", [("NODE_A", "2022-11-07", ts, 2)]),
    })
    assert [float(r.node_lmp) for r in ops.hourly_basis(responses, _plants(spark)).collect()] == [2.0]


INSTRUMENTS = [("henry_hub", "Henry", "NG LD1 Futures", "gas", "benchmark", 1),
               ("algonquin", "Algonquin", "NG Basis LD1 for IF Futures", "gas", "basis", 2)]


def _ledger(spark, rows):
    """rows: (file, mtime, trade_date text, hub, product, strip text, price, expiry text)."""
    data = [(f, m, i + 2, td, hub, prod, strip, None, None, None if p is None else D(str(p)), exp)
            for i, (f, m, td, hub, prod, strip, p, exp) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["cleared_settlements"])


def _instruments(spark):
    return spark.createDataFrame(INSTRUMENTS, SCHEMAS["instrument_map"])


def test_ragged_curves_blank_trade_date_and_unmapped_product(spark):
    m = dt.datetime(2023, 3, 28, 18)
    led = _ledger(spark, [
        ("icecleared_gas_1.xlsx", m, "3/28/2023", "Henry", "NG LD1 Futures", "4/1/2023", 2.1, "3/29/2023"),
        ("icecleared_gas_1.xlsx", m, None, "Algonquin", "NG Basis LD1 for IF Futures", "4/1/2023", 0.5, None),
        ("icecleared_gas_1.xlsx", m, "3/28/2023", "Algonquin", "NG Basis LD1 for IF Futures", "5/1/2023", 0.4, None),
        ("icecleared_gas_1.xlsx", m, "3/28/2023", "Henry", "NG Options", "6/1/2023", 9.9, None),
    ])
    rows = sorted(curves.gas_curves(led, _instruments(spark)).collect(), key=lambda r: r.strip)
    assert [(r.trade_date, r.strip) for r in rows] == [(dt.date(2023, 3, 28), dt.date(2023, 4, 1)),
                                                       (dt.date(2023, 3, 28), dt.date(2023, 5, 1))]
    assert rows[1].henry_hub is None and float(rows[1].algonquin) == 0.4
    assert rows[0].henry_hub_expiration == dt.date(2023, 3, 29)
    assert rows[0].primary_key == "3/28/2023-4/1/2023"


def test_repeated_instrument_in_one_report_fails(spark):
    m = dt.datetime(2023, 3, 28, 18)
    led = _ledger(spark, [
        ("icecleared_gas_1.xlsx", m, "3/28/2023", "Henry", "NG LD1 Futures", "4/1/2023", 2.1, "3/29/2023"),
        ("icecleared_gas_1.xlsx", m, "3/28/2023", "Henry", "NG LD1 Futures", "2023-04-01", 2.2, "3/29/2023"),
    ])
    with pytest.raises(PySparkException, match="repeated"):
        curves.gas_curves(led, _instruments(spark)).collect()


def test_repeated_instrument_under_two_trade_dates_of_one_report_fails(spark):
    m = dt.datetime(2023, 3, 28, 18)
    led = _ledger(spark, [
        ("icecleared_gas_1.xlsx", m, "3/28/2023", "Henry", "NG LD1 Futures", "4/1/2023", 2.1, "3/29/2023"),
        ("icecleared_gas_1.xlsx", m, "3/27/2023", "Henry", "NG LD1 Futures", "4/1/2023", 2.2, "3/29/2023"),
    ])
    with pytest.raises(PySparkException, match="repeated"):
        curves.gas_curves(led, _instruments(spark)).collect()


def test_later_file_wins_whole_row(spark):
    m = dt.datetime(2023, 3, 28, 18)
    led = _ledger(spark, [
        ("icecleared_gas_1.xlsx", m, "3/28/2023", "Henry", "NG LD1 Futures", "4/1/2023", 2.1, "3/29/2023"),
        ("icecleared_gas_1.xlsx", m, "3/28/2023", "Algonquin", "NG Basis LD1 for IF Futures", "4/1/2023", 0.5, None),
        ("icecleared_gas_1_corrected.xlsx", m + dt.timedelta(days=1), "3/28/2023", "Henry", "NG LD1 Futures",
         "4/1/2023", 2.3, "3/29/2023"),
    ])
    r = curves.gas_curves(led, _instruments(spark)).collect()[0]
    assert float(r.henry_hub) == 2.3 and r.algonquin is None


def test_month_start_even_on_the_first(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 1),), (dt.date(2023, 12, 16),), (dt.date(2023, 12, 31),)], "d date")
    assert {r[0] for r in df.select(next_month_start("d")).collect()} == {dt.date(2024, 1, 1)}


def _roll_ledger(spark, prompt_price_29=3.1, prompt_price_30=9.9, with_april=True):
    rows = []
    for day in (28, 29, 30):
        m = dt.datetime(2023, 3, day, 18)
        f = f"icecleared_gas_2023_03_{day}.xlsx"
        td = f"3/{day}/2023"
        if with_april:
            price = {28: 2.5, 29: prompt_price_29, 30: prompt_price_30}[day]
            rows.append((f, m, td, "Henry", "NG LD1 Futures", "4/1/2023", price, "3/29/2023"))
        rows.append((f, m, td, "Henry", "NG LD1 Futures", "5/1/2023", 4.0, "4/26/2023"))
    return _ledger(spark, rows)


def _model(spark, led, carry=False):
    inst = curves.instrument_list(_instruments(spark))
    long = curves.long_curves(led, _instruments(spark))
    exp = feed.benchmark_expiries(led, inst)
    fn = feed.carry_expired_prompt if carry else feed.model_feed
    return fn(long, exp, "henry_hub", ["henry_hub"])


def test_roll_drops_prompt_only_strictly_after_expiry(spark):
    rows = _model(spark, _roll_ledger(spark)).collect()
    got = sorted((r.trade_date.day, r.strip.month, r.slot) for r in rows)
    assert got == [(28, 4, 0), (28, 5, 1), (29, 4, 0), (29, 5, 1), (30, 5, 1)]


def test_prompt_already_absent_keeps_may_in_slot_one(spark):
    rows = _model(spark, _roll_ledger(spark, with_april=False)).collect()
    assert sorted((r.trade_date.day, r.strip.month, r.slot) for r in rows) == [(28, 5, 1), (29, 5, 1), (30, 5, 1)]


def test_carry_fills_prompt_with_last_price_up_to_expiry(spark):
    rows = _model(spark, _roll_ledger(spark), carry=True).where(F.col("carried")).collect()
    assert [(r.trade_date.day, r.slot, float(r.price)) for r in rows] == [(30, 0, 3.1)]


def test_no_expiry_in_month_means_no_roll(spark):
    m = dt.datetime(2023, 3, 30, 18)
    led = _ledger(spark, [("icecleared_gas_x.xlsx", m, "3/30/2023", "Henry", "NG LD1 Futures", "4/1/2023", 2.0, None)])
    rows = _model(spark, led).collect()
    assert [(r.strip.month, r.slot) for r in rows] == [(4, 0)]


def test_report_dates_sort_as_dates(spark):
    m = dt.datetime(2023, 1, 5, 18)
    led = _ledger(spark, [("icecleared_gas_1.xlsx", m, "1/5/2023", "Henry", "NG LD1 Futures", s, 1.0, None)
                          for s in ("10/1/2023", "2/1/2023", "1/1/2024")])
    rows = curves.gas_curves(led, _instruments(spark)).orderBy("strip").collect()
    assert [r.strip for r in rows] == [dt.date(2023, 2, 1), dt.date(2023, 10, 1), dt.date(2024, 1, 1)]
