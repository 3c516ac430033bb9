import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from gridledger.operators import curves
from gridledger.plans import jobs
from gridledger.plans.inputs import Inputs
from gridledger.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

JOBS = ["settlement_daily_job", "power_curve_job", "gas_curve_job", "model_feed_job", "model_snapshot",
        "price_backfill_job"]


def test_curve_history_upsert(spark, sf001):
    df = jobs.curve_history_upsert(spark, sf001)
    sql = reference_sql("power_curves")
    from tests.compare import duckdb_rows
    cols, batch = duckdb_rows(sf001, sql, {"cleared_settlements": "contains(source_file, '_corrected')"})
    _, target = duckdb_rows(sf001, sql, {"cleared_settlements": "NOT contains(source_file, '_corrected')"})
    expected = {(r[0], r[1]): r for r in target}
    expected.update({(r[0], r[1]): r for r in batch})
    got = {(r.trade_date, r.strip): r for r in df.collect()}
    assert set(got) == set(expected)
    for k, r in expected.items():
        assert [float(x) if x is not None and not isinstance(x, (str,)) and hasattr(x, "as_tuple") else x
                for x in r[2:-1]] == [float(x) if x is not None and hasattr(x, "as_tuple") else x
                                      for x in tuple(got[k])[2:-1]]


def _history_path():
    return os.path.join(tempfile.mkdtemp(prefix="gridledger-test-"), "history")


def test_curve_loads_in_any_order_equal_one_load(spark, sf0001):
    i = Inputs(spark, sf0001)
    ledger = i.ledger
    files = [r.source_file for r in ledger.where(F.col("source_file").startswith("icecleared_power"))
             .select("source_file").distinct().collect()]
    random.Random(7).shuffle(files)
    out = tempfile.mkdtemp(prefix="gridledger-test-")
    for f in files:
        hist = jobs.run_curve_job(spark, ledger.where(F.col("source_file") == f), i.instruments, "power", out)
    once = curves.power_curves(ledger, i.instruments)
    a = sorted(tuple(r) for r in hist.collect())
    b = sorted(tuple(r) for r in once.select(*hist.columns).collect())
    assert a == b


@pytest.mark.parametrize("name", ["settlement_history_upsert", "curve_history_upsert"])
def test_upsert_jobs_match_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))
