"""Streams over small invented inbox files: restarts, out-of-order arrival and replays."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from gridledger.sources.tables import SCHEMAS

D = Decimal


def _plants(spark):
    return spark.createDataFrame(
        [(1, "P1", "Made-up plant", "NODE_A", "HUB_X", "solar", D("10"), dt.date(2020, 1, 1), None, "US/Central")],
        SCHEMAS["plants"])


def _no_responses(spark):
    return spark.createDataFrame([], SCHEMAS["price_responses"])


def _write_report(spark, inbox, name, mtime, price):
    from gridledger.sources.tables import SCHEMAS as S
    t = dt.datetime.fromtimestamp(mtime)
    rows = [(name, t, 2, "3/28/2023", "Henry", "NG LD1 Futures", "4/1/2023", None, None, D(str(price)), "3/29/2023")]
    folder = os.path.join(inbox, f"report={name}")
    spark.createDataFrame(rows, S["cleared_settlements"]).coalesce(1).write.parquet(folder)
    for f in os.listdir(folder):
        os.utime(os.path.join(folder, f), (mtime, mtime))


def test_archiving_moves_only_committed_report_files(spark):
    from gridledger.streaming import curve_inbox
    root = tempfile.mkdtemp(prefix="gridledger-stream-")
    inbox, out, ckpt, archive = (os.path.join(root, x) for x in ("inbox", "out", "ckpt", "archive"))
    os.makedirs(inbox)
    instruments = spark.createDataFrame([("henry_hub", "Henry", "NG LD1 Futures", "gas", "benchmark", 1)],
                                        SCHEMAS["instrument_map"])
    for n, (name, price) in enumerate([("icecleared_gas_a.xlsx", 2.0), ("icecleared_gas_b.xlsx", 2.5),
                                       ("icecleared_gas_c.xlsx", 3.0)]):
        _write_report(spark, inbox, name, 1_700_000_000 + n * 60, price)
    before = {f for _, _, files in os.walk(inbox) for f in files if f.endswith(".parquet")}
    curve_inbox.run_curve_inbox(spark, inbox, instruments, out, ckpt, max_files_per_trigger=1,
                                clean_source="archive", archive_dir=archive)
    archived = {f for _, _, files in os.walk(archive) for f in files if f.endswith(".parquet")}
    assert archived <= before
    rows = curve_inbox.curve_history(spark, out, "gas").collect()
    assert [(float(r.henry_hub), r.henry_hub_expiration) for r in rows] == [(3.0, dt.date(2023, 3, 29))]
    log = sorted((r.source_file, r.rows_read, r.mapped_rows, r.curve_keys)
                 for r in curve_inbox.ingest_log_table(spark, out).collect())
    assert log == [("icecleared_gas_a.xlsx", 1, 1, 1), ("icecleared_gas_b.xlsx", 1, 1, 1),
                   ("icecleared_gas_c.xlsx", 1, 1, 1)]


def test_a_batch_of_reports_is_read_twice_and_only_mapped_lines_are_stored(spark, tmp_path, monkeypatch):
    from gridledger.session import stored
    from gridledger.streaming import curve_inbox
    kept = {}
    monkeypatch.setattr(curve_inbox, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    t = dt.datetime(2023, 3, 28)
    # Two made-up reports; the second one's trade date is blank on its mapped line.
    rows = [("icecleared_gas_a.xlsx", t, 2, "3/28/2023", "Henry", "LD1", "4/1/2023", None, None, D(2), None),
            ("icecleared_gas_b.xlsx", t, 2, None, "Henry", "LD1", "5/1/2023", None, None, D(3), None),
            ("icecleared_gas_b.xlsx", t, 3, "3/29/2023", "Other", "LD1", "5/1/2023", None, None, D(4), None)]
    instruments = spark.createDataFrame([("henry_hub", "Henry", "LD1", "gas", "benchmark", 1), ("west", "West", "LD1", "power", "peak", 1)],
                                        SCHEMAS["instrument_map"])
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(spark.createDataFrame(rows, SCHEMAS["cleared_settlements"]).rdd.map(counted), SCHEMAS["cleared_settlements"])
    curve_inbox.apply_reports(spark, batch, instruments, str(tmp_path))
    assert read.value == 2 * len(rows)
    assert {name: table.count() for name, table in kept.items()} == {"files": 2, "lines": 2}
    log = sorted(tuple(r)[:1] + tuple(r)[3:] for r in curve_inbox.ingest_log_table(spark, str(tmp_path)).collect())
    assert log == [("icecleared_gas_a.xlsx", 1, 1, 1), ("icecleared_gas_b.xlsx", 2, 1, 1)]
    curve = sorted((r.trade_date.day, r.strip.month, int(r.henry_hub)) for r in curve_inbox.curve_history(spark, str(tmp_path), "gas").collect())
    assert curve == [(28, 4, 2), (29, 5, 3)]
