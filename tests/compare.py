"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

_TIME_ZONE_CLEAN = "SET TimeZone = 'UTC'"


def duckdb_rows(tables_dir: str, sql: str, where: dict[str, str] | None = None):
    """Run ``sql`` over views of the folder's tables; ``where`` restricts a table's rows."""
    con = duckdb.connect()
    con.execute(_TIME_ZONE_CLEAN)
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        cond = (where or {}).get(name, "TRUE")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}') WHERE {cond}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, columns: list[str] | None = None,
                     where: dict[str, str] | None = None):
    """Spark rows equal the DuckDB rows as multisets, with a float tolerance."""
    cols, expected = duckdb_rows(tables_dir, sql, where)
    columns = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    actual = [tuple(r) for r in spark_df.select(*columns).collect()]
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs sql {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert all(_same(x, y) for x, y in zip(ra, re_)), f"row differs:\n spark {ra}\n sql   {re_}"
