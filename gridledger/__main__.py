"""Command line: run one query or job over a folder of input tables.

    python -m gridledger daily_settlement /data/energy --out /data/out/daily --format parquet
    python -m gridledger --list

Without ``--out`` the first rows are shown. A cluster supplies its own
master and ``spark.checkpoint.dir`` through spark-submit.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gridledger.plans import curve_reports, curves, feed, jobs, ledger_checks, prices, settlement, workbooks

PLAN_MODULES = [settlement, prices, workbooks, curves, curve_reports, feed, ledger_checks, jobs]


def available() -> dict:
    """Every runnable query: functions of (spark, tables_dir) in the plan modules."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridledger", description="Run a gridledger query or job.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query or missing tables folder; known: {', '.join(sorted(queries))}")
    spark = SparkSession.builder.appName(f"gridledger-{args.query}").getOrCreate()
    df = queries[args.query](spark, args.tables_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
