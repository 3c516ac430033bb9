"""Checks on physical plans: shuffles, joins, Python evaluation, windows and scan pruning."""

import re

import pytest

from gridledger.plans import curve_reports, curves, feed, ledger_checks, workbooks

QUERY_MODULES = [curves, feed, curve_reports, ledger_checks, workbooks]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _queries():
    for module in QUERY_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("label,fn", list(_queries()))
def test_no_python_cartesian_or_unpartitioned_window(spark, sf0001, label, fn):
    plan = _plan(fn(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, label
    assert not any(node in plan for node in PYTHON_NODES), label
    for window in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert window.strip(), f"{label}: window without partitionBy"


def test_curve_alignment_shuffles_by_keys_that_grow_with_the_history(spark, sf0001):
    df = curves.power_curves(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    main = plan.split("InMemoryRelation")[0]
    shuffles = [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", main)]
    assert sorted(keys for keys in shuffles if "strip" in keys) == [["source_file", "strip"], ["trade_date", "strip"]] * (
        main.count("== Initial Plan ==") + 1 if "== Initial Plan ==" in main else 1)
    assert "Window" in main
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_report_lines_are_never_shuffled_by_hub_or_product(spark, sf0001):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query in (curves.power_curves, curves.gas_curves, curves.curve_history_panel, feed.model_feed):
            plan = _plan(query(spark, sf0001))
            assert not re.search(r"Exchange hashpartitioning\([^)]*(hub|product)#", plan), query.__name__
            assert "PushedFilters" in plan and "In(hub" in plan, query.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
