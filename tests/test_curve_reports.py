import pytest

from gridledger.plans import curve_reports, ledger_checks
from gridledger.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

QUERIES = [
    (curve_reports, "curve_day_change"), (curve_reports, "outright_gas_curves"),
    (curve_reports, "latest_curve_snapshot"), (curve_reports, "peak_offpeak_pairs"),
    (curve_reports, "latest_file_wins"), (curve_reports, "curve_coverage"),
    (curve_reports, "curve_history_retention"),
    (ledger_checks, "select_feed_files"), (ledger_checks, "ledger_date_formats"),
    (ledger_checks, "ledger_trade_date_fill"), (ledger_checks, "ledger_key_violations"),
    (ledger_checks, "ledger_unmapped_instruments"), (ledger_checks, "corrected_file_diff"),
    (ledger_checks, "trade_date_gaps"),
]


@pytest.mark.parametrize("module,name", QUERIES)
def test_matches_reference_sql(spark, sf001, module, name):
    assert_same_rows(getattr(module, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("module,name", QUERIES)
def test_odd_tables(spark, odd_dir, module, name):
    assert_same_rows(getattr(module, name)(spark, odd_dir), odd_dir, reference_sql(name))
