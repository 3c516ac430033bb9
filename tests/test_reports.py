import pytest

from gridledger.plans import  workbooks
from gridledger.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

QUERIES = [
    
    
    
    
    
    (workbooks, "workbook_total_check"), (workbooks, "interval_label_validation"),
    (workbooks, "interval_key_violations"), (workbooks, "quarantine_workbooks"),
    (workbooks, "plant_month_completeness"), (workbooks, "latest_attachment"),
    (workbooks, "statement_attachments"),
]


@pytest.mark.parametrize("module,name", QUERIES)
def test_matches_reference_sql(spark, sf001, module, name):
    assert_same_rows(getattr(module, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("module,name", QUERIES)
def test_odd_tables(spark, odd_dir, module, name):
    assert_same_rows(getattr(module, name)(spark, odd_dir), odd_dir, reference_sql(name))
