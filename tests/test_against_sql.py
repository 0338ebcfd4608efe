"""Check that every plan with a reference SQL query returns the same rows as that query in DuckDB."""

import pytest

from ballotmill.jobs.catalog import get_all_plans
from ballotmill.jobs.stated_sql import load_sql_statements
from tests.support import assert_same_rows, run_sql

PLANS = get_all_plans()


@pytest.mark.parametrize("name", sorted(PLANS.keys() & load_sql_statements().keys()))
def test_plan_matches_reference_sql(spark, data_dir, name):
    result = PLANS[name](spark, data_dir)
    expected = run_sql(name, data_dir)
    assert all(list(row) == result.columns for row in expected[:1])
    assert_same_rows(result, expected)
