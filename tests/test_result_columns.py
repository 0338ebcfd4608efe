"""Schema contract tests for every plan: downstream systems depend on column names, order and types."""

import inspect
from pathlib import Path

import pytest

from ballotmill.jobs.catalog import get_all_plans

PLANS = get_all_plans()
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.mark.parametrize("name", PLANS)
def test_output_schema_matches_contract(spark, empty_dir, name):
    assert (
        ", ".join(map(" ".join, PLANS[name](spark, empty_dir).dtypes))
        == EXPECTED_COLUMNS[name]
    )


def test_result_plans_accept_selection_parameter():
    result_plans = [
        plan
        for plan in PLANS.values()
        if plan.__module__.endswith((".rankings", ".turnout", ".maps"))
    ]
    assert result_plans and all(
        "selection" in inspect.signature(plan).parameters for plan in result_plans
    )
