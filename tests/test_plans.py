"""Test that each plan with a reference SQL query returns exactly the same result."""

import pytest

from tests.support import assert_matches_sql, get_data_dir
from tonewatch.plans import all_plans
from tonewatch.plans.plain_sql import load_plan_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if load_plan_sql(plan)
}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, name):
    plan = PLANS_WITH_SQL[name]
    data_dir = get_data_dir("sf0.01")
    result = plan(spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, load_plan_sql(plan), data_dir)
