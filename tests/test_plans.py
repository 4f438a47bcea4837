"""Compare each plan with its equivalent SQL query on edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from tradeloom.plans.catalog import PLANS

# These plans return their initial cluster centers even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"refine_centers": 5}


def sql_of(name: str) -> str | None:
    module = f"{PLANS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", list(filter(sql_of, PLANS)))
def test_plan_matches_sql(side_by_side, tables, name):
    def check(spark, name):
        result = PLANS[name](spark, tables)
        assert_matches_sql(result, tables, sql_of(name))
        physical_plan = result._jdf.queryExecution().executedPlan().toString()
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert slow_operator not in physical_plan

    side_by_side(check)


@pytest.mark.parametrize("name", PLANS)
def test_plan_accepts_empty_tables(side_by_side, empty_tables, name):
    def check(spark, name):
        result = PLANS[name](spark, empty_tables)
        if sql := sql_of(name):
            assert_matches_sql(result, empty_tables, sql)
        else:
            assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    side_by_side(check)
