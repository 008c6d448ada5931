"""Tests for physical query plans and for query behavior on empty tables."""

from __future__ import annotations

import re

import pytest

from cohortloom.jobs import full_run
from cohortloom.plans import campaigns, catalog, orders, profiles
from tests.support import get_physical_plan

QUERIES = catalog.get_named_queries()
REQUIRED_OPTIONS = {"events_for_customer": {"scope": "1"}}

# These queries report columns, rules or totals, so they return rows even for empty input tables.
NON_EMPTY_QUERIES = {
    "overview_subtotals",
    "typed_scan",
    "constraint_audit",
    "append_rows",
    "full_run",
}


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_no_cross_join_or_row_udf_and_handles_empty_tables(
    spark, empty_dir, computed, name
):
    result_df = QUERIES[name](spark, empty_dir, **REQUIRED_OPTIONS.get(name, {}))
    for df in [*computed, result_df]:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
        )
    assert bool(result_df.collect()) == (name in NON_EMPTY_QUERIES)


def test_date_window_and_status_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(orders.paid_orders_in_window(spark, sample_dir))
    pushed_filters = plan.split("PushedFilters")[1]
    assert "GreaterThanOrEqual(created_at,2025-01-01T00:00)" in pushed_filters
    assert "LessThan(created_at,2026-01-01T00:00)" in pushed_filters
    assert "EqualTo(status,paid)" in pushed_filters


def test_campaign_conversion_reuses_first_touch_exchange(spark, sample_dir):
    first_touch_plan = get_final_plan(campaigns.first_touch(spark, sample_dir))
    conversion_plan = get_final_plan(campaigns.campaign_conversion(spark, sample_dir))
    assert conversion_plan.count("Generate") == first_touch_plan.count("Generate") > 0
    assert (
        conversion_plan.count("Scan parquet") == 2
        and "ReusedExchange" in conversion_plan
    )


@pytest.mark.parametrize(
    "query",
    [profiles.top_skills, profiles.skill_leaders, orders.product_margin_leaders],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, sample_dir))
    )
