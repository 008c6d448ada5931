"""Tests for the cohort report on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest
from cohortloom.plans import cohorts
from cohortloom.rules import RULE_SETS
from tests.support import assert_same_rows, collect_rows, write_tables

DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
APR = date(2025, 4, 1)
PARAMETRIZE_RULE_SETS = pytest.mark.parametrize(
    "rules", RULE_SETS.values(), ids=RULE_SETS
)

# Minimal dataset that produces a full report: one cohort, two buyers and two campaigns.
TWO_BUYERS = {
    "shop_customers": [(n, None, "2025-01-01") for n in (1, 2, 3)],
    "shop_products": [(10, "3.50"), (11, "1.20")],
    "shop_orders": [
        (100, 1, "paid", "2025-01-10"),
        (101, 1, "paid", "2025-02-14"),
        (102, 2, "paid", "2025-01-20"),
    ],
    "shop_order_items": [
        (100, 10, 2, "9.90", "0.05"),
        (101, 11, 1, "4.50", "0"),
        (102, 10, 3, "9.50", "0.10"),
    ],
    "shop_events": [
        (1, 1, "2025-01-05", '{"utm_campaign":"Launch"}'),
        (2, 2, "2025-01-12", '{"campaign":"PromoA"}'),
    ],
}

# Six customers, each referred by the previous one. Order n has one unit with price 10 * n, cost 4.
REFERRAL_CHAIN = {
    "shop_customers": [(n, n - 1 or None, "2024-01-01") for n in range(1, 7)],
    "shop_products": [(1, "4")],
    "shop_orders": [
        (1, 1, "paid", "2025-01-10"),
        (2, 1, "paid", "2024-12-20"),
        (3, 1, "paid", "2026-02-14"),
        (4, 3, "paid", "2025-01-31"),
        (5, 3, "paid", "2025-02-28"),
        (6, 4, "cancelled", "2025-02-05"),
        (7, 5, "paid", "2025-04-01"),
        (8, 6, "paid", "2025-04-02"),
    ],
    "shop_order_items": [(n, 1, 1, 10 * n, None) for n in range(1, 8)],
    "shop_events": [
        (1, 1, "2025-01-01", '{"utm_campaign":"B"}'),
        (2, 1, "2025-01-02", '{"campaign":"A"}'),
        (3, 3, "2025-01-03", '{"campaign":"B"}'),
        (4, 5, "2025-01-04", '{"utm_campaign":null}'),
        (5, 5, "2025-01-05", '{"campaign":"C"}'),
    ],
}


def test_windowed_report_sorts_null_campaigns_last(spark, awkward_dir):
    keys = collect_rows(
        cohorts.ltv_by_cohort(spark, awkward_dir), "cohort_month", "campaign"
    )
    assert keys == sorted(keys, key=lambda key: (key[0], key[1] is None, key[1]))


def test_report_for_custom_date_range_is_queryable_as_view(spark, tmp_path):
    input_dir = write_tables(tmp_path, **REFERRAL_CHAIN)
    cohorts.ltv_by_cohort(spark, input_dir, FEB, date(2025, 2, 28), view="february")
    result_df = spark.sql(
        "SELECT cohort_month, orders, revenue FROM february WHERE campaign = 'B'"
    )
    assert_same_rows(result_df, [(FEB, 2, 90)])
