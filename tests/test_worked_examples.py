"""Test queries against hand-computed results on a small dataset of boundary cases."""

from __future__ import annotations

from datetime import date

import pytest

from cohortloom.plans import catalog
from tests.support import assert_same_rows, write_tables

DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
MAR = date(2025, 3, 1)
APR = date(2025, 4, 1)
MAY = date(2025, 5, 1)

SHOP_DATA = {
    "shop_customers": [
        (1, None, "2024-12-01"),
        (2, 1, "2024-12-01"),
        (3, 2, "2024-12-01"),
    ],
    "shop_products": [(1, "4"), (2, "1")],
    "shop_orders": [
        (1, 1, "paid", "2025-01-31"),
        (2, 1, "paid", "2025-02-10"),
        (3, 1, "paid", "2025-02-10"),
        (4, 1, "paid", "2025-05-01"),
        (5, 2, "cancelled", "2025-01-05"),
        (6, 2, "paid", "2025-03-01"),
        (7, 3, "paid", "2024-12-31"),
        (8, 3, "pending", "2025-02-01"),
    ],
    "shop_order_items": [
        (1, 1, 1, "30", None),
        (2, 1, 1, "20", None),
        (3, 2, 1, "10", None),
        (4, 1, 1, "40", None),
        (6, 2, 1, "100", "0.5"),
        (8, 1, 1, "5", None),
    ],
    "shop_payments": [
        (1, "10", "2025-01-01"),
        (1, "20", "2025-02-01"),
        (2, "19.99", "2025-02-10"),
        (3, "10.01", "2025-02-10"),
        (8, "5", "2025-02-01"),
    ],
    # Events 1 and 5 occur exactly 30 days before a sale. Event 4 arrives late and falls just
    # outside that attribution window.
    "shop_events": [
        (1, 1, "2025-01-01", '{"campaign":"A"}'),
        (2, 1, "2025-01-31", '{"campaign":"B"}'),
        (3, 1, "2025-01-31", '{"campaign":"B"}'),
        (4, 1, "2024-12-31 23:59:59.999999", '{"campaign":"a "}'),
        (5, 2, "2025-01-30", '{"campaign":"B"}'),
        (6, 3, "2025-02-01", '{"campaign":null,"n":1}'),
    ],
    "person_skills": [
        (1, 1, "SQL", 3, 2, None),
        (2, 1, " sql ", 4, 0, None),
        (3, 2, "Sql", 2, 4, None),
        (4, 2, " ", 5, 9, None),
    ],
    "person_projects": [
        (1, 1, "a", "dev", "bank", "2025-01-01", "2025-01-11", None, "SQL, sql"),
        (2, 1, "b", "dev", "bank", "2025-01-06", "2025-01-21", None, "Go,Sql"),
        (3, 2, "c", "dev", "bank", "2025-01-01", None, None, "SQLite"),
        (4, 2, "d", "dev", "bank", "2025-01-01", None, None, None),
    ],
}

# Query name -> (space-separated select expressions, expected rows).
EXPECTED = {
    "multi_touch_attribution": ("*", [("A", 0.5, 15), ("B", 3.5, 95), (None, 1, 40)]),
    "sales_campaign_as_of": (
        "order_id campaign day(touched_at)",
        [(1, "B", 31), (2, "B", 31), (3, "B", 31), (4, "B", 31), (6, "B", 30)],
    ),
    "campaign_conversion": (
        "*",
        [("a ", 1, 0, 0, None), ("B", 1, 1, 1, 720), (None, 1, 0, 0, None)],
    ),
    "campaign_spells": (
        "customer_id spell_no campaign day(valid_to) touches",
        [
            (1, 1, "a ", 1, 1),
            (1, 2, "A", 31, 1),
            (1, 3, "B", None, 2),
            (2, 1, "B", None, 1),
        ],
    ),
    "campaign_transitions": ("*", [("a ", "A", 1, 1), ("A", "B", 1, 1)]),
    "campaign_history_audit": ("*", [(1, 4, 1, 1, 1)]),
    "campaign_audience_by_month": ("*", [(DEC, "a ", 1), (JAN, "B", 2), (FEB, "B", 2)]),
    "campaign_spellings": ("*", [("A", "A", 1), ("A", "a ", 1)]),
    "payload_key_profile": (
        "payload_key value_type event_count customers",
        [
            ("campaign", "string", 5, 2),
            ("campaign", "null", 1, 1),
            ("n", "number", 1, 1),
        ],
    ),
    "build_payloads": (
        "min(payload) max(payload)",
        [
            (
                '{"customer_id":1,"utm_campaign":"A"}',
                '{"customer_id":3,"utm_campaign":null}',
            )
        ],
    ),
    "customer_rfm": (
        "customer_id freq month(recency_date) monetary campaign",
        [(1, 4, 5, 100, "a "), (2, 1, 3, 50, "B")],
    ),
    "customer_rfm_min_campaign": (
        "customer_id event_count freq monetary campaign",
        [(1, 4, 16, 400, "A"), (2, 1, 1, 50, "B")],
    ),
    "rfm_scores": ("customer_id r_score f_score m_score", [(1, 3, 3, 3), (2, 1, 1, 1)]),
    "cohort_ltv_curve": (
        "campaign age revenue cum_margin ltv",
        [
            ("a ", 0, 30, 26, 30),
            ("a ", 1, 30, 51, 60),
            ("a ", 4, 40, 87, 100),
            ("B", 2, 50, 49, 50),
        ],
    ),
    "cohort_retention_matrix": (
        "cohort_month age rate",
        [(DEC, age, age == 0) for age in (0, 1, 2, 3, 5)]
        + [(JAN, age, 0.5) for age in (0, 1, 2, 4)],
    ),
    "retention_curve_fit": ("*", [(JAN, 3, 0.5, 0.5)]),
    "monthly_buyer_flows": (
        "*",
        [
            (DEC, 1, 1, 0, 0, 0),
            (JAN, 1, 1, 0, 0, 1),
            (FEB, 1, 0, 1, 0, 0),
            (MAR, 1, 1, 0, 0, 1),
            (MAY, 1, 0, 0, 1, 0),
        ],
    ),
    "repurchase_intervals": ("*", [(JAN, 1, 2, 45, 10, 80)]),
    "rule_set_comparison": ("*", [(JAN, JAN, 2, 1), (FEB, DEC, 1, 0)]),
    "payment_reconciliation": (
        "order_id state",
        [
            (1, "settled"),
            (2, "short"),
            (3, "over"),
            (4, "missing"),
            (6, "missing"),
            (8, "no_sale"),
        ],
    ),
    "product_margin_leaders": (
        "*",
        [(JAN, 1, 2, 2, 60, 58), (JAN, 2, 1, 2, 50, 42), (APR, 1, 1, 1, 40, 36)],
    ),
    "repeated_orders": ("order_id first_order_id revenue", [(3, 2, 10)]),
    "referral_revenue_by_depth": (
        "*",
        [(1, 1, 1, 1, 50), (1, 2, 1, 0, 0), (2, 1, 1, 0, 0)],
    ),
    "skill_leaders": ("*", [("sql", 1, 1, 8, 2), ("sql", 2, 2, 8, 2)]),
    "skills_backed_by_projects": ("*", [(1, "sql", 2, 2, 20), (2, "sql", 4, 0, 0)]),
    "stack_usage_by_domain": (
        "technology projects people share",
        [("sql", 2, 1, 0.5), ("go", 1, 1, 0.25), ("sqlite", 1, 1, 0.25)],
    ),
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP_DATA)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop_dir, name):
    expressions, expected_rows = EXPECTED[name]
    result_df = catalog.get_named_queries()[name](spark, shop_dir)
    assert_same_rows(result_df.selectExpr(*expressions.split()), expected_rows)
