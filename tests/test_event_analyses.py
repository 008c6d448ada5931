"""Tests for payload search, sessionization and basket analysis with hand-computed results."""

from __future__ import annotations

import json

import pytest

from cohortloom import model
from cohortloom.operators.payload_search import find_matching_events
from cohortloom.plans import campaigns, customers, orders
from tests.support import assert_same_rows, read_rows, write_tables

# Maps each pattern to (matching, non-matching) payloads. Some are intentionally malformed.
SEARCH_CASES = {
    '{"n":4417.0}': (
        ['{"n":4417}', '{"n": 4.417e3}', '{"\\u006e":4417.00}'],
        ['{"n":"4417"}', '{"n":[4417]}'],
    ),
    '{"n":9007199254740993}': (['{"n":9007199254740993}'], ['{"n":9007199254740992}']),
    '{"a.b":null}': (
        ['{"a.b":null}'],
        ['{"a":{"b":null}}', '{"a.b":"null"}', '{"a.b":null} 1'],
    ),
    '{"s":"é"}': (
        ['{"s":"\\u00e9"}'],
        ['{"s":"é"}', '{"S":"é"}', '{"s":"é","s":"é"}'],
    ),
    '{"t":"1"}': (['{"t":"1"}'], ['{"t":1,"u":"1"}', '"{\\"t\\":\\"1\\"}"']),
    '{"l":[true,{"k":[]}]}': (
        ['{"l":[{"k":[1],"j":2},0,true]}'],
        ['{"l":[1,{"k":[]}]}', '{"l":[true,{"k":{}}]}'],
    ),
    "[[null]]": (["[1,[2,null]]"], ["[null]", "null"]),
}


def contains(value: object, pattern: object) -> bool:
    if type(value) is not type(pattern):
        return False
    if isinstance(pattern, dict):
        return all(
            key in value and contains(value[key], subpattern)
            for key, subpattern in pattern.items()
        )
    if isinstance(pattern, list):
        return all(
            any(contains(element, subpattern) for element in value)
            for subpattern in pattern
        )
    return value == pattern


def test_json_containment_matches_on_type_and_value(make_tables):
    payloads = [
        payload for case in SEARCH_CASES.values() for group in case for payload in group
    ]
    event_rows = [
        (event_id, 1, "2025-01-01", payload)
        for event_id, payload in enumerate(payloads)
    ]
    matches_df = find_matching_events(
        make_tables(shop_events=event_rows).events, list(SEARCH_CASES)
    )
    expected = [
        (pattern_no, payload)
        for pattern_no, (matching, _) in enumerate(SEARCH_CASES.values(), 1)
        for payload in matching
    ]
    assert_same_rows(matches_df.select("pattern_no", "payload"), expected)


def test_payload_search_matches_brute_force_on_sample_data(spark, sample_dir):
    patterns = [
        json.loads(pattern, parse_int=float) for pattern in campaigns.PAYLOAD_PATTERNS
    ]
    events = (
        (row["id"], json.loads(row["payload"], parse_int=float))
        for row in read_rows(sample_dir, model.EVENTS)
    )
    expected = [
        (pattern_no, event_id)
        for event_id, payload in events
        for pattern_no, pattern in enumerate(patterns, 1)
        if contains(payload, pattern)
    ]
    assert_same_rows(
        campaigns.payload_search(spark, sample_dir).select("pattern_no", "id"), expected
    )


@pytest.mark.parametrize("patterns", [[], ["{"], ["NaN"]])
def test_rejects_invalid_patterns(make_tables, patterns):
    with pytest.raises(ValueError):
        find_matching_events(make_tables().events, patterns)


def test_visit_and_sales_window_end_exactly_thirty_minutes_after_last_event(
    spark, tmp_path
):
    events = [
        ("10:00:00", None),
        ("10:30:00", "B"),
        ("10:30:00", "A"),
        ("11:00:00.000001", None),
    ]
    order_times = ["09:59:59.999999", "10:00:00", "11:00:00", "11:30:00.000002"]
    input_dir = write_tables(
        tmp_path,
        shop_events=[
            (n, 1, f"2025-01-01 {event_time}", json.dumps({"campaign": campaign}))
            for n, (event_time, campaign) in enumerate(events)
        ],
        shop_products=[(1, "1")],
        shop_orders=[
            (n, 1, "paid", f"2025-01-01 {order_time}")
            for n, order_time in enumerate(order_times)
        ],
        shop_order_items=[(n, 1, 1, "3", None) for n in range(len(order_times))],
    )
    visits_df = customers.customer_visits(spark, input_dir).drop(
        "customer_id", "started_at", "ended_at"
    )
    assert_same_rows(visits_df, [(1, 3, "B", 2, 6, 4), (2, 1, None, 0, 0, 0)])


def test_products_bought_together_counts_only_paid_orders_and_known_products(
    spark, tmp_path
):
    baskets = {1: [1, 2, 3], 2: [1, 2], 3: [1, 9], 4: [9], 5: [2, 3]}
    input_dir = write_tables(
        tmp_path,
        shop_products=[(n, "1") for n in (1, 2, 3)],
        shop_orders=[
            (n, 1, "PAID" if n == 5 else "paid", "2025-01-01") for n in baskets
        ],
        shop_order_items=[
            (n, product_id, 1, "1", None) for n in baskets for product_id in baskets[n]
        ],
    )
    assert_same_rows(
        orders.products_bought_together(spark, input_dir, count=1),
        [(1, 1, 2, 2, 2 / 3, 1), (2, 1, 1, 2, 1, 1), (3, 1, 1, 1, 1, 1)],
    )
