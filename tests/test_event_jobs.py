"""Tests for the event ingestion and campaign history jobs."""

from __future__ import annotations

from datetime import datetime

import pytest
from cohortloom.jobs import campaigns, ingest
from cohortloom.plans import catalog
from tests.support import assert_same_rows, collect_rows

# One customer's events as (id, batch, day of January, campaign). The last one arrives late.
SAMPLE_EVENTS = [
    (1, 1, 1, '"A"'),
    (2, 1, 2, '"A"'),
    (3, 2, 3, "null"),
    (4, 3, 5, '"B"'),
    (5, 3, 4, '"C"'),
]


def make_sample_tables(make_tables):
    inbox_rows = [
        (
            request_id,
            batch_id,
            "2026-07-01",
            1,
            datetime(2025, 1, day),
            False,
            f'{{"campaign":{campaign}}}',
        )
        for request_id, batch_id, day, campaign in SAMPLE_EVENTS
    ]
    return make_tables(
        shop_customers=[(1, None, "2025-01-01")], inbox_events=inbox_rows
    )


def select_period_days(history_df):
    return history_df.selectExpr(
        "campaign", "day(valid_from)", "day(valid_to)", "current"
    )


def test_per_event_merge_closes_previous_period_on_each_touch(make_tables, warehouse):
    history_df = ingest.merge_into_history(warehouse, make_sample_tables(make_tables))
    assert_same_rows(
        select_period_days(history_df),
        [
            ("A", 1, 2, False),
            ("A", 2, 5, False),
            ("B", 5, 4, False),
            ("C", 4, None, True),
        ],
    )


def test_batch_merge_closes_periods_on_any_event_and_inserts_touches_as_current(
    make_tables, warehouse
):
    history_df = ingest.merge_into_history_by_batch(
        warehouse, make_sample_tables(make_tables)
    )
    assert_same_rows(
        select_period_days(history_df),
        [
            ("A", 1, 3, False),
            ("A", 2, 3, False),
            ("B", 5, None, True),
            ("C", 4, None, True),
        ],
    )


def test_duplicate_keys_are_reported_and_retained(make_tables, warehouse):
    event_rows = [(n, 1, "2025-01-01", '{"campaign":"A"}') for n in (1, 2)]
    history_df = campaigns.build_history(
        warehouse, make_tables(shop_events=event_rows).events
    )
    assert history_df.count() == 2
    assert collect_rows(warehouse.read(campaigns.REPEATED_KEYS_TABLE)) == [
        (1, "A", datetime(2025, 1, 1), 2)
    ]


def test_rejects_second_job_writing_to_same_history(make_tables, warehouse):
    ingest.ingest_events(warehouse, make_sample_tables(make_tables))
    with pytest.raises(ValueError, match="apply every event twice"):
        ingest.merge_into_history(warehouse, make_sample_tables(make_tables))
