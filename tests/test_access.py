"""Tests for row-level access control that scopes reads to one customer."""

from __future__ import annotations

import pytest

from cohortloom import cli
from cohortloom.operators import access
from cohortloom.plans import customers
from tests.support import get_physical_plan, collect_rows, write_tables

EVENT_ROWS = [(1, 7, "2025-01-01", "{}"), (2, 2**40, "2025-01-01", "{}")]


@pytest.mark.parametrize(
    "scope", [None, "", "seven", "7.0", "1_0", "7 OR true", str(2**63)]
)
def test_rejects_missing_or_invalid_scope(make_tables, scope):
    with pytest.raises(access.InvalidScopeError):
        access.events_for_customer(make_tables().events, scope)


def test_downstream_filter_cannot_bypass_scope(make_tables):
    events = make_tables(shop_events=EVENT_ROWS).events
    scoped_df = access.events_for_customer(events, str(2**40))
    assert collect_rows(scoped_df.filter("id = 1 OR true"), "id") == [(2,)]
    assert access.events_for_customer(events, "8").isEmpty()
    assert events.count() == 2


def test_view_scope_is_isolated_per_session(spark, tmp_path):
    folder = write_tables(tmp_path, shop_events=EVENT_ROWS)
    session_a = spark.newSession()
    session_b = spark.newSession()
    for session in (session_a, session_b):
        access.create_scoped_view(session, f"{folder}/shop_events.parquet")

    def collect_visible_ids():
        return [
            collect_rows(session.sql("SELECT id FROM scoped_events"))
            for session in (session_a, session_b)
        ]

    assert collect_visible_ids() == [[], []]
    access.set_scope(session_a, "7")
    assert collect_visible_ids() == [[(1,)], []]
    assert "EqualTo(customer_id,7)" in get_physical_plan(
        session_a.table("scoped_events")
    )
    access.set_scope(session_b, str(2**40))
    access.set_scope(session_a, None)
    assert collect_visible_ids() == [[], [(2,)]]


def test_recreating_view_preserves_scope_and_registers_no_other_tables(spark, tmp_path):
    session = spark.newSession()
    events_path = (
        f"{write_tables(tmp_path, shop_events=EVENT_ROWS)}/shop_events.parquet"
    )
    access.create_scoped_view(session, events_path)
    access.set_scope(session, "7")
    access.create_scoped_view(session, events_path)

    assert [table.name for table in session.catalog.listTables()] == [
        access.SCOPED_VIEW
    ]
    assert collect_rows(session.table(access.SCOPED_VIEW), "id") == [(1,)]


def test_query_and_cli_require_explicit_scope(spark, empty_dir):
    with pytest.raises(access.InvalidScopeError):
        customers.events_for_customer(spark, empty_dir)
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "events_for_customer", empty_dir])
