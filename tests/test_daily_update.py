"""Tests that the daily job keeps per-row overhead low and commits concurrent stages in order."""

from __future__ import annotations

from decimal import Decimal
from threading import Event

import pytest

from cohortloom import model
from cohortloom.functions import money
from cohortloom.jobs import daily_update, ingest, order_lines
from cohortloom.operators import records
from cohortloom.sources.warehouse import Append, ConcurrentWrite, Replace, Warehouse
from tests.support import get_physical_plan, collect_rows
from tests.test_live_warehouse import SHOP_DATA, stop


def test_inboxes_load_concurrently_and_summary_counts_avoid_sort_aggregate(
    make_tables, warehouse, monkeypatch
):
    original_append = order_lines.append_line_batches
    original_ingest = ingest.ingest_events
    ingest_started = Event()

    def append_after_ingest_starts(*args):
        assert ingest_started.wait(20)
        return original_append(*args)

    def signal_and_ingest(*args):
        ingest_started.set()
        return original_ingest(*args)

    monkeypatch.setattr(order_lines, "append_line_batches", append_after_ingest_starts)
    monkeypatch.setattr(ingest, "ingest_events", signal_and_ingest)
    summary = daily_update.run(warehouse, make_tables(**SHOP_DATA))

    _, *plan_nodes = get_physical_plan(summary).split("\n\n")
    assert not [
        node for node in plan_nodes if "SortAggregate" in node and "count(" in node
    ]
    assert collect_rows(summary) == [(1, False, 2, 1, 10, 6, 10, 2, 2, "B")]


def test_validation_does_not_iterate_schema_fields_per_request(make_tables):
    parsed_df = records.parse_bodies(make_tables().inbox_records, model.RETAIL_TABLES)
    plan = get_physical_plan(
        parsed_df.select(records.first_body_error(model.RETAIL_TABLES))
    )
    assert "lambda field" not in plan


@pytest.mark.parametrize(
    "amount", ["0.01", "-0.07", "999999999999.99", "-999999999999.99"]
)
def test_sum_cents_is_exact_beyond_bigint_range(spark, amount):
    amounts_df = spark.range(200_000).selectExpr(
        f"CAST('{amount}' AS {money.MONEY_TYPE}) AS amount"
    )
    total_df = amounts_df.select(money.to_cents("amount").alias("cents")).agg(
        money.sum_cents("cents")
    )
    assert collect_rows(total_df) == [(200_000 * Decimal(amount),)]


def test_concurrent_stages_commit_in_order(spark, warehouse):
    second_started, table_snapshots = Event(), []

    def first_stage(stage_warehouse):
        assert second_started.wait(20)
        stage_warehouse.publish(Replace("a", spark.range(1)))
        table_snapshots.append(Warehouse(spark, warehouse.folder.path).table_names())

    def second_stage(stage_warehouse):
        second_started.set()
        stage_warehouse.create_missing({"b": "id bigint"})

    warehouse.side_by_side(first_stage, second_stage)
    assert (table_snapshots, warehouse.table_names()) == ([["a"]], ["a", "b"])


def test_failed_stage_prevents_later_commits(spark, warehouse):
    with pytest.raises(InterruptedError):
        warehouse.side_by_side(
            stop,
            lambda stage_warehouse: stage_warehouse.publish(
                Replace("t", spark.range(1))
            ),
        )
    assert Warehouse(spark, warehouse.folder.path).table_names() == []


def test_write_conflict_with_earlier_stage_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentWrite):
        warehouse.side_by_side(
            lambda stage_warehouse: stage_warehouse.publish(
                Append("t", spark.range(1))
            ),
            lambda stage_warehouse: stage_warehouse.publish(
                Append("t", spark.range(5, 6))
            ),
        )
    assert collect_rows(warehouse.read("t")) == [(0,)]
