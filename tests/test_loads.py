"""Tests for constraint-checked loads, compared with a row-by-row reference implementation."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from cohortloom import model
from cohortloom.jobs import loads, order_lines
from cohortloom.operators import constraints, sales
from cohortloom.plans import loading
from cohortloom.sources.tables import Tables
from tests import one_by_one
from tests.support import to_arrow_table, assert_same_rows, read_rows, collect_rows


def read_stored_rows(input_dir, table):
    return [tuple(row.values()) for row in read_rows(input_dir, table)]


def test_retail_load_matches_row_by_row_inserts(spark, data_dir, warehouse):
    expected = one_by_one.simulate_load(data_dir, model.RETAIL_TABLES)

    receipts_df = loading.retail_model_load(spark, data_dir, warehouse.folder.path)

    outcomes = [
        (request_id, name, outcome)
        for request_id, (name, outcome, _) in expected.items()
    ]
    assert_same_rows(receipts_df, outcomes)
    assert_same_rows(
        warehouse.read(loads.RETAIL_INGESTION.quarantine).select(*receipts_df.columns),
        [row for row in outcomes if row[2] != "accepted"],
    )
    for table in model.RETAIL_TABLES:
        inserted_rows = (
            row for name, _, row in expected.values() if row and name == table.name
        )
        new_rows = [tuple(row.values()) for row in inserted_rows]
        assert new_rows
        assert_same_rows(
            warehouse.read(table.name), read_stored_rows(data_dir, table) + new_rows
        )


def test_profile_load_matches_row_by_row_inserts(spark, data_dir, warehouse):
    expected = one_by_one.simulate_load(data_dir, model.PROFILE_TABLES)

    receipts_df = loading.profile_model_load(spark, data_dir, warehouse.folder.path)

    assert_same_rows(
        receipts_df.drop("new_id"),
        [
            (request_id, name, outcome, row and row.get("person_id", row["id"]))
            for request_id, (name, outcome, row) in expected.items()
        ],
    )
    new_ids = dict(
        collect_rows(receipts_df.filter("new_id IS NOT NULL"), "request_id", "new_id")
    )
    for table in model.PROFILE_TABLES:
        existing_rows = read_stored_rows(data_dir, table)
        new_rows = {
            request_id: row
            for request_id, (name, _, row) in expected.items()
            if row and name == table.name
        }
        if table.assigns_ids:
            new_rows = {
                request_id: row | {"id": new_ids.pop(request_id)}
                for request_id, row in new_rows.items()
            }
            ids = [
                max(row[0] for row in existing_rows),
                *(row["id"] for row in new_rows.values()),
            ]
            assert ids == sorted(set(ids))
        assert_same_rows(
            warehouse.read(table.name),
            existing_rows + [tuple(row.values()) for row in new_rows.values()],
        )
    assert not new_ids


def test_incremental_load_processes_only_new_requests(make_tables, warehouse):
    skill_json = '{"person_id":1,"name":"SQL","level":3,"years":2}'
    person_rows = [(1, "A", "B", "C", "D", 0, "")]
    initial_requests = [
        (10, "2026-07-01", "person_skills", skill_json),
        (20, "2026-07-01", "persons", "{}"),
    ]
    late_requests = [(15, "2026-07-02", "person_skills", skill_json)]

    for inbox_rows in (initial_requests, initial_requests + late_requests):
        source = make_tables(persons=person_rows, inbox_records=inbox_rows)
        receipts_df = loads.load_records(warehouse, source, loads.PROFILE_INGESTION)

    assert_same_rows(
        receipts_df.select("request_id", "outcome", "row_id"),
        [(10, "accepted", 1), (15, "accepted", 2), (20, "null", None)],
    )
    assert warehouse.read("person_skills").count() == 2
    assert warehouse.read("persons").count() == 1
    assert warehouse.read(loads.PROFILE_INGESTION.quarantine).count() == 1


def test_order_line_batches_match_sequential_appends(spark, data_dir, warehouse):
    expected_report, appended_lines = one_by_one.append_line_batches(data_dir)

    report_df = loading.order_items_batch_append(spark, data_dir, warehouse.folder.path)

    assert_same_rows(report_df, expected_report)
    expected_lines = read_stored_rows(data_dir, model.ORDER_ITEMS) + appended_lines
    assert_same_rows(warehouse.read("shop_order_items"), expected_lines)
    rejected_count = sum(
        request_count - appended_count
        for _, request_count, _, appended_count in expected_report
    )
    assert warehouse.read(order_lines.LINES.quarantine).count() == rejected_count


def test_rerun_does_not_duplicate_or_reopen_batches(make_tables, warehouse):
    def make_request(request_id, batch_id, product_id):
        return (request_id, batch_id, "2026-07-01", 1, product_id, 1, "2", None, True)

    base_data = {
        "shop_orders": [(1, 1, "paid", "2025-01-01")],
        "shop_products": [(1, "1"), (2, "1"), (3, "1")],
    }
    initial_requests = [make_request(1, 1, 1)]
    new_requests = [make_request(2, 1, 2), make_request(3, 2, 1), make_request(4, 3, 3)]

    for inbox_rows in (initial_requests, initial_requests + new_requests):
        source = make_tables(inbox_order_items=inbox_rows, **base_data)
        report_df = order_lines.append_line_batches(warehouse, source)

    assert_same_rows(
        report_df,
        [(1, 1, "accepted", 1), (2, 1, "duplicate", 0), (3, 1, "accepted", 1)],
    )
    quarantined_df = warehouse.read(order_lines.LINES.quarantine).select(
        "request_id", "outcome"
    )
    assert_same_rows(quarantined_df, [(2, "closed"), (3, "duplicate")])
    assert_same_rows(
        warehouse.read("shop_order_items"), [(1, 1, 1, 2, 0), (1, 3, 1, 2, 0)]
    )


def test_restated_margins_match_full_recompute(spark, data_dir, warehouse):
    source = Tables.in_folder(spark, data_dir)
    _, appended_lines = one_by_one.append_line_batches(data_dir)
    late_lines_df = spark.createDataFrame(
        to_arrow_table(model.ORDER_ITEMS, appended_lines)
    )
    updated_source = source.with_table(
        model.ORDER_ITEMS, source.order_items.unionByName(late_lines_df)
    )
    old_margins = {
        row[0]: row for row in collect_rows(sales.build_order_margins(source))
    }
    new_margins = {
        row[0]: row for row in collect_rows(sales.build_order_margins(updated_source))
    }
    expected = [
        (
            (
                order_id,
                "update",
                *old_margins[order_id][3::2],
                *new_margins[order_id][3::2],
            )
            if order_id in old_margins
            else (order_id, "insert", None, None, *new_margins[order_id][3::2])
        )
        for order_id in {line[0] for line in appended_lines} & new_margins.keys()
    ]

    restated_df = loading.late_lines_restatement(spark, data_dir, warehouse.folder.path)

    assert_same_rows(restated_df, expected)
    assert_same_rows(order_lines.restate_margins(warehouse, source), expected)
    assert_same_rows(warehouse.read(order_lines.MARGINS), new_margins.values())


def test_repeated_restatement_keeps_one_row_per_order(make_tables, warehouse):
    base_data = {
        "shop_orders": [(1, 1, "paid", "2025-01-01"), (2, 1, "paid", "2025-01-01")],
        "shop_products": [(1, "1"), (2, "1"), (3, "1")],
        "shop_order_items": [(1, 1, 1, "10", None)],
    }
    for product_id in (2, 3):
        inbox_rows = [
            (
                10 * product_id + order_id,
                product_id,
                "2026-07-01",
                order_id,
                product_id,
                1,
                "5",
                None,
                True,
            )
            for order_id in (1, 2)
        ]
        source = make_tables(inbox_order_items=inbox_rows, **base_data)
        order_lines.append_line_batches(warehouse, source)
        restated_df = order_lines.restate_margins(warehouse, source)

    assert_same_rows(
        restated_df, [(1, "update", 10, 9, 20, 17), (2, "insert", None, None, 10, 8)]
    )


def test_append_resolves_columns_by_name_and_applies_defaults(spark, warehouse):
    now = datetime(2026, 7, 1, 8)
    customers_df = spark.sql("VALUES (NULL, 1), (1, 2) AS t(referrer_id, id)")
    events_df = spark.sql(
        """VALUES ('{"campaign":"A"}', 2), ('{}', 2) AS t(payload, customer_id)"""
    )

    loads.append_rows(warehouse, model.CUSTOMERS, customers_df, now)
    loads.append_rows(warehouse, model.EVENTS, events_df, now)

    assert_same_rows(warehouse.read("shop_customers"), [(1, None, now), (2, 1, now)])
    assert_same_rows(
        warehouse.read("shop_events"),
        [
            (1, 2, now, '{"campaign":"A"}', True, "A", "A", "A"),
            (2, 2, now, "{}", False, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ("(2, 1.0), (1, 1.0) AS t(id, cost)", "1 duplicate in id"),
        ("(2, 1.0), (3, NULL) AS t(id, cost)", "1 null in cost"),
        ("(2, 100000000) AS t(id, cost)", "1 type in cost"),
        ("(2, 1.0) AS t(id, price)", "no column price"),
    ],
)
def test_single_constraint_violation_rejects_entire_append(
    spark, warehouse, rows, complaint
):
    loads.append_rows(
        warehouse, model.PRODUCTS, spark.sql("VALUES (1, 3.50005) AS t(id, cost)")
    )

    with pytest.raises(loads.ConstraintViolationError, match=complaint):
        loads.append_rows(warehouse, model.PRODUCTS, spark.sql(f"VALUES {rows}"))

    assert collect_rows(warehouse.read("shop_products")) == [(1, Decimal("3.5001"))]


def test_assigned_ids_preserve_order_when_request_ids_span_int64_range(
    spark, as_if_huge
):
    requests_df = spark.range(-100, 100).selectExpr(
        "id * 90000000000000000 AS request_id"
    )
    numbered_df = constraints.assign_ids(requests_df, 41, ["request_id"])
    assert [row.id for row in numbered_df.orderBy("request_id").collect()] == list(
        range(42, 242)
    )
