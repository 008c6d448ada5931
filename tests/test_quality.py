"""Test data quality checks on requests and stored tables against a row-by-row reference."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortloom import model
from cohortloom.plans import quality
from cohortloom.sources.tables import SchemaMismatch
from tests import one_by_one
from tests.support import assert_same_rows, read_rows, collect_rows, write_tables


@pytest.mark.parametrize(
    ("check", "kind"),
    [
        (quality.check_type_fit, "type"),
        (quality.check_not_null, "null"),
        (quality.check_ranges, "range"),
    ],
)
def test_value_checks_report_all_violations(spark, data_dir, check, kind):
    expected = [
        (request["request_id"], table.name, column, violation)
        for request, table, _, _, violations in one_by_one.validate_requests(data_dir)
        for column, violation in violations[kind].items()
    ]
    assert expected
    assert_same_rows(check(spark, data_dir), expected)


def test_unique_key_check_compares_typed_values(spark, data_dir):
    request_ids_by_key = defaultdict(list)
    for request, table, _, values, _ in one_by_one.validate_requests(data_dir):
        key = tuple(values[column] for column in table.key)
        if not table.assigns_ids and None not in key:
            request_ids_by_key[table, key].append(request["request_id"])
    stored_keys = {
        table: one_by_one.read_stored_keys(data_dir, table)
        for table in model.RECORD_TABLES
    }
    expected = [
        (
            request_id,
            table.name,
            len(request_ids),
            min(request_ids),
            key in stored_keys[table],
        )
        for (table, key), request_ids in request_ids_by_key.items()
        for request_id in request_ids
        if len(request_ids) > 1 or key in stored_keys[table]
    ]
    assert_same_rows(quality.check_unique_keys(spark, data_dir), expected)


def test_foreign_keys_may_reference_any_request(spark, data_dir):
    requests = one_by_one.validate_requests(data_dir)
    known_keys = {
        table.name: one_by_one.read_stored_keys(data_dir, table)
        for table in model.RECORD_TABLES
    }
    for _, table, _, values, _ in requests:
        known_keys[table.name].add((values.get("id"),))
    expected = [
        (request["request_id"], table.name, field.name, values[field.name])
        for request, table, _, values, _ in requests
        for field in table.foreign_keys
        if values[field.name] is not None
        and (values[field.name],) not in known_keys[field.parent]
    ]
    assert expected
    assert_same_rows(quality.check_foreign_keys(spark, data_dir), expected)


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, data_dir):
    expected = []
    for row in one_by_one.read_requests(data_dir, model.INBOX_EVENTS):
        is_omitted = row["time_omitted"]
        timestamp = row["received_at" if is_omitted else "happened_at"]
        expected.append(
            (
                "inbox_events",
                row["request_id"],
                "happened_at",
                is_omitted,
                timestamp,
                None,
            )
        )
    for row in one_by_one.read_requests(data_dir, model.INBOX_ORDER_ITEMS):
        is_omitted = row["discount_omitted"]
        discount = 0 if is_omitted else row["discount_pct"]
        expected.append(
            (
                "inbox_order_items",
                row["request_id"],
                "discount_pct",
                is_omitted,
                None,
                discount,
            )
        )
    for row, table, provided_fields, values, _ in one_by_one.validate_requests(
        data_dir
    ):
        if table == model.CUSTOMERS:
            is_omitted = "created_at" not in provided_fields
            timestamp = row["received_at"] if is_omitted else values["created_at"]
            expected.append(
                (
                    "inbox_records",
                    row["request_id"],
                    "created_at",
                    is_omitted,
                    timestamp,
                    None,
                )
            )
    assert_same_rows(quality.fill_defaults(spark, data_dir), expected)


def test_bounds_are_checked_after_rounding(spark, tmp_path):
    body_template = (
        '{"order_id":1,"product_id":1,"qty":%s,"price":"%s","discount_pct":%s}'
    )
    bodies = [
        body_template % (0, "1", "null"),
        body_template % (1, "1", "1.00004"),
        body_template % (1, "1", "1.00005"),
        body_template % (1, "99999999.99994", "1"),
        body_template % (1, "99999999.99995", "0"),
    ]
    requests = [
        (n, "2026-07-01", "shop_order_items", body) for n, body in enumerate(bodies)
    ]
    input_dir = write_tables(tmp_path, inbox_records=requests)
    columns = "request_id", "column_name"
    assert sorted(collect_rows(quality.check_ranges(spark, input_dir), *columns)) == [
        (0, "qty"),
        (2, "discount_pct"),
    ]
    assert collect_rows(quality.check_type_fit(spark, input_dir), *columns) == [
        (4, "price")
    ]


def test_typed_scan_profiles_every_column(spark, data_dir):
    expected = []
    for table in model.STORED_TABLES:
        rows = read_rows(data_dir, table)
        for field in table.fields:
            values = [row[field.name] for row in rows if row[field.name] is not None]
            max_length = (
                max(map(len, values), default=None) if field.type == "string" else None
            )
            null_count = len(rows) - len(values)
            expected.append(
                (table.name, field.name, field.type, len(rows), null_count, max_length)
            )
    assert_same_rows(quality.typed_scan(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id": [1]}, "shop_products.cost is missing"),
        ({"id": [1], "cost": [1.5]}, "shop_products.cost is double"),
    ],
)
def test_typed_scan_reports_column_on_schema_mismatch(
    spark, tmp_path, columns, complaint
):
    input_dir = write_tables(tmp_path)
    pq.write_table(pa.table(columns), Path(input_dir, "shop_products.parquet"))
    with pytest.raises(SchemaMismatch, match=complaint):
        quality.typed_scan(spark, input_dir)


def test_audit_counts_violations_per_constraint(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        shop_customers=[(1, 1, "2025-01-01"), (1, None, "2025-01-01"), (2, 9, None)],
        shop_events=[(1, 1, "2025-01-01", "{cut off"), (2, 1, "2025-01-01", "{}")],
        persons=[(1, "n" * 101, "h", "l", "e", 0, "")],
        person_skills=[
            (1, 1, "a", 6, 0, None),
            (2, 1, "b", 5, -1, None),
            (3, 1, "c", 0, 0, None),
        ],
    )
    assert_same_rows(
        quality.constraint_audit(spark, input_dir).filter("violations > 0"),
        [
            ("shop_customers", "duplicate", "id", 1),
            ("shop_customers", "null", "created_at", 1),
            ("shop_customers", "orphan", "referrer_id", 1),
            ("shop_events", "json", "payload", 1),
            ("persons", "type", "full_name", 1),
            ("person_skills", "range", "level", 2),
            ("person_skills", "range", "years", 1),
        ],
    )
