"""Tests that jobs sharing a warehouse preserve each other's rows and the table layouts."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cohortloom import model
from cohortloom.jobs import campaigns, daily_update, full_run, ingest, loads, overview
from cohortloom.plans import customers, loading, orders
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    spark_settings,
    write_tables,
)

SHOP_DATA = {
    "shop_customers": [(1, None, "2025-01-01")],
    "shop_products": [(1, "4"), (2, "1")],
    "shop_orders": [(1, 1, "paid", "2025-02-01"), (2, 1, "paid", "2024-02-01")],
    "shop_order_items": [(1, 1, 1, "10", None)],
    "shop_payments": [(1, "6", "2025-02-01"), (1, "4", "2025-02-02")],
    "shop_events": [(1, 1, "2025-01-01", '{"campaign":"A"}')],
    "inbox_events": [(7, 1, "2026-07-01", 1, "2025-01-02", False, '{"campaign":"B"}')],
}


def read_periods(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        collect_rows(
            campaigns.CampaignHistoryStore(warehouse).read(), "campaign", "current"
        )
    )


def stop(*args, **options):
    raise InterruptedError("stopped by the test")


def test_rejected_append_or_interrupted_load_does_not_shadow_source_tables(
    spark, make_tables, warehouse, monkeypatch
):
    source = make_tables(**SHOP_DATA)
    with pytest.raises(loads.ConstraintViolationError):
        loads.append_rows(
            warehouse, model.CUSTOMERS, spark.sql("VALUES (5), (5) AS t(id)")
        )
    with monkeypatch.context() as patch, pytest.raises(full_run.StageFailedError):
        patch.setattr(Warehouse, "publish", stop)
        full_run.run(warehouse, source)

    assert Warehouse(spark, warehouse.folder.path).table_names() == []
    assert collect_rows(
        ingest.ingest_events(warehouse, source), "outcome", "event_id"
    ) == [("accepted", 2)]


def test_append_without_parent_rows_reports_orphans(spark, tmp_path):
    input_dir = write_tables(tmp_path, **SHOP_DATA)
    report_df = loading.append_rows(
        spark, input_dir, table="shop_orders", origin="stored"
    )
    assert collect_rows(
        report_df.filter("violations > 0"), "rule", "violations", "appended"
    ) == [("orphan", 2, False)]


def test_merge_reapplies_events_after_history_rebuild(make_tables, warehouse):
    source = make_tables(**SHOP_DATA)
    ingest.merge_into_history(warehouse, source)
    campaigns.build_history(warehouse, source.events)
    ingest.merge_into_history(warehouse, source)
    assert read_periods(warehouse) == [("A", False), ("B", True)]


def test_new_source_rows_are_loaded_unless_ids_conflict(make_tables, warehouse):
    def make_source_with_event(event_id: int) -> Tables:
        event_rows = [
            *SHOP_DATA["shop_events"],
            (event_id, 1, "2025-01-03", '{"campaign":"C"}'),
        ]
        return make_tables(**{**SHOP_DATA, "shop_events": event_rows})

    ingest.ingest_events(warehouse, make_tables(**SHOP_DATA))
    with pytest.raises(
        full_run.StageFailedError, match="shop_events holds another row under {'id': 2}"
    ):
        full_run.run(warehouse, make_source_with_event(2))
    full_run.load_tables(warehouse, make_source_with_event(3))
    assert read_periods(warehouse) == [("A", False), ("B", False), ("C", True)]


def test_appended_events_update_campaign_history(spark, make_tables, warehouse):
    source = make_tables(**SHOP_DATA)
    for campaign in "XY":
        event_df = spark.sql(
            f"""SELECT 1 AS customer_id, '{{"campaign":"{campaign}"}}' AS payload"""
        )
        loads.append_rows(warehouse, model.EVENTS, event_df, source=source)
    assert read_periods(warehouse) == [("A", False), ("X", False), ("Y", True)]


def test_live_table_reads_use_partition_pruning_and_data_skipping(
    spark, sample_dir, warehouse
):
    source = Tables.in_folder(spark, sample_dir)
    warehouse_dir = warehouse.folder.path
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        loads.bootstrap_tables(warehouse, source, [model.ORDERS])
        ingest.ingest_events(warehouse, source)

    paid_orders_df = orders.paid_orders_in_window(spark, warehouse_dir)
    assert (
        "IN (2,3,4,5)"
        in get_physical_plan(paid_orders_df)
        .split("PartitionFilters: ")[1]
        .split("]")[0]
    )
    assert_same_rows(
        paid_orders_df, collect_rows(orders.paid_orders_in_window(spark, sample_dir))
    )

    customer_events_df = customers.events_for_customer(spark, warehouse_dir, "123")
    customer_ids_per_file = [
        pq.ParquetFile(urlparse(file_uri).path).read()["customer_id"].to_pylist()
        for file_uri in customer_events_df.inputFiles()
    ]
    assert "EqualTo(customer_id,123)" in get_physical_plan(customer_events_df)
    assert (
        sum(min(ids) <= 123 <= max(ids) for ids in customer_ids_per_file if ids)
        <= len(customer_ids_per_file) / 4
    )


def test_daily_update_recovers_on_rerun_after_interruption(
    make_tables, warehouse, monkeypatch
):
    order_json = (
        '{"id":3,"customer_id":2,"status":"paid","created_at":"2025-03-01 10:00:00"}'
    )
    inbox_data = {
        "inbox_records": [
            (1, "2026-07-01", "shop_orders", order_json),
            (2, "2026-07-01", "shop_customers", '{"id":2}'),
            (3, "2026-07-01", "shop_customers", '{"id":1}'),
        ],
        "inbox_order_items": [(1, 1, "2026-07-01", 3, 2, 2, "3", None, True)],
        "inbox_events": [(1, 1, "2026-07-01", 2, None, True, '{"campaign":"B"}')],
    }
    source = make_tables(**{**SHOP_DATA, **inbox_data})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "ingest_events", stop)
        daily_update.run(warehouse, source)
    previous_overview_df = overview.read(warehouse)

    summary_df = daily_update.run(warehouse, source)

    assert_same_rows(
        summary_df,
        [(1, False, 2, 1, 10, 6, 10, 1, 1, "A"), (2, True, 1, 1, 6, 4, 0, 1, 1, "B")],
    )
    assert collect_rows(previous_overview_df, "campaign", "revenue") == [("A", 10)]
    assert_same_rows(
        overview.read(warehouse).select("campaign", "revenue"), [("A", 10), ("B", 6)]
    )
