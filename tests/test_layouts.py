"""Tests for storage layouts: snapshots, partitioned orders and clustered tables."""

from __future__ import annotations

from datetime import date, datetime
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cohortloom.functions.dates import DateWindow
from cohortloom.jobs import clustering, partitioning
from cohortloom.jobs.partitioning import PartitionScheme, TimeRange
from cohortloom.plans.loading import ORDER_BOUNDARIES
from cohortloom.sources.tables import Tables, read_window
from cohortloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    spark_settings,
)


@pytest.mark.parametrize(
    ("ranges", "complaint"),
    [
        ([("a", 2024, 2026), ("b", 2025, None)], "a and b overlap"),
        ([("a", None, 2025), ("b", None, 2026)], "a and b overlap"),
        ([("a", 2025, 2025)], "must end after it starts"),
        ([("a", 2024, 2025), ("a", 2025, 2026)], "names must differ"),
        ([], "at least one"),
    ],
)
def test_rejects_invalid_partition_ranges(ranges, complaint):
    with pytest.raises(ValueError, match=complaint):
        PartitionScheme(
            TimeRange(name, *(year and datetime(year, 1, 1) for year in years))
            for name, *years in ranges
        )


def test_orders_are_partitioned_by_exclusive_upper_year_bound(make_tables, warehouse):
    timestamps = [
        "1999-01-01",
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "2026-01-01",
    ]
    orders_df = make_tables(
        shop_orders=[(n, 1, "paid", ts) for n, ts in enumerate(timestamps)]
    ).orders
    scheme = PartitionScheme.below_years({"new": 2026, "old": 2025})
    for _ in range(2):
        partitioning.write_orders(warehouse, orders_df, scheme)
    assert_same_rows(
        partitioning.read_with_quarantined(warehouse).select(
            "id", "partition_name", "accepted"
        ),
        [(0, "old", True), (1, "old", True), (2, "new", True), (3, None, False)],
    )


def test_orders_outside_partition_ranges_are_quarantined(make_tables, warehouse):
    order_rows = [(year, 1, "paid", datetime(year, 1, 1)) for year in range(2020, 2025)]
    ranges = [
        TimeRange(str(y), datetime(y, 1, 1), datetime(y + 1, 1, 1))
        for y in (2023, 2021)
    ]
    orders_df = make_tables(shop_orders=order_rows).orders
    partitioning.write_orders(warehouse, orders_df, PartitionScheme(ranges))
    stored_df = partitioning.read_with_quarantined(warehouse).orderBy("id")
    assert [row.partition_name for row in stored_df.collect()] == [
        None,
        "2021",
        None,
        "2023",
        None,
    ]
    assert stored_df.filter("accepted").count() == 2


def test_date_window_read_prunes_partitions(spark, awkward_dir, warehouse):
    orders_df = Tables.in_folder(spark, awkward_dir).orders
    scheme = PartitionScheme.split_at(ORDER_BOUNDARIES)
    partitioning.write_orders(warehouse, orders_df, scheme)
    quarter = DateWindow(date(2025, 4, 1), date(2025, 6, 30))

    result_df = read_window(
        Warehouse(spark, warehouse.folder.path),
        partitioning.PARTITIONED_ORDERS_TABLE,
        quarter,
    )

    expected_df = orders_df.filter(
        "year(created_at) = 2025 AND quarter(created_at) = 2"
    )
    assert_same_rows(result_df.drop("partition_no"), collect_rows(expected_df))
    partition_filters = (
        get_physical_plan(result_df).split("PartitionFilters: ")[1].split("]")[0]
    )
    assert partition_filters.endswith("= 3)")


def test_event_store_files_are_sorted_and_do_not_overlap(spark, awkward_dir, warehouse):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        event_store_df = clustering.write_event_store(
            warehouse, Tables.in_folder(spark, awkward_dir).events
        )

    keys_per_file = sorted(
        [
            (row["customer_id"], row["happened_at"])
            for row in pq.read_table(path).to_pylist()
        ]
        for path in (
            urlparse(file_uri).path for file_uri in event_store_df.inputFiles()
        )
    )
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert (
        sum(any(customer_id == 1 for customer_id, _ in keys) for keys in keys_per_file)
        > 2
    )


def test_event_store_lookups_use_predicate_pushdown_and_column_pruning(
    make_tables, warehouse
):
    event_rows = [
        (n, n % 2, datetime(2025, 1, n), f'{{"campaign":"c{n % 3}"}}')
        for n in range(1, 9)
    ]
    clustering.write_event_store(warehouse, make_tables(shop_events=event_rows).events)

    start = datetime(2025, 1, 3)
    end = datetime(2025, 1, 7)
    customer_events_df = clustering.read_customer_events(warehouse, 1, start, end)
    campaign_events_df = clustering.read_campaign_events(warehouse, "c0")

    assert_same_rows(customer_events_df.select("id"), [(3,), (5,)])
    assert_same_rows(campaign_events_df.select("id"), [(3,), (6,)])
    assert (
        "EqualTo(customer_id,1), GreaterThanOrEqual(happened_at"
        in get_physical_plan(customer_events_df)
    )
    assert "payload" not in get_physical_plan(campaign_events_df)
