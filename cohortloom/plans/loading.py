"""Entry points for data loads, partitioning, clustering and the full batch pipeline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from cohortloom.jobs import (
    clustering,
    daily_update,
    ingest,
    loads,
    order_lines,
    partitioning,
)
from cohortloom.jobs import full_run as whole_run
from cohortloom.jobs.partitioning import ORDER_BOUNDARIES, PartitionScheme, TimeRange
from cohortloom.model import CUSTOMERS, PERSONS, PROJECTS, TABLES
from cohortloom.operators import admission, constraints
from cohortloom.sources.tables import open_origin, open_tables
from cohortloom.sources.warehouse import open_warehouse

ORDER_RANGES = MappingProxyType(
    {"2025q1": (datetime(2025, 1, 1), datetime(2025, 4, 1))}
)
ORDER_YEAR_BOUNDS = MappingProxyType({"p2025": 2026})


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule_set: str = whole_run.ALL_RULE_SETS,
) -> DataFrame:
    """Load the data model, write the reports for one or all rule sets, and return row counts."""
    source_tables = open_tables(spark, data_dir, verify=True)
    return whole_run.run(open_warehouse(spark, output_dir), source_tables, rule_set)


def warehouse_daily_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all three inboxes, refresh the warehouse snapshot and return a customer summary."""
    return daily_update.run(
        open_warehouse(spark, output_dir), open_tables(spark, data_dir)
    )


def append_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = CUSTOMERS.name,
    origin: str = "legacy",
) -> DataFrame:
    """Atomically append a table's legacy or stored rows to the warehouse; return any violations."""
    warehouse = open_warehouse(spark, output_dir)
    table_def = TABLES[table]
    source_df = open_origin(spark, data_dir, origin)[table_def].select(
        *table_def.columns
    )
    return loads.append_if_valid(warehouse, table_def, source_df)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID that each pending event request would be assigned if accepted."""
    tables = open_tables(spark, data_dir)
    requests_df = admission.deduplicate_requests(
        tables.inbox_events.select("request_id")
    )
    return constraints.assign_ids(
        requests_df, constraints.highest_id(tables.events), ["request_id"]
    )


def retail_model_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load inbox requests into the retail tables, parent tables first, and quarantine rejects."""
    warehouse = open_warehouse(spark, output_dir)
    receipts_df = loads.load_records(
        warehouse, open_tables(spark, data_dir), loads.RETAIL_INGESTION
    )
    return receipts_df.select("request_id", "table_name", "outcome")


def profile_model_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load persons, skills and projects from the inbox, generating IDs for skills and projects."""
    warehouse = open_warehouse(spark, output_dir)
    return loads.load_records(
        warehouse, open_tables(spark, data_dir), loads.PROFILE_INGESTION
    ).selectExpr(
        "request_id",
        "table_name",
        "outcome",
        "coalesce(parent_id, row_id) AS person_id",
        f"IF(table_name = '{PERSONS.name}', NULL, row_id) AS new_id",
    )


def order_items_batch_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append order line batches from the inbox, rejecting any batch that contains a violation."""
    warehouse = open_warehouse(spark, output_dir)
    return order_lines.append_line_batches(warehouse, open_tables(spark, data_dir))


def late_lines_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append late-arriving order lines, restate stored margins, and return the changed sales."""
    warehouse = open_warehouse(spark, output_dir)
    source_tables = open_tables(spark, data_dir)
    order_lines.append_line_batches(warehouse, source_tables)
    return order_lines.restate_margins(warehouse, source_tables)


def event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate inbox events, append them to the event log and update the campaign history."""
    return ingest.ingest_events(
        open_warehouse(spark, output_dir), open_tables(spark, data_dir)
    )


def partition_by_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Mapping[str, Sequence[datetime]] = ORDER_RANGES,
) -> DataFrame:
    """Write orders partitioned by named time ranges, rejecting orders outside all ranges."""
    scheme = PartitionScheme(
        TimeRange(name, *bounds) for name, bounds in ranges.items()
    )
    return _write_partitioned(spark, data_dir, output_dir, scheme)


def partition_by_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bounds: Mapping[str, int] = ORDER_YEAR_BOUNDS,
) -> DataFrame:
    """Write orders partitioned by upper year bounds, rejecting orders past the last partition."""
    return _write_partitioned(
        spark, data_dir, output_dir, PartitionScheme.below_years(bounds)
    )


def partition_by_boundaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[datetime] = ORDER_BOUNDARIES,
) -> DataFrame:
    """Write all orders to numbered range partitions; the first and last are unbounded."""
    scheme = PartitionScheme.split_at(boundaries)
    return _write_partitioned(spark, data_dir, output_dir, scheme).drop("accepted")


def clustered_event_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events with their campaign, clustered for lookups by customer and time."""
    warehouse = open_warehouse(spark, output_dir)
    return clustering.write_event_store(warehouse, open_tables(spark, data_dir).events)


def clustered_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = PROJECTS.name,
    keys: Sequence[str] = ("person_id", "domain"),
) -> DataFrame:
    """Write a copy of a table, clustered for lookups by the given keys."""
    warehouse = open_warehouse(spark, output_dir)
    target_table = f"{table}_by_{'_'.join(keys)}"
    source_df = open_tables(spark, data_dir)[TABLES[table]]
    # Cluster by the primary key last, so that a skewed lookup key can span multiple files.
    clustering.write_clustered(
        warehouse, target_table, source_df, [*keys, *TABLES[table].key]
    )
    return warehouse.read(target_table)


def _write_partitioned(
    spark: SparkSession, data_dir: str, output_dir: str | None, scheme: PartitionScheme
) -> DataFrame:
    warehouse = open_warehouse(spark, output_dir)
    partitioning.write_orders(warehouse, open_tables(spark, data_dir).orders, scheme)
    return partitioning.read_with_quarantined(warehouse)
