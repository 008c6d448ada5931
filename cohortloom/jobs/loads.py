"""Validated loads that insert rows only if they satisfy all of the model's constraints.

An inbox load atomically commits the accepted rows, the quarantined requests and a receipt for each
request. Reruns skip requests that already have a receipt, which makes the load idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, localtimestamp

from cohortloom.functions.dates import timestamp_literal
from cohortloom.jobs import clustering
from cohortloom.jobs.campaigns import CampaignHistoryStore
from cohortloom.jobs.intake import (
    HISTORY_INGESTION,
    IngestionTables,
    ensure_ingestion_unused,
)
from cohortloom.jobs.partitioning import ORDER_BOUNDARIES, PartitionScheme
from cohortloom.model import EVENTS, ORDERS, PROFILE_TABLES, RETAIL_TABLES, Table
from cohortloom.operators import admission, campaigns, constraints, records
from cohortloom.sources.scratch import checkpoint
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import (
    PLAIN,
    Append,
    Change,
    Layout,
    Warehouse,
    empty_table,
)


class ConstraintViolationError(ValueError):
    """Raised when a batch violates a table constraint. No rows from the batch are written."""


RETAIL_INGESTION = IngestionTables("retail")
PROFILE_INGESTION = IngestionTables("profile")
_TABLES_BY_INGESTION = {
    RETAIL_INGESTION: RETAIL_TABLES,
    PROFILE_INGESTION: PROFILE_TABLES,
}
_LAYOUTS = {
    ORDERS: PartitionScheme.split_at(ORDER_BOUNDARIES).layout("created_at"),
    EVENTS: Layout(order=clustering.EVENT_SORT_KEYS, sequence="id"),
}


def build_append(table: Table, df: DataFrame) -> Append:
    """Return a change that appends ``df`` to a live table, using the table's schema and layout.

    Orders are partitioned by quarter. Events are clustered by customer and time, and are stored
    with their campaigns.
    """
    df = constraints.cast_to_schema(df.select(*table.columns), table)
    if table == EVENTS:
        df = clustering.cluster_events(df, campaigns.with_all_readings)
    return Append(table.name, df, _LAYOUTS.get(table, PLAIN), arranged=True)


def build_append_with_bootstrap(
    warehouse: Warehouse, source: Tables, table: Table, df: DataFrame
) -> Append:
    """Like ``build_append``, but bootstrap the table from ``source`` if it doesn't exist yet."""
    if not warehouse.has(table.name):
        df = source[table].select(*table.columns).unionByName(df.select(*table.columns))
    return build_append(table, df)


def bootstrap_tables(
    warehouse: Warehouse, source: Tables, tables: Sequence[Table]
) -> None:
    """Copy any ``tables`` missing from the warehouse from ``source`` in a single commit."""
    appends = [
        build_append(table, source[table])
        for table in tables
        if not warehouse.has(table.name)
    ]
    if appends:
        warehouse.publish(*appends)


def load_records(
    warehouse: Warehouse, source: Tables, ingestion: IngestionTables
) -> DataFrame:
    """Load JSON inbox requests into the retail or profile tables and return all receipts.

    The receipt for an accepted request includes ``row_id`` and ``parent_id`` (the row's first
    foreign key) if the table has them.
    """
    tables = _TABLES_BY_INGESTION[ingestion]
    existing_tables = Tables.in_warehouse(warehouse, otherwise=source)
    requests = ingestion.undecided(
        warehouse, records.filter_requests(source.inbox_records, tables)
    )
    validation = admission.validate_records(requests, tables, existing_tables)
    row_id_dfs = [
        _select_row_ids(table, df) for table, df in validation.accepted.items()
    ]
    receipts = validation.requests.select("request_id", "table_name", "outcome").join(
        reduce(DataFrame.unionByName, row_id_dfs), "request_id", "left"
    )
    warehouse.publish(
        *(
            build_append_with_bootstrap(warehouse, source, table, df)
            for table, df in validation.accepted.items()
        ),
        *ingestion.record(receipts, validation.requests),
    )
    return warehouse.read(ingestion.receipts)


def append_rows(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    now: datetime | None = None,
    source: Tables | None = None,
) -> None:
    """Like ``append_if_valid``, but raise ``ConstraintViolationError`` if validation fails."""
    violations = (
        append_if_valid(warehouse, table, df, now, source)
        .filter("violations > 0")
        .collect()
    )
    if violations:
        details = "; ".join(
            f"{row.violations} {row.rule} in {row.column_name}" for row in violations
        )
        raise ConstraintViolationError(f"rows refused by {table.name}: {details}")


def append_if_valid(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    now: datetime | None = None,
    source: Tables | None = None,
) -> DataFrame:
    """Validate ``df`` and append it atomically, matching columns by name.

    Missing columns are filled with defaults or generated ids, using ``now`` as the insert time.
    Events also update the campaign history in the same commit. A table missing from the warehouse
    falls back to ``source``, or is treated as empty. Nothing is written if validation fails.
    Returns one row per constraint with its ``violations`` count and an ``appended`` flag.
    """
    unknown_cols = sorted(set(df.columns) - set(table.columns))
    if unknown_cols:
        raise ConstraintViolationError(
            f"{table.name} has no column {', '.join(unknown_cols)}"
        )
    source = source or Tables(
        lambda missing_table: empty_table(warehouse.spark, missing_table.schema)
    )
    existing_tables = Tables.in_warehouse(warehouse, otherwise=source)
    existing_df = existing_tables[table].select(*table.columns)

    df = constraints.fill_defaults(
        df, table, timestamp_literal(now) if now else localtimestamp()
    )
    df = checkpoint(df)
    if table.assigns_ids and "id" not in df.columns:
        df = checkpoint(
            constraints.assign_ids(df, constraints.highest_id(existing_df), df.columns)
        )
    new_rows = constraints.cast_to_schema(df, table)
    updated_tables = existing_tables.with_table(
        table, existing_df.unionByName(new_rows)
    )
    violation_counts = checkpoint(
        constraints.count_violations(df, table, updated_tables, existing_df)
    )
    is_valid = violation_counts.filter("violations > 0").isEmpty()
    if is_valid:
        history_changes = (
            [_build_history_change(warehouse, new_rows, updated_tables.events)]
            if table == EVENTS
            else []
        )
        warehouse.publish(
            build_append_with_bootstrap(warehouse, source, table, new_rows),
            *history_changes,
        )
    return violation_counts.withColumn("appended", lit(is_valid))


def _build_history_change(
    warehouse: Warehouse, new_events: DataFrame, all_events: DataFrame
) -> Change:
    ensure_ingestion_unused(warehouse, HISTORY_INGESTION)
    history_store = CampaignHistoryStore(warehouse)
    return (
        history_store.updated_with(new_events)
        if history_store.exists()
        else history_store.built_from(all_events)
    )


def _select_row_ids(table: Table, df: DataFrame) -> DataFrame:
    row_id_expr = "id" if "id" in table.columns else "NULL"
    parent_id_expr = table.foreign_keys[0].name if table.foreign_keys else "NULL"
    return df.selectExpr(
        "request_id",
        f"CAST({row_id_expr} AS bigint) AS row_id",
        f"CAST({parent_id_expr} AS bigint) AS parent_id",
    )
