"""Append late-arriving order lines in batches and restate the affected order margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from cohortloom.jobs.intake import IngestionTables
from cohortloom.jobs.loads import build_append_with_bootstrap
from cohortloom.model import ORDER_ITEMS
from cohortloom.operators import admission, sales, skew
from cohortloom.operators.admission import IS_ACCEPTED
from cohortloom.sources.scratch import checkpoint
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import (
    Append,
    Layout,
    Replace,
    Upsert,
    Warehouse,
    id_range_partition_sql,
)

LINES = IngestionTables("order_line")
MARGINS = "order_margins"
RESTATED_BATCHES = "order_margin_batches"
RESTATEMENTS = "order_margin_restatements"

# Quarantine reason for a request whose batch was already processed by an earlier run.
BATCH_CLOSED = "closed"

_BY_ORDER = Layout(id_range_partition_sql("order_id"))


def append_line_batches(warehouse: Warehouse, source: Tables) -> DataFrame:
    """Atomically append each batch of order lines in the inbox; return one summary row per batch.

    Each batch is processed once. Requests that arrive later are excluded from it and quarantined.
    """
    new_requests, late_requests = _split_new_and_late_requests(
        warehouse, source.inbox_order_items
    )
    outcomes = admission.validate_line_batches(
        new_requests, Tables.in_warehouse(warehouse, otherwise=source)
    ).unionByName(late_requests.withColumn("outcome", lit(BATCH_CLOSED)))
    receipts = outcomes.select("request_id", "batch_id", "order_id", "outcome")
    warehouse.publish(
        build_append_with_bootstrap(
            warehouse, source, ORDER_ITEMS, outcomes.filter(IS_ACCEPTED)
        ),
        *LINES.record(receipts, outcomes),
    )
    return (
        warehouse.read(LINES.receipts)
        .filter(col("outcome") != BATCH_CLOSED)
        .groupBy("batch_id", "outcome")
        .agg(
            count("*").alias("requests"), count_if(expr(IS_ACCEPTED)).alias("appended")
        )
        .select("batch_id", "requests", "outcome", "appended")
    )


def restate_margins(warehouse: Warehouse, source: Tables) -> DataFrame:
    """Recompute margins for orders affected by appended batches and return all restatements.

    The first run bootstraps the margins from ``source``. Each batch is restated once, so reruns are
    idempotent. An order restated by several runs keeps a single row with its original old values.
    """
    if not warehouse.has(MARGINS):
        warehouse.publish(
            Replace(MARGINS, sales.build_order_margins(source), _BY_ORDER)
        )
    warehouse.create_missing({RESTATED_BATCHES: "batch_id bigint"})
    late_lines = (
        warehouse.read(LINES.receipts)
        .filter(IS_ACCEPTED)
        .join(warehouse.read(RESTATED_BATCHES), "batch_id", "left_anti")
    )
    current_tables = Tables.in_warehouse(warehouse, otherwise=source)
    affected_lines = current_tables.order_items.join(
        late_lines, "order_id", "left_semi"
    )
    margins = checkpoint(
        sales.build_order_margins(
            current_tables.with_table(ORDER_ITEMS, affected_lines)
        )
    )

    old_margins = warehouse.read_near(MARGINS, margins).selectExpr(
        "order_id", "gross_revenue AS old_revenue", "gross_margin AS old_margin"
    )
    if warehouse.has(RESTATEMENTS):
        original_margins = warehouse.read_near(RESTATEMENTS, margins).select(
            *old_margins.columns
        )
        old_margins = old_margins.join(
            original_margins, "order_id", "left_anti"
        ).unionByName(original_margins)
    restatements = margins.join(old_margins, "order_id", "left").selectExpr(
        "order_id",
        "IF(old_revenue IS NULL, 'insert', 'update') AS action",
        "old_revenue",
        "old_margin",
        "gross_revenue AS new_revenue",
        "gross_margin AS new_margin",
    )
    warehouse.publish(
        Upsert(MARGINS, margins, ["order_id"]),
        Append(RESTATED_BATCHES, late_lines.select("batch_id").distinct()),
        Upsert(RESTATEMENTS, restatements, ["order_id"], layout=_BY_ORDER),
    )
    return warehouse.read(RESTATEMENTS)


def _split_new_and_late_requests(
    warehouse: Warehouse, inbox: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split pending requests into those for new batches and those for already processed batches."""
    requests = LINES.undecided(warehouse, inbox)
    if not warehouse.has(LINES.receipts):
        return requests, requests.limit(0)
    processed_batches = warehouse.read(LINES.receipts).groupBy("batch_id").count()
    joined = skew.join_lookup(
        requests, processed_batches, ["batch_id"], "request_id", "left", inbox
    )
    joined = checkpoint(joined)
    return joined.filter("count IS NULL").drop("count"), joined.filter(
        "count > 0"
    ).drop("count")
