"""Daily incremental job: ingest the three inboxes into the warehouse, then refresh the snapshot.

Each stage commits its rows and their receipts atomically, so the job can be rerun or restarted
after a failure without losing or duplicating rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cohortloom.functions.dates import DateWindow
from cohortloom.functions.money import (
    MONEY_TOTAL_TYPE,
    amount_or_zero,
    to_cents,
    sum_cents,
)
from cohortloom.jobs import ingest, loads, order_lines, overview
from cohortloom.jobs.campaigns import CampaignHistoryStore
from cohortloom.model import CUSTOMERS, EVENTS, ORDERS, RETAIL_TABLES
from cohortloom.operators import sales
from cohortloom.operators.admission import IS_ACCEPTED
from cohortloom.rules import FIRST_DAY, LAST_DAY
from cohortloom.sources.tables import Tables, read_window
from cohortloom.sources.warehouse import Warehouse


def run(warehouse: Warehouse, source: Tables) -> DataFrame:
    """Update the warehouse from the inboxes in ``source`` and return the customer summary.

    The first run bootstraps the warehouse from the retail tables in ``source``.
    """

    def bootstrap_events_and_snapshot(target: Warehouse) -> None:
        loads.bootstrap_tables(target, source, [EVENTS])
        ingest.get_or_create_history(target, target.read(EVENTS.name))
        overview.materialize(target, Tables.in_warehouse(target))

    loads.bootstrap_tables(warehouse, source, RETAIL_TABLES)
    # Run concurrently: validation is a long chain of small steps that would leave many cores idle.
    warehouse.side_by_side(
        bootstrap_events_and_snapshot,
        lambda target: loads.load_records(target, source, loads.RETAIL_INGESTION),
    )
    # Parent tables load first so new order lines and events can reference new orders and customers.
    warehouse.side_by_side(
        lambda target: order_lines.append_line_batches(target, source),
        lambda target: ingest.ingest_events(target, source),
    )

    overview.refresh(warehouse, Tables.in_warehouse(warehouse))
    return build_customer_summary(warehouse, DateWindow(FIRST_DAY, LAST_DAY))


def build_customer_summary(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return per-customer metrics from the live tables, flagging customers added from an inbox.

    The tables are unioned and aggregated once rather than joined, to avoid skew on the customer key.
    """
    tables = Tables.in_warehouse(warehouse)
    payments = tables.payments.groupBy(col("order_id").alias("id")).agg(
        F.sum("amount").alias("received")
    )
    customer_receipts = warehouse.read(loads.RETAIL_INGESTION.receipts).filter(
        col("table_name") == CUSTOMERS.name
    )
    window_orders = sales.filter_paid_orders(
        read_window(warehouse, ORDERS.name, window)
    )
    periods = CampaignHistoryStore(warehouse).read()
    orders = tables.orders.join(payments, "id", "left").withColumn(
        "received", to_cents("received")
    )
    sales_df = sales.build_sales(tables).withColumns(
        {name: to_cents(name) for name in ("revenue", "margin")}
    )
    fact_dfs = [
        tables.customers.selectExpr("id AS customer_id", "false AS is_new"),
        customer_receipts.filter(IS_ACCEPTED).selectExpr(
            "row_id AS customer_id", "true AS is_new"
        ),
        orders.selectExpr("customer_id", "1 AS orders", "received"),
        window_orders.selectExpr("customer_id", "1 AS window_orders"),
        sales_df.select("customer_id", "revenue", "margin"),
        tables.events.selectExpr("customer_id", "1 AS event_count"),
        periods.selectExpr("customer_id", "1 AS periods"),
    ]
    amount_cols = ("revenue", "margin", "received")
    totals = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), fact_dfs)
        .groupBy("customer_id")
        .agg(
            F.max("is_new").alias("is_new"),
            *(count(name).alias(name) for name in ("orders", "window_orders")),
            *(
                amount_or_zero(sum_cents(name), MONEY_TOTAL_TYPE).alias(name)
                for name in amount_cols
            ),
            *(count(name).alias(name) for name in ("event_count", "periods")),
        )
        .filter("is_new IS NOT NULL")
    )
    # Aggregate separately: a string aggregate above would force a sort aggregation over all tables.
    current_campaigns = (
        periods.filter("current")
        .groupBy(col("customer_id").alias("holder"))
        .agg(F.max("campaign").alias("campaign"))
    )
    return totals.join(current_campaigns, expr("customer_id <=> holder"), "left").drop(
        "holder"
    )
