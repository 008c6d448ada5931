"""Streaming jobs for orders and payments.

Order items and products are static tables. Late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortloom.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, amount_or_zero
from cohortloom.model import PAYMENTS
from cohortloom.operators import cohorts, sales
from cohortloom.rules import WINDOWED
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import (
    Append,
    Change,
    Layout,
    Replace,
    Upsert,
    Warehouse,
    id_range_partition_sql,
)
from cohortloom.streaming.runner import StreamJob

BUYER_TOTALS = "buyer_totals"
CUSTOMER_TOTALS = "cohort_customer_totals"
COHORT_REVENUE = "cohort_revenue"
SEEN_ORDERS = "seen_orders"
PENDING_PAYMENTS = "waiting_payments"
MATCHED_PAYMENTS = "order_payments"

_BY_CUSTOMER = Layout(id_range_partition_sql("customer_id"))
_BY_ORDER = Layout(id_range_partition_sql("order_id"))
_TOTALS_SCHEMA = f"""
    customer_id bigint, first_order_at timestamp_ntz, first_sale_at timestamp_ntz,
    last_sale_at timestamp_ntz, orders bigint, revenue {MONEY_TOTAL_TYPE}, margin {MONEY_TOTAL_TYPE}"""
_OVERVIEW_SCHEMA = f"""
    cohort_month date, members bigint, buyers bigint, orders bigint,
    revenue {MONEY_TYPE}, margin {MONEY_TYPE}"""


def customer_rfm(
    warehouse: Warehouse, orders: DataFrame, static_tables: Tables
) -> StreamJob:
    """Build a job that maintains each buyer's sale count, latest sale time and revenue."""

    def build_changes(deltas_df: DataFrame) -> list[Change]:
        _, updated_df = _get_totals_before_and_after(warehouse, BUYER_TOTALS, deltas_df)
        return [Upsert(BUYER_TOTALS, updated_df, ["customer_id"])]

    return StreamJob(
        name="customer_rfm",
        warehouse=warehouse,
        rows=orders.filter(sales.is_paid()),
        schemas={BUYER_TOTALS: _TOTALS_SCHEMA},
        layouts={BUYER_TOTALS: _BY_CUSTOMER},
        prepare=lambda batch_df: _compute_batch_deltas(batch_df, static_tables).filter(
            "orders > 0"
        ),
        changes=build_changes,
        result=lambda: warehouse.read(BUYER_TOTALS).selectExpr(
            "customer_id",
            "orders AS freq",
            "last_sale_at AS recency_date",
            f"CAST(revenue AS {MONEY_TYPE}) AS monetary",
        ),
    )


def build_cohort_revenue_job(
    warehouse: Warehouse, orders: DataFrame, static_tables: Tables
) -> StreamJob:
    """Build a job that maintains each cohort's members, buyers, sales, revenue and margin.

    Totals are stored for every customer, including those in no cohort. For each customer in a
    micro-batch, the old totals are subtracted from the overview and the new totals are added. This
    also reassigns a customer and all their sales when a late order changes their cohort.
    """

    def get_cohort_contributions(totals_df: DataFrame, sign: int) -> DataFrame:
        return cohorts.with_cohort(totals_df).selectExpr(
            "cohort_month",
            f"{sign} AS members",
            f"IF(orders > 0, {sign}, 0) AS buyers",
            *(
                f"{sign} * {measure} AS {measure}"
                for measure in ("orders", "revenue", "margin")
            ),
        )

    def build_changes(deltas_df: DataFrame) -> list[Change]:
        existing_df, updated_df = _get_totals_before_and_after(
            warehouse, CUSTOMER_TOTALS, deltas_df
        )
        overview_df = (
            warehouse.read(COHORT_REVENUE)
            .unionByName(get_cohort_contributions(existing_df, -1))
            .unionByName(get_cohort_contributions(updated_df, 1))
            .groupBy("cohort_month")
            .agg(
                *cohorts.sum_columns("members", "buyers", "orders"),
                amount_or_zero(F.sum("revenue")).alias("revenue"),
                amount_or_zero(F.sum("margin")).alias("margin"),
            )
            .filter("members > 0")
        )
        return [
            Upsert(CUSTOMER_TOTALS, updated_df, ["customer_id"]),
            Replace(COHORT_REVENUE, overview_df),
        ]

    return StreamJob(
        name="cohort_revenue",
        warehouse=warehouse,
        rows=orders,
        schemas={CUSTOMER_TOTALS: _TOTALS_SCHEMA, COHORT_REVENUE: _OVERVIEW_SCHEMA},
        layouts={CUSTOMER_TOTALS: _BY_CUSTOMER},
        prepare=lambda batch_df: _compute_batch_deltas(batch_df, static_tables),
        changes=build_changes,
        result=lambda: warehouse.read(COHORT_REVENUE),
    )


def build_order_payment_match_job(
    warehouse: Warehouse, orders: DataFrame, payments: DataFrame
) -> StreamJob:
    """Build a job that joins each payment to its order, regardless of which arrives first.

    A stream-stream join without a watermark would keep every order and payment in the state store
    indefinitely. Instead, orders are written to a table and payments are buffered until matched.
    """
    orders = orders.withColumnsRenamed({"id": "order_id", "created_at": "ordered_at"})
    match_columns = [
        "order_id",
        "paid_at",
        "amount",
        "customer_id",
        "status",
        "ordered_at",
    ]

    def match_payments(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        joined_df = payments_df.join(orders_df, "order_id")
        return joined_df.selectExpr(
            *match_columns, "paid_at < ordered_at AS before_order"
        )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        new_orders_df = batch_df.filter("is_order").select(*orders.columns)
        new_payments_df = batch_df.filter("NOT is_order").select(*PAYMENTS.columns)
        unmatched_df = new_payments_df.unionByName(warehouse.read(PENDING_PAYMENTS))
        # Pending payments were already checked against stored orders, so look up only new payments.
        paid_order_ids_df = new_payments_df.select("order_id").distinct()
        stored_orders_df = warehouse.read_near(SEEN_ORDERS, new_payments_df)
        candidates_df = new_orders_df.unionByName(
            stored_orders_df.join(paid_order_ids_df, "order_id", "left_semi")
        )
        return [
            Append(SEEN_ORDERS, new_orders_df),
            Append(MATCHED_PAYMENTS, match_payments(unmatched_df, candidates_df)),
            Replace(
                PENDING_PAYMENTS,
                unmatched_df.join(candidates_df, "order_id", "left_anti"),
            ),
        ]

    return StreamJob(
        name="order_payment_match",
        warehouse=warehouse,
        rows=orders.withColumn("is_order", lit(True)).unionByName(
            payments.withColumn("is_order", lit(False)), allowMissingColumns=True
        ),
        schemas={
            SEEN_ORDERS: orders.schema.toDDL(),
            PENDING_PAYMENTS: PAYMENTS.schema,
            MATCHED_PAYMENTS: match_payments(payments, orders).schema.toDDL(),
        },
        layouts=dict.fromkeys([SEEN_ORDERS, MATCHED_PAYMENTS], _BY_ORDER),
        changes=build_changes,
        result=lambda: warehouse.read(MATCHED_PAYMENTS),
    )


def _compute_batch_deltas(batch_df: DataFrame, static_tables: Tables) -> DataFrame:
    """Compute the change in each customer's totals from a micro-batch of orders.

    A stream-static join would aggregate and shuffle all order items for every batch. Instead, the
    batch's id range is pushed down to the order items scan, and only matching items are aggregated.
    """
    id_range = batch_df.agg(F.min("id"), F.max("id")).first()
    items_df = static_tables.order_items.filter(
        col("order_id").between(*id_range)
    ).join(batch_df.selectExpr("id AS order_id"), "order_id", "left_semi")
    revenue_df = sales.compute_order_revenue(items_df, static_tables.products)
    return cohorts.aggregate_order_facts(
        cohorts.build_order_facts(batch_df, revenue_df, WINDOWED)
    )


def _get_totals_before_and_after(
    warehouse: Warehouse, table: str, deltas_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the affected customers' totals before and after applying ``deltas_df``."""
    existing_df = warehouse.read_near(table, deltas_df).join(
        deltas_df, "customer_id", "left_semi"
    )
    updated_df = (
        existing_df.unionByName(deltas_df)
        .groupBy("customer_id")
        .agg(
            F.min("first_order_at").alias("first_order_at"),
            F.min("first_sale_at").alias("first_sale_at"),
            F.max("last_sale_at").alias("last_sale_at"),
            *cohorts.sum_columns("orders", "revenue", "margin"),
        )
    )
    return existing_df, updated_df
