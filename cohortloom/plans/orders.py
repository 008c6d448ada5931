"""Entry points for orders, order lines, margins and payment reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.dates import DateWindow, month_start
from cohortloom.operators import baskets, cohorts, sales
from cohortloom.rules import FIRST_DAY, LAST_DAY, WINDOWED
from cohortloom.sources.tables import open_orders_in_window, open_tables


def paid_orders_in_window(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return paid orders from ``first_day`` through the end of ``last_day``."""
    window = DateWindow(first_day, last_day)
    return (
        sales.filter_paid_orders(open_orders_in_window(spark, data_dir, window))
        .withColumnRenamed("order_id", "id")
        .withColumn("order_month", month_start("created_at"))
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded revenue and cost of goods for each order line."""
    tables = open_tables(spark, data_dir)
    lines_df = sales.compute_line_amounts(tables.order_items, tables.products)
    return lines_df.select(
        "order_id", "product_id", "qty", "cost", "line_revenue", "line_cost"
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and cost of goods for each order with lines, including unpaid orders."""
    tables = open_tables(spark, data_dir)
    return sales.compute_order_revenue(tables.order_items, tables.products).drop(
        "margin"
    )


def order_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost of goods and margin for each sale."""
    return sales.build_order_margins(open_tables(spark, data_dir))


def order_month_offsets(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute each paid order's months since the customer's first order, under all three rules."""
    rules = WINDOWED.between(first_day, last_day)
    return cohorts.compute_order_month_offsets(
        open_tables(spark, data_dir).orders, rules
    )


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate orders and the revenue they add to the reports."""
    return sales.repeated_orders(open_tables(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's revenue with the payments received for it."""
    return sales.payment_reconciliation(open_tables(spark, data_dir))


def product_margin_leaders(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products by margin for each quarter."""
    return sales.product_margin_leaders(open_tables(spark, data_dir), top)


def products_bought_together(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each product's most frequent co-purchases in paid orders, with their lift."""
    return baskets.get_top_co_purchases(
        baskets.build_baskets(open_tables(spark, data_dir)), count
    )
