"""Build sales from orders and their line items.

A *sale* is a paid order with at least one line item for a known product. Line items are aggregated
per order before joining to orders, so the join is one-to-one regardless of order or customer size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from cohortloom.functions import money
from cohortloom.functions.money import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    UNROUNDED_MONEY_TYPE,
    amount_or_zero,
)
from cohortloom.operators import skew
from cohortloom.rules import WINDOWED, RuleSet
from cohortloom.sources.tables import Tables

PAID = "paid"


def is_paid(rules: RuleSet = WINDOWED) -> Column:
    """Return whether the order status is ``paid`` after normalizing it according to ``rules``."""
    return rules.fold(col("status")) == PAID


def filter_paid_orders(orders: DataFrame, rules: RuleSet = WINDOWED) -> DataFrame:
    """Return ``order_id``, ``customer_id`` and ``created_at`` for paid orders."""
    return orders.filter(is_paid(rules)).selectExpr(
        "id AS order_id", "customer_id", "created_at"
    )


def with_unit_cost(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``cost`` to each row, dropping rows with no matching product.

    Spark broadcasts the products table when its files are small. Otherwise, adaptive query
    execution splits the partitions skewed by best-selling products.
    """
    return df.join(products.selectExpr("id AS product_id", "cost"), "product_id")


def compute_line_amounts(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return line items for known products with unrounded ``line_revenue`` and ``line_cost``."""
    return with_unit_cost(items, products).withColumns(
        {"line_revenue": money.line_revenue(), "line_cost": money.line_cost()}
    )


def compute_order_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return unrounded ``revenue`` and ``cogs`` for each order with line items."""
    return (
        compute_line_amounts(items, products)
        .groupBy("order_id")
        .agg(F.sum("line_revenue").alias("revenue"), F.sum("line_cost").alias("cogs"))
    )


def round_amounts(totals: DataFrame, rules: RuleSet) -> DataFrame:
    """Round the output of ``compute_order_totals`` per ``rules``, then compute ``margin``."""
    rounded = {
        name: col(name).cast(rules.order_amounts) for name in ("revenue", "cogs")
    }
    return totals.withColumns(rounded).withColumn("margin", expr("revenue - cogs"))


def compute_order_revenue(
    items: DataFrame, products: DataFrame, rules: RuleSet = WINDOWED
) -> DataFrame:
    """Return ``revenue``, ``cogs`` and ``margin`` per order, rounding after aggregation."""
    return round_amounts(compute_order_totals(items, products), rules)


def build_sales(tables: Tables, rules: RuleSet = WINDOWED) -> DataFrame:
    """Return one row per sale: order_id, customer_id, created_at, revenue, cogs, margin."""
    amounts = compute_order_revenue(tables.order_items, tables.products, rules)
    return filter_paid_orders(tables.orders, rules).join(amounts, "order_id")


def build_order_margins(tables: Tables) -> DataFrame:
    """Return sales in the schema of the published margin table."""
    return build_sales(tables).selectExpr(
        "order_id",
        "customer_id",
        "created_at",
        "revenue AS gross_revenue",
        "cogs",
        f"CAST(margin AS {MONEY_TYPE}) AS gross_margin",
    )


def repeated_orders(tables: Tables) -> DataFrame:
    """Return orders with the same customer, status and timestamp as an order with a lower id.

    These were probably entered twice. For sales, ``revenue`` is the amount each adds to reports.
    """
    dedup_keys = ["customer_id", "status", "created_at"]
    orders = tables.orders.withColumnRenamed("id", "order_id")
    duplicate_groups = (
        orders.groupBy(*dedup_keys)
        .agg(F.min("order_id").alias("first_order_id"), count("*").alias("entries"))
        .filter("entries > 1")
    )
    revenue = when(is_paid(), col("revenue")).alias("revenue")
    return (
        skew.join_lookup(orders, duplicate_groups, dedup_keys, "order_id")
        .filter("order_id > first_order_id")
        .join(
            compute_order_revenue(tables.order_items, tables.products),
            "order_id",
            "left",
        )
        .select("order_id", "first_order_id", *dedup_keys, revenue)
    )


def payment_reconciliation(tables: Tables) -> DataFrame:
    """Compare the amounts due and received for each order that is a sale or has a payment."""
    payments = tables.payments.groupBy("order_id").agg(
        count("*").alias("payments"), F.sum("amount").alias("received")
    )
    balances = (
        tables.orders.selectExpr("id AS order_id", "status")
        .join(
            compute_order_revenue(tables.order_items, tables.products),
            "order_id",
            "left",
        )
        .join(payments, "order_id", "left")
        .withColumn("is_sale", is_paid() & isnotnull("revenue"))
        .filter("is_sale OR payments IS NOT NULL")
        .select(
            "order_id",
            "is_sale",
            amount_or_zero(when(col("is_sale"), col("revenue"))).alias("due"),
            zeroifnull("payments").alias("payments"),
            amount_or_zero("received", MONEY_TOTAL_TYPE).alias("received"),
        )
    )
    return balances.selectExpr(
        "order_id",
        "due",
        "payments",
        "received",
        f"CAST(received - due AS {MONEY_TOTAL_TYPE}) AS difference",
        """CASE WHEN NOT is_sale THEN 'no_sale'
                WHEN received = due THEN 'settled'
                WHEN payments = 0 THEN 'missing'
                WHEN received < due THEN 'short'
                ELSE 'over' END AS state""",
    )


def product_margin_leaders(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by margin for each calendar quarter."""
    order_quarters = filter_paid_orders(tables.orders).select(
        "order_id", trunc("created_at", "quarter").alias("quarter_start")
    )
    # Each product has a single unit cost, so it can be joined after aggregating the line items.
    totals = (
        tables.order_items.join(order_quarters, "order_id")
        .groupBy("quarter_start", "product_id")
        .agg(F.sum("qty").alias("units"), F.sum(money.line_revenue()).alias("revenue"))
    )
    margins = with_unit_cost(totals, tables.products).selectExpr(
        "quarter_start",
        "product_id",
        "units",
        f"CAST(revenue AS {MONEY_TOTAL_TYPE}) AS revenue",
        f"""CAST(CAST(revenue AS {UNROUNDED_MONEY_TYPE}) - CAST(units * cost AS {UNROUNDED_MONEY_TYPE})
                 AS {MONEY_TOTAL_TYPE}) AS margin""",
    )
    rank_window = Window.partitionBy("quarter_start").orderBy(
        desc("margin"), "product_id"
    )
    return (
        margins.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("quarter_start", "position", "product_id", "units", "revenue", "margin")
    )
