"""Acquisition cohorts: membership, sales and retention.

A customer is assigned to the cohort for the month of their first order in the rule set's window,
regardless of order status. All their sales count toward that cohort, even those outside the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from cohortloom.functions import dates
from cohortloom.functions.dates import month_start
from cohortloom.functions.money import MONEY_TYPE, UNROUNDED_MONEY_TYPE
from cohortloom.operators import sales, skew
from cohortloom.rules import RuleSet
from cohortloom.sources.tables import Tables

# Maps each retention column to its month offset.
RETENTION_OFFSETS = {"m0": 0, "m1": 1, "m2": 2, "m3": 3}


def first_orders(orders: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per cohort member: customer_id, first_order_at, cohort_month."""
    eligible = orders.filter(_can_start_cohort(rules))
    return with_cohort(
        eligible.groupBy("customer_id").agg(F.min("created_at").alias("first_order_at"))
    )


def with_cohort(customers: DataFrame) -> DataFrame:
    """Filter to customers with a non-null ``first_order_at`` and add ``cohort_month``."""
    members = customers.filter("first_order_at IS NOT NULL")
    return members.withColumn("cohort_month", month_start("first_order_at"))


def get_orders_with_age(orders: DataFrame, rules: RuleSet) -> DataFrame:
    """Return members' paid orders with their cohort, ``order_month`` and ``months_since_first``."""
    paid_orders = sales.filter_paid_orders(orders, rules)
    joined = skew.join_lookup(
        paid_orders, first_orders(orders, rules), ["customer_id"], "order_id"
    )
    return joined.withColumns(
        {
            "order_month": month_start("created_at"),
            "months_since_first": rules.month_offset(
                col("first_order_at"), col("created_at")
            ),
        }
    )


def compute_order_month_offsets(orders: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute the wrapped, elapsed and calendar month offsets of each member's paid orders."""
    date_range = col("first_order_at"), col("created_at")
    return get_orders_with_age(orders, rules).select(
        "order_id",
        "customer_id",
        "first_order_at",
        "order_month",
        dates.month_offset_wrapped(*date_range).alias("wrapped"),
        dates.month_offset_elapsed(*date_range).alias("elapsed"),
        dates.month_offset_calendar(*date_range).alias("calendar"),
    )


def get_cohort_orders(tables: Tables, rules: RuleSet) -> DataFrame:
    """Return one row per sale to a cohort member, with its cohort, month offset and amounts."""
    amounts = sales.compute_order_revenue(tables.order_items, tables.products, rules)
    return get_orders_with_age(tables.orders, rules).join(amounts, "order_id")


def build_order_facts(
    orders: DataFrame, amounts: DataFrame, rules: RuleSet
) -> DataFrame:
    """Build order-level facts, given the ``amounts`` from ``sales.compute_order_revenue``.

    ``joined_at`` is set if the order can start a cohort; ``sold_at``, ``revenue`` and ``margin``
    are set if it is a sale. This lets membership and sales be derived from one scan of the orders.
    """
    flagged = orders.select(
        col("id").alias("order_id"),
        "customer_id",
        "created_at",
        _can_start_cohort(rules).alias("can_start"),
        sales.is_paid(rules).alias("paid"),
    )
    return (
        flagged.filter("can_start OR paid")
        .join(amounts, "order_id", "left")
        .selectExpr(
            "customer_id",
            "created_at",
            "IF(can_start, created_at, NULL) AS joined_at",
            "IF(paid AND revenue IS NOT NULL, created_at, NULL) AS sold_at",
            "IF(paid, revenue, NULL) AS revenue",
            "IF(paid, margin, NULL) AS margin",
        )
    )


def get_all_order_facts(tables: Tables, rules: RuleSet) -> DataFrame:
    """Apply ``build_order_facts`` to all stored orders."""
    amounts = sales.compute_order_revenue(tables.order_items, tables.products, rules)
    return build_order_facts(tables.orders, amounts, rules)


def aggregate_order_facts(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate order facts by customer and any additional ``group_cols``."""
    return facts.groupBy("customer_id", *group_cols).agg(
        F.min("joined_at").alias("first_order_at"),
        F.min("sold_at").alias("first_sale_at"),
        F.max("sold_at").alias("last_sale_at"),
        count("sold_at").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
    )


def get_cohort_members(tables: Tables, rules: RuleSet) -> DataFrame:
    """Return each member's cohort and lifetime sales. Amounts are null if they have no sales."""
    return with_cohort(aggregate_order_facts(get_all_order_facts(tables, rules)))


def get_member_months(facts: DataFrame) -> DataFrame:
    """Like ``get_cohort_members``, but with one row per member and ``order_month`` with an order.

    The window runs over monthly aggregates, so customers with many orders can't cause skew.
    """
    monthly_facts = aggregate_order_facts(
        facts, month_start("created_at").alias("order_month")
    )
    first_order_at = F.min("first_order_at").over(Window.partitionBy("customer_id"))
    return with_cohort(monthly_facts.withColumn("first_order_at", first_order_at))


def get_members_with_retention(facts: DataFrame, rules: RuleSet) -> DataFrame:
    """Return cohort members with a 0/1 purchase flag for each offset in ``RETENTION_OFFSETS``.

    The offset increases at most once within a calendar month, so the month's first and last sales
    cover every offset that occurs in it.
    """
    with_offsets = get_member_months(facts).withColumns(
        {
            "first_offset": rules.month_offset(
                col("first_order_at"), col("first_sale_at")
            ),
            "last_offset": rules.month_offset(
                col("first_order_at"), col("last_sale_at")
            ),
        }
    )
    retention_flags = [
        expr(f"max(IF({offset} IN (first_offset, last_offset), 1, 0))").alias(name)
        for name, offset in RETENTION_OFFSETS.items()
    ]
    return with_offsets.groupBy("customer_id", "first_order_at", "cohort_month").agg(
        *sum_columns("orders", "revenue", "margin"), *retention_flags
    )


def compute_cohort_totals(df: DataFrame, *measures: str) -> DataFrame:
    """Sum member-level or pre-aggregated ``measures`` by cohort, dropping cohorts with no sales."""
    totals = df.groupBy("cohort_month").agg(*sum_columns("orders", *measures))
    return totals.filter("orders > 0").drop("orders")


def compute_cohort_retention(tables: Tables, rules: RuleSet) -> DataFrame:
    """Count distinct buyers at each offset in ``RETENTION_OFFSETS`` for each cohort with a sale."""
    # Retention only depends on whether an order has line items, so skip reading the amounts.
    order_ids = sales.with_unit_cost(tables.order_items, tables.products).select(
        "order_id"
    )
    amounts = order_ids.distinct().selectExpr("order_id", "0 AS revenue", "0 AS margin")
    facts = build_order_facts(tables.orders, amounts, rules)
    totals = compute_cohort_totals(
        get_members_with_retention(facts, rules), *RETENTION_OFFSETS
    )
    return totals.withColumns(
        {name: col(name).cast("int") for name in RETENTION_OFFSETS}
    )


def with_moving_averages(cohorts: DataFrame, window_size: int = 3) -> DataFrame:
    """Round cohort amounts to cents and add moving averages over the last ``window_size`` rows.

    An unpartitioned window is safe here because the input has only one row per month.
    """
    trailing_window = Window.orderBy("cohort_month").rowsBetween(
        1 - window_size, Window.currentRow
    )
    return cohorts.withColumns(
        {
            "revenue": col("revenue").cast(MONEY_TYPE),
            "margin": col("margin").cast(MONEY_TYPE),
            f"rev_ma{window_size}": avg(col("revenue").cast(UNROUNDED_MONEY_TYPE))
            .over(trailing_window)
            .cast(MONEY_TYPE),
            f"mar_ma{window_size}": avg(col("margin").cast(UNROUNDED_MONEY_TYPE))
            .over(trailing_window)
            .cast(MONEY_TYPE),
        }
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def _can_start_cohort(rules: RuleSet) -> Column:
    return rules.window.contains(col("created_at")) if rules.window else lit(True)
