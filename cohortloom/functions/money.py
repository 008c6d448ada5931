"""Exact decimal arithmetic for monetary amounts. Decimal casts round half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright

MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"

# Keeps all eight decimal places of a discounted order line. The precision stays well below 38
# because at that limit Spark reduces the scale to make room for a carry digit.
UNROUNDED_MONEY_TYPE = "decimal(26,8)"

_LOW_BITS = 20


def line_revenue() -> Column:
    """Return order line revenue net of discount, treating a null discount as zero."""
    return expr("qty * price * (1 - coalesce(discount_pct, 0.0000))")


def line_cost() -> Column:
    """Return the cost of goods for an order line. Requires the product's unit ``cost`` column."""
    return expr("qty * cost")


def to_cents(amount_col: str) -> Column:
    """Convert a scale-2 amount to bigint cents, which Spark sums much faster than wide decimals."""
    return (col(amount_col) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to ``MONEY_TOTAL_TYPE``."""
    return (cents * expr("0.01")).cast(MONEY_TOTAL_TYPE)


def sum_cents(cents_col: str) -> Column:
    """Sum cents as ``MONEY_TOTAL_TYPE``, adding high and low bits separately to avoid overflow."""
    high_sum = F.sum(shiftright(cents_col, _LOW_BITS)).cast("decimal(19,0)")
    low_sum = F.sum(col(cents_col).bitwiseAND(2**_LOW_BITS - 1))
    return from_cents(high_sum * 2**_LOW_BITS + low_sum)


def amount_or_zero(amount: Column | str, money_type: str = MONEY_TYPE) -> Column:
    """Round the amount to ``money_type``, replacing null with zero."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(amount.cast(money_type), lit(0).cast(money_type))
