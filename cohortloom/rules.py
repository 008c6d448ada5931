"""Business rules for the three variants of the cohort report.

Retailers differ in how they compute month offsets, attribute campaigns and compare strings, and
these choices affect the report. A ``RuleSet`` groups them so that one implementation supports
every variant.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column

from cohortloom.functions import dates, money, text
from cohortloom.functions.dates import DateWindow
from cohortloom.operators import campaigns

# Default acquisition window. LAST_DAY is also the default reporting date.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 12, 31)


@dataclass(frozen=True)
class RuleSet:
    """Configuration for one variant of the cohort report.

    Attributes:
        window: Date range of the orders that can assign a customer to a cohort; None for all time.
        month_offset: Function that computes the months between the first order and a sale.
        order_amounts: Decimal type that an order's revenue and cost are rounded to.
        fold: Normalization applied to statuses and campaigns before they are compared.
        least_campaign: Extractor that parses campaigns from event payloads. If set, each buyer is
            attributed to their minimum campaign name; if None, first-touch attribution is used.
        nulls_first: Whether the null campaign sorts first in the report.
    """

    name: str
    window: DateWindow | None
    month_offset: Callable[[Column, Column], Column]
    order_amounts: str
    fold: Callable[[Column], Column]
    least_campaign: campaigns.Extractor | None
    nulls_first: bool

    def between(self, first_day: date, last_day: date) -> RuleSet:
        """Return a copy with the given acquisition window."""
        return replace(self, window=DateWindow(first_day, last_day))

    def all_time(self) -> RuleSet:
        """Return a copy that assigns cohorts by each customer's all-time first order."""
        return replace(self, window=None)

    def unrounded(self) -> RuleSet:
        """Return a copy that does not round order amounts to cents."""
        return replace(self, order_amounts=money.UNROUNDED_MONEY_TYPE)


WINDOWED = RuleSet(
    name="windowed",
    window=DateWindow(FIRST_DAY, LAST_DAY),
    month_offset=dates.month_offset_wrapped,
    order_amounts=money.MONEY_TYPE,
    fold=text.as_written,
    least_campaign=None,
    nulls_first=False,
)
ELAPSED = RuleSet(
    name="elapsed",
    window=None,
    month_offset=dates.month_offset_elapsed,
    order_amounts=money.UNROUNDED_MONEY_TYPE,
    fold=text.fold_case_and_accents,
    least_campaign=campaigns.first_literal,
    nulls_first=True,
)
CALENDAR = RuleSet(
    name="calendar",
    window=None,
    month_offset=dates.month_offset_calendar,
    order_amounts=money.UNROUNDED_MONEY_TYPE,
    fold=text.fold_case_and_padding,
    least_campaign=campaigns.first_scalar,
    nulls_first=True,
)

RULE_SETS = {rules.name: rules for rules in (WINDOWED, ELAPSED, CALENDAR)}
