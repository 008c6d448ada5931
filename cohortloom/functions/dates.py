"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval, month, trunc, when, year


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` days for timestamp arithmetic."""
    return make_dt_interval(lit(count))


@dataclass(frozen=True)
class DateWindow:
    """A date range from ``first_day`` to ``last_day``, including both days in full."""

    first_day: date
    last_day: date

    def contains(self, moment: Column) -> Column:
        """Return a range filter that compares the raw column to literals for predicate pushdown."""
        return (moment >= timestamp_literal(self.first_day)) & (
            moment < timestamp_literal(self.last_day) + days(1)
        )

    def overlaps(self, start: datetime, end: datetime) -> bool:
        """Return whether the window overlaps the half-open interval ``[start, end)``."""
        window_start = datetime.combine(self.first_day, datetime.min.time())
        return start.date() <= self.last_day and window_start < end


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(moment, "month")


def epoch_micros(moment: Column) -> Column:
    """Return epoch microseconds. Avoids ``unix_micros``, which depends on the session time zone."""
    seconds = (moment - timestamp_literal(date(1970, 1, 1))).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def month_offset_calendar(start: Column, moment: Column) -> Column:
    """Return the number of month boundaries crossed, e.g. 1 for January 31 to February 1."""
    return 12 * (year(moment) - year(start)) + month(moment) - month(start)


def month_offset_elapsed(start: Column, moment: Column) -> Column:
    """Return the number of full months elapsed, negative if ``moment`` is before ``start``.

    A month is complete once the same day and time is reached, so January 31 to February 28 is 0.
    ``months_between`` and ``timestampdiff`` special-case month ends, so they can't be used.
    """
    intra_month_diff = _time_since_month_start(start) - _time_since_month_start(moment)
    partial_month_adjustment = (
        when((moment > start) & (intra_month_diff > days(0)), 1)
        .when((moment < start) & (intra_month_diff < days(0)), -1)
        .otherwise(0)
    )
    return month_offset_calendar(start, moment) - partial_month_adjustment


def month_offset_wrapped(start: Column, moment: Column) -> Column:
    """Return the full months elapsed since midnight on the ``start`` date, modulo 12 (-11 to 11)."""
    return month_offset_elapsed(start.cast("date").cast("timestamp_ntz"), moment) % 12


def _time_since_month_start(moment: Column) -> Column:
    return moment - month_start(moment).cast("timestamp_ntz")
