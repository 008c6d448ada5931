"""Range-partition orders by time so that time-filtered reads benefit from partition pruning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cohortloom.functions.dates import timestamp_literal
from cohortloom.sources.warehouse import Layout, Replace, Warehouse

PARTITIONED_ORDERS_TABLE = "partitioned_orders"
QUARANTINE_TABLE = "partitioned_orders_quarantine"

ORDER_BOUNDARIES = (
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
    datetime(2025, 7, 1),
    datetime(2025, 10, 1),
    datetime(2026, 1, 1),
)


@dataclass(frozen=True)
class TimeRange:
    """A named partition covering the half-open range ``[start, end)``; None means unbounded."""

    name: str | int
    start: datetime | None
    end: datetime | None

    @property
    def limits(self) -> tuple[datetime, datetime]:
        return self.start or datetime.min, self.end or datetime.max

    def contains(self, timestamp: Column) -> Column:
        after_start = (
            timestamp >= timestamp_literal(self.start) if self.start else lit(True)
        )
        return (
            after_start & (timestamp < timestamp_literal(self.end))
            if self.end
            else after_start
        )


class PartitionScheme:
    """Non-overlapping time ranges and the name of the partition ``column``."""

    def __init__(self, ranges: Iterable[TimeRange], column: str = "partition_name"):
        self.ranges = sorted(ranges, key=lambda part: part.limits)
        self.column = column
        if not self.ranges:
            raise ValueError("a scheme needs at least one partition")
        if len({part.name for part in self.ranges}) < len(self.ranges):
            raise ValueError("partition names must differ")
        for part in self.ranges:
            if part.limits[0] >= part.limits[1]:
                raise ValueError(f"partition {part.name} must end after it starts")
        for earlier, later in pairwise(self.ranges):
            if later.limits[0] < earlier.limits[1]:
                raise ValueError(f"partitions {earlier.name} and {later.name} overlap")

    @classmethod
    def below_years(cls, upper_bounds: Mapping[str, int]) -> PartitionScheme:
        """Build contiguous partitions from a mapping of partition name to exclusive end year."""
        names = sorted(upper_bounds, key=upper_bounds.get)
        ends = [datetime(upper_bounds[name], 1, 1) for name in names]
        return cls(map(TimeRange, names, [None, *ends], ends))

    @classmethod
    def split_at(cls, boundaries: Sequence[datetime]) -> PartitionScheme:
        """Build partitions numbered from 1 covering all time; a boundary falls in the later one."""
        intervals = pairwise([None, *sorted(boundaries), None])
        ranges = (
            TimeRange(number, *interval)
            for number, interval in enumerate(intervals, start=1)
        )
        return cls(ranges, column="partition_no")

    def partition_of(self, timestamp: Column) -> Column:
        """Return the name of the partition containing ``timestamp``, or null if there is none."""
        return coalesce(
            *(when(part.contains(timestamp), part.name) for part in self.ranges)
        )

    def rejects(self, timestamp: Column) -> Column:
        """Return a pushdown-friendly predicate that matches timestamps outside every partition."""
        gaps = [
            (timestamp >= timestamp_literal(earlier.end))
            & (timestamp < timestamp_literal(later.start))
            for earlier, later in pairwise(self.ranges)
            if earlier.end < later.start
        ]
        if self.ranges[0].start:
            gaps.append(timestamp < timestamp_literal(self.ranges[0].start))
        if self.ranges[-1].end:
            gaps.append(timestamp >= timestamp_literal(self.ranges[-1].end))
        return reduce(or_, gaps, lit(False))

    def layout(self, timestamp_col: str) -> Layout:
        """Return the layout of a table that is range-partitioned on ``timestamp_col``."""
        ranges = [
            (str(part.name), *map(datetime.isoformat, part.limits))
            for part in self.ranges
        ]
        *earlier_names, last_name = (
            f"CAST(X'{name.encode().hex()}' AS string)" for name, _, _ in ranges
        )
        branches = (
            f"IF({timestamp_col} < TIMESTAMP_NTZ '{end}', {name}, NULL)"
            for name, (_, _, end) in zip(earlier_names, ranges)
        )
        return Layout(
            partition=f"coalesce({', '.join([*branches, last_name])})", ranges=ranges
        )


def write_orders(
    warehouse: Warehouse, orders: DataFrame, scheme: PartitionScheme
) -> None:
    """Write orders to the partitioned table, quarantining those outside every partition."""
    with_partition = orders.withColumn(
        scheme.column, scheme.partition_of(col("created_at"))
    )
    is_rejected = scheme.rejects(col("created_at"))
    warehouse.publish(
        Replace(
            PARTITIONED_ORDERS_TABLE,
            with_partition.filter(~is_rejected),
            scheme.layout("created_at"),
            arranged=True,
        ),
        Replace(QUARANTINE_TABLE, with_partition.filter(is_rejected)),
    )


def read_with_quarantined(warehouse: Warehouse) -> DataFrame:
    """Return all written orders with an ``accepted`` flag that is false for quarantined ones."""
    accepted = warehouse.read(PARTITIONED_ORDERS_TABLE).withColumn(
        "accepted", lit(True)
    )
    return accepted.unionByName(
        warehouse.read(QUARANTINE_TABLE).withColumn("accepted", lit(False))
    )
