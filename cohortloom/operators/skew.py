"""Joins and ordered window functions that stay parallel under data skew.

A shared guest account can produce a third of all events, and a window or join by customer would
send them all to one task. These helpers detect such hot keys from a small sample and distribute
their rows across many tasks. Sampling affects only partitioning, never the result. If there are
no hot keys, they fall back to a regular join or window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cohortloom.sources.scratch import checkpoint

# Target rows per slice (a sub-partition of a hot key), raised if the table would exceed MAX_SLICES.
# A hot key spans more than one slice, so this also bounds the keys and boundaries collected.
SLICE_ROWS_SETTING = "spark.cohortloom.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
MAX_SLICES = 10_000

SLICE = "_slice"
_SALT = "_salt"
_SAMPLES_PER_SLICE = 32
_SEED = 7
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def find_hot_keys(rows: DataFrame, key: Column) -> tuple[dict[object, float], float]:
    """Return the hot values of ``key`` with estimated row counts, and the target rows per slice.

    A value is hot if its row count exceeds both the slice size and the average shuffle partition
    size. Splitting a smaller key costs more than waiting for its task.
    """
    min_slice_rows = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    sample_fraction = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
    top_keys = (
        rows.select(key.alias("key"))
        .sample(sample_fraction, _SEED)
        .rollup("key")
        .agg(
            expr(f"count(*) / {sample_fraction}D AS size"),
            expr("grouping(key) = 1 AS is_total"),
        )
        .filter(f"size > {min_slice_rows}")
        .orderBy(desc("size"))
        .take(MAX_SLICES + 1)
    )
    total_rows = max((row.size for row in top_keys), default=0)
    slice_rows = max(min_slice_rows, total_rows / MAX_SLICES)
    threshold = max(slice_rows, total_rows / shuffle_width(rows.sparkSession))
    hot_keys = {
        row.key: row.size
        for row in top_keys
        if row.size > threshold and not row.is_total
    }
    return hot_keys, slice_rows


class Salting:
    """Detect hot values of ``keys`` in ``population`` once and reuse them across salted joins."""

    def __init__(self, population: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        hot_keys, slice_rows = find_hot_keys(population, xxhash64(*keys))
        self._hot = list(hot_keys)
        self._ways = math.ceil(max(hot_keys.values(), default=0) / slice_rows)

    def join(
        self, rows: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join to ``lookup``, which must have at most one row per key.

        ``spread_by`` names a column that varies within a key, such as the row id. Hashing it keeps
        the salt deterministic across task retries. Null keys are salted too, but never match.
        """
        if not self._hot:
            return rows.join(lookup, self._keys, how)
        num_salts = when(xxhash64(*self._keys).isin(self._hot), self._ways).otherwise(1)
        salted = rows.withColumn(_SALT, pmod(F.hash(spread_by), num_salts))
        replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
        return salted.join(replicated, [*self._keys, _SALT], how).drop(_SALT)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    population: DataFrame | None = None,
) -> DataFrame:
    """Run one ``Salting.join``, optionally sampling a cheaper ``population`` instead of ``rows``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no downstream operator needs the keys co-located. Salting works in any plan and session.
    """
    salting = Salting(rows if population is None else population, keys)
    return salting.join(rows, lookup, spread_by, how)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be evaluated per slice.

    ``inside`` evaluates the function within one slice. ``summary`` aggregates a slice to one
    value, given each row's sort key. ``across`` computes a slice's carry-over value from the
    summaries of the key's other slices, and ``combine`` merges the local and carry-over values.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def next_value(column: str) -> Scan:
    """Return a scan for ``lead`` of a non-null column, which is null in each key's last row."""
    return Scan(
        inside=lambda window: lead(column).over(window),
        summary=lambda sort_key: min_by(column, sort_key),
        across=lambda summary, window: lead(summary).over(window),
    )


def previous_value(column: str) -> Scan:
    """Return a scan for ``lag`` of a non-null column, which is null in each key's first row."""
    return Scan(
        inside=lambda window: lag(column).over(window),
        summary=lambda sort_key: max_by(column, sort_key),
        across=lambda summary, window: lag(summary).over(window),
    )


def latest_value(column: str) -> Scan:
    """Return a scan for the last non-null value through the current row (forward fill)."""
    return Scan(
        inside=lambda window: last(column, ignorenulls=True).over(
            _frame_through_current_row(window)
        ),
        summary=lambda sort_key: max_by(column, when(isnotnull(column), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _frame_before_current_row(window)
        ),
    )


def running_sum(value: Column, sum_type: str = "bigint") -> Scan:
    """Return a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        inside=lambda window: F.sum(value)
        .over(_frame_through_current_row(window))
        .cast(sum_type),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary)
        .over(_frame_before_current_row(window))
        .cast(sum_type),
        combine=lambda local, carry: coalesce((local + carry).cast(sum_type), local),
    )


def running_min(column: str) -> Scan:
    """Return a scan for the cumulative minimum, including the current row."""
    return Scan(
        inside=lambda window: F.min(column).over(_frame_through_current_row(window)),
        summary=lambda sort_key: F.min(column),
        across=lambda summary, window: F.min(summary).over(
            _frame_before_current_row(window)
        ),
        combine=least,
    )


def max_before(column: str) -> Scan:
    """Return a scan for the maximum over preceding rows, which is null in each key's first row."""
    return Scan(
        inside=lambda window: F.max(column).over(_frame_before_current_row(window)),
        summary=lambda sort_key: F.max(column),
        across=lambda summary, window: F.max(summary).over(
            _frame_before_current_row(window)
        ),
        combine=greatest,
    )


class KeyedOrder:
    """``Window.partitionBy(key).orderBy(*order)`` with hot keys range-partitioned into slices.

    Slice boundaries are quantiles of a sample of ``population``, so they adapt to the data
    distribution. The population only needs to approximate the scanned rows: pass the cheapest
    table with the key and order columns, such as events before payload parsing.
    """

    def __init__(self, population: DataFrame, key: str, order: Sequence[str]):
        self._key, self._order = key, list(order)
        self._position = struct(key, *order)
        sort_keys = population.select(key, *order)
        hot_keys, slice_rows = find_hot_keys(sort_keys, col(key))
        self._is_hot = col(key).isin(list(hot_keys))
        self._cuts, self._cut_count = None, 0
        if hot_keys:
            self._choose_cuts(sort_keys.filter(self._is_hot), slice_rows)

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in sort order within each key."""
        if not self._cut_count:
            return rows.withColumn(SLICE, lit(0))

        def advance(index: Column, step: Column) -> Column:
            is_boundary_reached = (
                try_element_at(self._cuts, index + step) <= self._position
            )
            return when(is_boundary_reached, index + step).otherwise(index)

        # Binary search for the number of boundaries at or before the row's sort key.
        steps = [2**bit for bit in reversed(range(self._cut_count.bit_length()))]
        slice_index = aggregate(lit(steps), lit(0), advance)
        return rows.withColumn(SLICE, coalesce(when(self._is_hot, slice_index), lit(0)))

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per named scan. The order columns must be unique within each key."""
        window = Window.partitionBy(self._key).orderBy(*self._order)
        window_columns = {name: scan.inside(window) for name, scan in scans.items()}
        if not self._cut_count:
            return rows.withColumns(window_columns)
        unskewed_rows = rows.filter(~self._is_hot.eqNullSafe(True)).withColumns(
            window_columns
        )
        return unskewed_rows.unionByName(
            self._scan_slices(rows.filter(self._is_hot), scans)
        )

    def _scan_slices(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sliced = checkpoint(self.with_slices(rows))
        window = Window.partitionBy(self._key, SLICE).orderBy(*self._order)
        partials = sliced.withColumns(
            {name: scan.inside(window) for name, scan in scans.items()}
        )
        # Safe to broadcast: one row per hot-key slice, at most about 2 * MAX_SLICES rows.
        carry_over = broadcast(self._inherited(sliced, scans))
        combined = {
            name: scan.combine(col(name), col(f"_inherited.{name}"))
            for name, scan in scans.items()
        }
        joined = partials.join(carry_over, [self._key, SLICE], "left")
        return joined.withColumns(combined).drop(SLICE, "_inherited")

    def _inherited(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        summaries = (
            sliced.filter(self._is_hot)
            .groupBy(self._key, SLICE)
            .agg(
                *(
                    scan.summary(self._position).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        window = Window.partitionBy(self._key).orderBy(SLICE)
        values = (
            scan.across(col(name), window).alias(name) for name, scan in scans.items()
        )
        return summaries.select(self._key, SLICE, struct(*values).alias("_inherited"))

    def _choose_cuts(self, sort_keys: DataFrame, slice_rows: float) -> None:
        stride = min(_SAMPLES_PER_SLICE, int(slice_rows))
        rank = row_number().over(Window.partitionBy(self._key).orderBy(*self._order))
        # Serialize the boundaries as one JSON string, which Catalyst constant-folds into an array.
        boundaries_json, self._cut_count = (
            sort_keys.sample(stride / slice_rows, _SEED)
            .withColumn("_rank", rank)
            .filter(col("_rank") % stride == 0)
            .agg(to_json(collect_list(self._position), _MICROSECONDS), count("*"))
            .first()
        )
        boundaries = from_json(
            lit(boundaries_json), ArrayType(sort_keys.schema), _MICROSECONDS
        )
        self._cuts = sort_array(boundaries)


def with_range_slices(rows: DataFrame, order: str) -> DataFrame:
    """Add ``SLICE`` by range-partitioning all rows on ``order``. Equal values share a slice."""
    keyed = rows.withColumn("_all", lit(0))
    return KeyedOrder(keyed, "_all", [order]).with_slices(keyed).drop("_all")


def with_row_numbers(
    rows: DataFrame,
    name: str,
    order: Sequence[str],
    population: DataFrame | None = None,
) -> DataFrame:
    """Add a global 1-based row number sorted by ``order``, avoiding a single-partition sort."""
    keyed = rows.withColumn("_all", lit(0))
    sample_source = (
        keyed if population is None else population.withColumn("_all", lit(0))
    )
    numbered = KeyedOrder(sample_source, "_all", order).scan(
        keyed, **{name: running_sum(lit(1))}
    )
    return numbered.drop("_all")


def shuffle_width(spark: SparkSession) -> int:
    """Return the shuffle parallelism, with a minimum of 8 so a dominant key is always split."""
    settings = "shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"
    values = (spark.conf.get(f"spark.sql.{name}") or "" for name in settings)
    return max(
        8, spark.sparkContext.defaultParallelism, *map(int, filter(str.isdigit, values))
    )


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
