"""Default values, id assignment and constraint checks for DataFrames with typed columns.

Parquet doesn't enforce the constraints in ``model``, so they are applied here as expressions and
joins. ``records`` does the same for JSON requests.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    count_if,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cohortloom.functions import json_text
from cohortloom.model import TABLES, Default, Field, Table
from cohortloom.operators import skew
from cohortloom.sources.tables import Tables

# Possible outcomes of an insert request.
MALFORMED = "malformed"
TYPE = "type"
NULL = "null"
JSON = "json"
RANGE = "range"
DUPLICATE = "duplicate"
ORPHAN = "orphan"
ACCEPTED = "accepted"

# When several outcomes apply, the first of these is reported.
OUTCOME_PRECEDENCE = (MALFORMED, TYPE, NULL, JSON, RANGE, DUPLICATE, ORPHAN, ACCEPTED)


def default_value(field: Field, now: Column) -> Column:
    """Return the field's default for an insert at time ``now``. Ids are assigned separately."""
    defaults = {Default.INSERT_TIME: now, Default.ZERO: 0, Default.TRUE: True}
    return lit(defaults.get(field.default)).cast(field.type)


def fill_defaults(
    df: DataFrame,
    table: Table,
    now: Column,
    omitted_flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fill omitted columns with their defaults, preserving explicit nulls.

    A column counts as omitted if it is missing from ``df``, or on rows where its flag is true.
    ``omitted_flags`` maps column names to those flag columns.
    """
    filled_cols = {
        field.name: default_value(field, now)
        for field in table.fields
        if field.name not in df.columns and field.default is not Default.NEXT_ID
    }
    for name, flag_col in (omitted_flags or {}).items():
        default = default_value(table.field(name), now)
        filled_cols[name] = when(col(flag_col), default).otherwise(col(name))
    return df.withColumns(filled_cols)


def highest_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if none is positive. New ids start above this value."""
    return max(df.agg(F.max("id")).first()[0] or 0, 0)


def assign_ids(
    df: DataFrame,
    max_id: int,
    order_by: Sequence[str],
    population: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive ``id`` column starting at ``max_id + 1``, ordered by ``order_by``.

    ``population`` is a cheaper proxy for ``df``, used to choose the range boundaries.
    """
    numbered = skew.with_row_numbers(df, "id", order_by, population)
    return numbered.withColumn("id", col("id") + max_id)


def build_value_checks(
    table: Table, columns: Iterable[str]
) -> dict[tuple[str, str], Column]:
    """Build row-level checks keyed by (outcome, column). Each is true on a violation."""
    checks = {}
    for field in (field for field in table.fields if field.name in columns):
        raw_value = col(field.name)
        typed_value = raw_value.try_cast(field.type)
        checks[TYPE, field.name] = raw_value.isNotNull() & typed_value.isNull()
        if field.max_length is not None:
            checks[TYPE, field.name] |= char_length(typed_value) > field.max_length
        if not field.nullable:
            checks[NULL, field.name] = raw_value.isNull()
        if field.holds_json:
            checks[JSON, field.name] = (
                raw_value.isNotNull() & json_text.parse_strict(raw_value).isNull()
            )
        if field.minimum is not None or field.maximum is not None:
            checks[RANGE, field.name] = (typed_value < field.minimum) | (
                typed_value > field.maximum
            )
    return checks


def first_value_violation(table: Table, columns: Iterable[str]) -> Column:
    """Return the highest-precedence outcome among a row's failed value checks, or null if none."""
    checks = sorted(
        build_value_checks(table, columns).items(),
        key=lambda item: OUTCOME_PRECEDENCE.index(item[0][0]),
    )
    return coalesce(
        *(when(is_violation, outcome) for (outcome, _), is_violation in checks)
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types. Values that fail to cast become null."""
    types = {
        field.name: field.type for field in table.fields if field.name in df.columns
    }
    return df.withColumns({name: col(name).try_cast(types[name]) for name in types})


def with_key_exists_flag(
    requests: DataFrame, table: Table, existing: DataFrame
) -> DataFrame:
    """Add ``is_stored``, which is true if the request's key is already in ``existing``."""
    existing_keys = existing.select(*table.key, lit(True).alias("is_stored"))
    flagged = skew.join_lookup(requests, existing_keys, table.key, "request_id", "left")
    return flagged.fillna(False, ["is_stored"])


def with_orphan_flag(
    requests: DataFrame, table: Table, parents: Tables, population: DataFrame
) -> DataFrame:
    """Add ``is_orphan``, which is true if any non-null foreign key has no match in ``parents``.

    ``population`` is a cheaper proxy for ``requests``, used to detect hot foreign keys.
    """
    output_cols = [*requests.columns, "is_orphan"]
    orphan_checks = []
    for field in table.foreign_keys:
        match_col = f"_parent_{field.name}"
        parent_ids = parents[TABLES[field.parent]].selectExpr(
            f"id AS {field.name}", f"true AS {match_col}"
        )
        requests = skew.join_lookup(
            requests, parent_ids, [field.name], "request_id", "left", population
        )
        orphan_checks.append(isnotnull(field.name) & isnull(match_col))
    return requests.withColumn(
        "is_orphan", reduce(or_, orphan_checks, lit(False))
    ).select(*output_cols)


def count_violations(
    df: DataFrame, table: Table, parents: Tables, existing: DataFrame | None = None
) -> DataFrame:
    """Count violations of each table constraint: table_name, rule, column_name, violations.

    Every repeat of a key counts as a duplicate, whether it first appears in ``df`` or ``existing``.
    """

    def build_entry(rule: str, column: str, violations: Column) -> Column:
        return struct(
            lit(table.name).alias("table_name"),
            lit(rule).alias("rule"),
            lit(column).alias("column_name"),
            violations.alias("violations"),
        )

    def build_report(source: DataFrame, *entries: Column) -> DataFrame:
        return source.agg(array(*entries).alias("counts")).select(
            inline_outer("counts")
        )

    checks = build_value_checks(table, df.columns)
    typed_df = cast_to_schema(df, table)
    keys = typed_df.select(*table.key).dropna()
    if existing is not None:
        keys = keys.unionByName(
            existing.select(*table.key).join(keys.distinct(), list(table.key))
        )
    duplicate_entry = build_entry(
        DUPLICATE, ", ".join(table.key), expr("coalesce(sum(count - 1), 0)")
    )
    reports = [
        build_report(
            df,
            *(
                build_entry(*check_key, count_if(is_violation))
                for check_key, is_violation in checks.items()
            ),
        ),
        build_report(keys.groupBy(*table.key).count(), duplicate_entry),
    ]
    for field in table.foreign_keys:
        parent_ids = parents[TABLES[field.parent]].select(col("id").alias(field.name))
        reference_counts = (
            typed_df.filter(isnotnull(field.name)).groupBy(field.name).count()
        )
        orphan_entry = build_entry(ORPHAN, field.name, expr("coalesce(sum(count), 0)"))
        reports.append(
            build_report(
                reference_counts.join(parent_ids, field.name, "left_anti"), orphan_entry
            )
        )
    return reduce(DataFrame.unionByName, reports)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's type, row count, null count and maximum string length in one scan."""

    def build_summary_expr(column: str, data_type: str) -> str:
        max_length = (
            f"max(char_length(`{column}`))" if data_type == "string" else "NULL"
        )
        return f"""struct(
            '{table_name}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
            count(*) AS row_count, count(*) - count(`{column}`) AS null_count,
            CAST({max_length} AS int) AS max_length)"""

    summaries = ", ".join(build_summary_expr(*column) for column in df.dtypes)
    return df.selectExpr(f"array({summaries}) AS summaries").select(
        inline_outer("summaries")
    )
