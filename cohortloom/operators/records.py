"""Parse and validate insert requests whose body is a row encoded as a JSON object.

Requests for all tables are validated in a single scan. For violation reports, each request looks up
its table's field specs in a constant map, and shared expressions validate each value against its
spec. Loads need only each request's highest-priority error, which uses SQL generated per table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    struct,
    when,
)

from cohortloom.functions import dates, json_text
from cohortloom.model import RECORD_TABLES, TABLES, Default, Field, Table
from cohortloom.operators import constraints, skew
from cohortloom.operators.constraints import MALFORMED, NULL, RANGE, TYPE
from cohortloom.sources.scratch import checkpoint
from cohortloom.sources.tables import Tables

# Required text format for each type. Spark's casts alone are too permissive.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "decimal": r"-?\d+(\.\d+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?",
}
_TIME_TYPES = ("date", "timestamp_ntz")

_FIELD_SPECS_TYPE = """map<string, array<struct<
    name: string, type: string, required: boolean, has_default: boolean, assigned: boolean,
    minimum: int, maximum: int, max_length: int, parent: string>>>"""

# These SQL fragments reference a request's ``sent`` map and one ``field`` spec of its table.
_RAW_VALUE_SQL = "sent[field.name]"
_MISSING_REASON_SQL = f"""
    CASE WHEN NOT field.required OR {_RAW_VALUE_SQL} IS NOT NULL THEN NULL
         WHEN map_contains_key(sent, field.name) THEN 'null'
         WHEN NOT field.has_default THEN 'omitted' END"""


def filter_requests(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the requests whose ``table_name`` exactly matches one of ``tables``."""
    return records.filter(col("table_name").isin([table.name for table in tables]))


def parse_bodies(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Filter to the requests for ``tables`` and parse their JSON bodies.

    ``sent`` maps each key to its raw value, and ``nested`` lists the keys that hold an array or
    object. ``fields`` holds the table's field specs. Both ``sent`` and ``fields`` are null if the
    body isn't a JSON object.
    """
    nested_keys_sql = """
        IF(contains(body, '[') OR locate('{', body, 2) > 0,
           map_keys(map_filter(CAST(parsed AS map<string, variant>),
                               (key, value) -> left(to_json(value), 1) IN ('[', '{'))),
           array())"""
    field_specs = when(
        isnotnull("parsed"), _build_field_specs(tables)[col("table_name")]
    )
    return (
        filter_requests(records, tables)
        .withColumn("parsed", json_text.parse_object_preserving_numbers(col("body")))
        .withColumns(
            {
                "sent": col("parsed").cast("map<string, string>"),
                "nested": expr(nested_keys_sql),
                "fields": field_specs,
            }
        )
        .drop("parsed")
    )


def is_omitted(field: Field) -> Column:
    """Return whether the field's key is absent from the body, as opposed to explicitly null."""
    return ~map_contains_key("sent", field.name)


def value_to_store(field: Field) -> Column:
    """Return the field's typed value, its default if omitted, or null if it can't be parsed."""
    value = expr(_try_cast_sql(f"sent['{field.name}']", field.type))
    if field.default is None:
        return value
    default = constraints.default_value(field, col("received_at"))
    return when(is_omitted(field), default).otherwise(value)


def to_typed_rows(requests: DataFrame, table: Table) -> DataFrame:
    """Select ``request_id`` and typed columns, applying defaults and excluding generated ids."""
    input_fields = [
        field for field in table.fields if field.default is not Default.NEXT_ID
    ]
    return requests.filter(col("table_name") == table.name).select(
        "request_id",
        *(value_to_store(field).alias(field.name) for field in input_fields),
    )


def first_body_error(tables: Sequence[Table]) -> Column:
    """Return the highest-priority error in a parsed request's body, or null if there is none."""
    # These checks get codegen, whereas Spark would interpret a lambda over ``fields`` for each row.
    when_clauses = " ".join(
        f"WHEN table_name = '{table.name}' THEN {_first_error_sql(table)}"
        for table in tables
    )
    return expr(f"CASE WHEN sent IS NULL THEN '{MALFORMED}' {when_clauses} END")


def find_missing_values(records: DataFrame) -> DataFrame:
    """Return one row per request and missing required column: ``null`` or ``omitted``."""
    return _find_violations(records, RECORD_TABLES, _MISSING_REASON_SQL, "reason")


def find_type_errors(records: DataFrame) -> DataFrame:
    """Return one row per value with a type error: ``unreadable``, ``overflow`` or ``too_long``."""
    return _find_violations(
        records, RECORD_TABLES, _type_error_sql(RECORD_TABLES), "reason"
    )


def find_out_of_range_values(records: DataFrame) -> DataFrame:
    """Return one row per number that is out of range after rounding to its column's scale."""
    tables = [table for table in RECORD_TABLES if any(map(_is_bounded, table.fields))]
    value_sql = _bounded_value_sql(tables)
    violation_sql = (
        f"IF({_out_of_range_sql(value_sql)}, CAST({value_sql} AS decimal(18,4)), NULL)"
    )
    return _find_violations(records, tables, violation_sql, "value")


def find_key_conflicts(records: DataFrame, stored_tables: Tables) -> DataFrame:
    """Return one row per request whose key already exists or is duplicated by another request."""
    tables = [table for table in RECORD_TABLES if not table.assigns_ids]
    join_keys = ["key_1", "key_2", "table_name"]
    key_exprs = (
        when(col("table_name") == table.name, _encode_join_key(table, value_to_store))
        for table in tables
    )
    request_keys = checkpoint(
        parse_bodies(records, tables)
        .select("request_id", "table_name", inline(array(coalesce(*key_exprs))))
        .dropna()
        .distinct()
    )

    def select_stored_keys(table: Table) -> DataFrame:
        encoded_key = _encode_join_key(table, lambda field: col(field.name))
        return (
            stored_tables[table]
            .select(encoded_key.alias("key"))
            .selectExpr("key.*", f"'{table.name}' AS table_name", "true AS is_stored")
        )

    stored_keys = reduce(DataFrame.unionByName, map(select_stored_keys, tables))
    conflicts = (
        request_keys.groupBy(*join_keys)
        .agg(
            count("*").alias("requests"), F.min("request_id").alias("first_request_id")
        )
        .join(stored_keys, join_keys, "left")
        .fillna(False, ["is_stored"])
        .filter("requests > 1 OR is_stored")
    )
    return skew.join_lookup(request_keys, conflicts, join_keys, "request_id").select(
        "request_id", "table_name", "requests", "first_request_id", "is_stored"
    )


def find_missing_parents(records: DataFrame, stored_tables: Tables) -> DataFrame:
    """Return one row per foreign key that matches neither a stored nor a requested parent row."""
    parents = sorted(
        {field.parent for table in RECORD_TABLES for field in table.foreign_keys}
    )
    ids = checkpoint(
        _explode_fields(
            records, RECORD_TABLES, "field.parent IS NOT NULL OR field.name = 'id'"
        )
        .selectExpr(
            "request_id",
            "table_name",
            "field.name AS column_name",
            "coalesce(field.parent, table_name) AS owner",
            f"{_try_cast_sql(_RAW_VALUE_SQL, 'bigint')} AS id",
        )
        .filter("id IS NOT NULL")
    )
    known_ids = reduce(
        DataFrame.unionByName,
        (
            stored_tables[TABLES[name]].select(lit(name).alias("owner"), "id")
            for name in parents
        ),
        ids.filter("column_name = 'id'").select("owner", "id").distinct(),
    )
    foreign_keys = ids.filter("column_name != 'id'")
    join_keys = ["id", "owner"]
    missing_ids = (
        foreign_keys.select(*join_keys)
        .distinct()
        .join(known_ids, join_keys, "left_anti")
    )
    return (
        skew.join_lookup(foreign_keys, missing_ids, join_keys, "request_id")
        .selectExpr("request_id", "table_name", "column_name", "id AS missing_id")
        .distinct()
    )


def _explode_fields(
    records: DataFrame, tables: Sequence[Table], predicate_sql: str
) -> DataFrame:
    """Return one row per request and ``field`` of its table that satisfies ``predicate_sql``."""
    fields = expr(f"filter(fields, field -> {predicate_sql})")
    return parse_bodies(records, tables).withColumn("field", explode(fields))


def _find_violations(
    records: DataFrame, tables: Sequence[Table], check_sql: str, alias: str
) -> DataFrame:
    """Return one row per request and field where ``check_sql`` is not null.

    Redelivered requests are deduplicated last, so only violations are shuffled, never bodies.
    """
    results_sql = f"transform(fields, field -> struct(field.name AS column_name, {check_sql} AS {alias}))"
    violations_sql = f"inline(filter({results_sql}, cell -> cell.{alias} IS NOT NULL))"
    return (
        parse_bodies(records, tables)
        .selectExpr("request_id", "table_name", violations_sql)
        .distinct()
    )


def _build_field_specs(tables: Sequence[Table]) -> Column:
    """Build a constant map from table name to field specs, of type ``_FIELD_SPECS_TYPE``."""
    specs_by_table = {
        table.name: [
            {
                "name": field.name,
                "type": field.type,
                "required": not field.nullable and field.default is not Default.NEXT_ID,
                "has_default": field.default is not None,
                "assigned": field.default is Default.NEXT_ID,
                "minimum": field.minimum,
                "maximum": field.maximum,
                "max_length": field.max_length,
                "parent": field.parent,
            }
            for field in table.fields
        ]
        for table in tables
    }
    return from_json(lit(json.dumps(specs_by_table)), _FIELD_SPECS_TYPE)


def _matches_format_sql(raw_sql: str, type_name: str) -> str:
    return rf"{raw_sql} RLIKE r'\A{_TYPE_PATTERNS[type_name.split('(')[0]]}\z'"


def _try_cast_sql(raw_sql: str, type_name: str) -> str:
    """Build SQL that casts ``raw_sql`` to the type, yielding null on a bad format or overflow."""
    if type_name == "string":
        return raw_sql
    return f"IF({_matches_format_sql(raw_sql, type_name)}, try_cast({raw_sql} AS {type_name}), NULL)"


def _first_error_sql(table: Table) -> str:
    """Build the ``first_body_error`` SQL for a request to ``table`` whose body is a JSON object."""
    fields = [field for field in table.fields if field.default is not Default.NEXT_ID]
    field_names = ", ".join(f"'{field.name}'" for field in fields)
    # This lambda also stops codegen from fusing all checks into a method too large for the JIT.
    has_unknown_key = f"exists(map_keys(sent), key -> key NOT IN ({field_names}))"
    checks = {MALFORMED: [has_unknown_key], TYPE: [], NULL: [], RANGE: []}
    for field in fields:
        raw_sql = f"sent['{field.name}']"
        has_key = f"map_contains_key(sent, '{field.name}')"
        value_sql = _try_cast_sql(raw_sql, field.type)
        if field.type == "string":
            checks[TYPE].append(f"array_contains(nested, '{field.name}')")
        else:
            checks[TYPE].append(f"{raw_sql} IS NOT NULL AND {value_sql} IS NULL")
        if field.max_length is not None:
            checks[TYPE].append(f"char_length({raw_sql}) > {field.max_length}")
        if not field.nullable:
            checks[NULL].append(
                f"{raw_sql} IS NULL AND {has_key if field.default else 'true'}"
            )
        if field.minimum is not None:
            checks[RANGE].append(f"{value_sql} < {field.minimum}")
        if field.maximum is not None:
            checks[RANGE].append(f"{value_sql} > {field.maximum}")
    when_clauses = " ".join(
        f"WHEN {check} THEN '{error}'" for error in checks for check in checks[error]
    )
    return f"CASE {when_clauses} END"


def _type_error_sql(tables: Sequence[Table]) -> str:
    """Build SQL for the type error reason of ``field``, which is null if the value is valid."""
    types = sorted(
        {field.type for table in tables for field in table.fields} - {"string"}
    )
    when_clauses = " ".join(
        f"""WHEN field.type = '{name}' THEN
                CASE WHEN NOT {_matches_format_sql(_RAW_VALUE_SQL, name)} THEN 'unreadable'
                     WHEN try_cast({_RAW_VALUE_SQL} AS {name}) IS NULL
                     THEN '{"unreadable" if name in _TIME_TYPES else "overflow"}' END"""
        for name in types
    )
    return f"""
        CASE WHEN {_RAW_VALUE_SQL} IS NULL THEN NULL
             WHEN array_contains(nested, field.name) THEN 'unreadable'
             {when_clauses}
             WHEN char_length({_RAW_VALUE_SQL}) > field.max_length THEN 'too_long' END"""


def _is_bounded(field: Field) -> bool:
    return field.minimum is not None or field.maximum is not None


def _bounded_value_sql(tables: Sequence[Table]) -> str:
    """Build SQL for the typed value of ``field``, for the types that have range constraints."""
    types = sorted(
        {field.type for table in tables for field in filter(_is_bounded, table.fields)}
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {_try_cast_sql(_RAW_VALUE_SQL, name)}" for name in types
    )
    return f"CASE field.type {when_clauses} END" if types else "NULL"


def _out_of_range_sql(value_sql: str) -> str:
    return f"(field.minimum > {value_sql} OR field.maximum < {value_sql})"


def _encode_join_key(table: Table, get_value: Callable[[Field], Column]) -> Column:
    """Encode a one- or two-column key as two numbers, so a single join covers all tables."""
    key_parts = [
        (
            dates.epoch_micros(get_value(field))
            if field.type in _TIME_TYPES
            else get_value(field)
        )
        for field in map(table.field, table.key)
    ]
    second_part = key_parts[1] if len(key_parts) > 1 else lit(0).cast("bigint")
    return struct(key_parts[0].alias("key_1"), second_part.alias("key_2"))
