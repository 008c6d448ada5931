"""Read-only data quality checks for stored tables and pending insert requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortloom.model import STORED_TABLES
from cohortloom.operators import admission, constraints, records
from cohortloom.sources.tables import open_origin, open_tables


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored table's schema and profile its columns."""
    tables = open_tables(spark, data_dir, verify=True)
    column_profiles = (
        constraints.profile_columns(tables[table].select(*table.columns), table.name)
        for table in STORED_TABLES
    )
    return reduce(DataFrame.unionByName, column_profiles)


def constraint_audit(
    spark: SparkSession, data_dir: str, origin: str = "stored"
) -> DataFrame:
    """Count the stored or legacy rows that violate each constraint in the data model."""
    tables = open_origin(spark, data_dir, origin)
    violation_counts = (
        constraints.count_violations(tables[t], t, tables) for t in STORED_TABLES
    )
    return reduce(DataFrame.unionByName, violation_counts)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's resolved values for columns with defaults. Explicit nulls are kept."""
    return admission.report_applied_defaults(open_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that violate a NOT NULL constraint."""
    return records.find_missing_values(open_tables(spark, data_dir).inbox_records)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric request values outside their column's allowed range."""
    return records.find_out_of_range_values(open_tables(spark, data_dir).inbox_records)


def check_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request values that fail to parse, overflow their type or exceed the maximum length."""
    return records.find_type_errors(open_tables(spark, data_dir).inbox_records)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose key already exists or is duplicated across requests."""
    tables = open_tables(spark, data_dir)
    return records.find_key_conflicts(tables.inbox_records, tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that reference a nonexistent customer, product, order or person."""
    tables = open_tables(spark, data_dir)
    return records.find_missing_parents(tables.inbox_records, tables)


def check_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming events with a malformed JSON payload."""
    return admission.find_malformed_payloads(open_tables(spark, data_dir).inbox_events)
