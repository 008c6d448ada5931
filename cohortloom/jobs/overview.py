"""The cohort overview: a materialized snapshot of the report that changes only on refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.operators import report
from cohortloom.rules import WINDOWED, RuleSet
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import Replace, Warehouse

OVERVIEW_TABLE = "cohort_overview"


def read(warehouse: Warehouse) -> DataFrame:
    """Return the latest complete snapshot. Later refreshes don't affect the returned DataFrame."""
    return warehouse.read(OVERVIEW_TABLE)


def materialize(
    warehouse: Warehouse, tables: Tables, rules: RuleSet = WINDOWED
) -> DataFrame:
    """Materialize the report if no snapshot exists, and return the snapshot."""
    return (
        read(warehouse)
        if warehouse.has(OVERVIEW_TABLE)
        else refresh(warehouse, tables, rules)
    )


def refresh(
    warehouse: Warehouse, tables: Tables, rules: RuleSet = WINDOWED
) -> DataFrame:
    """Recompute the full report, publish it atomically, and return the new snapshot."""
    return write_snapshot(warehouse, report.cohort_report(tables, rules))


def write_snapshot(warehouse: Warehouse, cohort_report: DataFrame) -> DataFrame:
    """Publish a report as the snapshot, sorted so cohort and campaign lookups skip most files."""
    warehouse.publish(Replace(OVERVIEW_TABLE, report.in_report_order(cohort_report)))
    return read(warehouse)
