"""Full batch pipeline: load the model's tables into a warehouse, then write each report in stages.

The pipeline is safe to rerun or restart after a failure. The load inserts only rows missing from
the warehouse, and each report overwrites its previous output.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from cohortloom.jobs import campaigns, loads, overview
from cohortloom.jobs.intake import HISTORY_INGESTION
from cohortloom.model import EVENTS, STORED_TABLES, Table
from cohortloom.operators import access, profiles, report
from cohortloom.rules import CALENDAR, ELAPSED, LAST_DAY, RULE_SETS, WINDOWED
from cohortloom.sources.scratch import checkpoint
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import Change, Replace, Warehouse

ALL_RULE_SETS = "all"
REPORT_NAMES = {
    WINDOWED: "ltv_by_cohort",
    ELAPSED: "ltv_all_time_elapsed",
    CALENDAR: "ltv_all_time_calendar",
}

_log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Earlier stages stay committed and later stages do not run."""


def run(
    warehouse: Warehouse, source: Tables, rule_set: str = ALL_RULE_SETS
) -> DataFrame:
    """Run the pipeline for one or all rule sets and return the row count of each stored output."""
    selected_rules = [
        rules for rules in RULE_SETS.values() if rule_set in (ALL_RULE_SETS, rules.name)
    ]
    if not selected_rules:
        choices = ", ".join([*RULE_SETS, ALL_RULE_SETS])
        raise ValueError(f"unknown rule set {rule_set!r}; choose one of {choices}")
    results: dict[str, DataFrame] = {}

    def write_outputs(**outputs: DataFrame) -> None:
        warehouse.publish(*(Replace(name, df) for name, df in outputs.items()))
        results.update({name: warehouse.read(name) for name in outputs})

    with _stage("load"):
        load_tables(warehouse, source)
    tables = Tables.in_warehouse(warehouse)
    if WINDOWED in selected_rules:
        with _stage("history"):
            results["campaign_history"] = campaigns.build_history(
                warehouse, tables.events
            )
    with _stage("cohort reports"):
        reports = report.cohort_reports(tables, selected_rules)
        write_outputs(**{REPORT_NAMES[rules]: df for rules, df in reports.items()})
    if WINDOWED in selected_rules:
        with _stage("snapshot"):
            results["materialize_overview"] = overview.write_snapshot(
                warehouse, results["ltv_by_cohort"]
            )
            write_outputs(overview_subtotals=report.subtotals(overview.read(warehouse)))
        with _stage("scoped read"):
            write_outputs(
                events_for_customer=access.events_for_customer(
                    tables.events, access.GUEST_SCOPE
                )
            )
    if CALENDAR in selected_rules:
        with _stage("session-scoped reads"):
            events_glob = warehouse.file_pattern(EVENTS.name)
            write_outputs(
                session_scoped_events=access.read_for_each_scope(
                    warehouse.spark, events_glob
                )
            )
    if WINDOWED in selected_rules:
        with _stage("profiles"):
            write_outputs(
                person_profile=profiles.select_public_profile(tables.persons),
                top_skills=profiles.get_top_skills(tables.skills),
                ranked_skills=profiles.rank_skills(tables.skills),
                project_durations=profiles.compute_project_durations(
                    tables.projects, LAST_DAY
                ),
                projects_by_domain=profiles.count_projects_by_domain(tables.projects),
                projects_by_stack=profiles.filter_projects_by_stack(tables.projects),
            )
    loaded_tables = {table.name: tables[table] for table in STORED_TABLES}
    return _count_output_rows(loaded_tables, "table").unionByName(
        _count_output_rows(results, "result")
    )


def load_tables(warehouse: Warehouse, source: Tables) -> None:
    """Insert rows from ``source`` with new keys and create missing tables in a single commit.

    The load fails if a key already exists with different values, since one of the rows would be
    lost. This happens when new source ids collide with ids the warehouse has since assigned.
    """
    new_rows = {
        table: _get_new_rows(warehouse, table, source[table]) for table in STORED_TABLES
    }
    changes: list[Change] = [
        loads.build_append(table, df) for table, df in new_rows.items()
    ]
    history_store = campaigns.CampaignHistoryStore(warehouse)
    if history_store.exists() and not new_rows[EVENTS].isEmpty():
        all_events = new_rows[EVENTS]
        if warehouse.has(EVENTS.name):
            all_events = all_events.unionByName(
                warehouse.read(EVENTS.name).select(*EVENTS.columns)
            )
        changes += [history_store.built_from(all_events), *HISTORY_INGESTION.reset()]
    warehouse.publish(*changes)


def _get_new_rows(
    warehouse: Warehouse, table: Table, source_df: DataFrame
) -> DataFrame:
    source_df = source_df.select(*table.columns)
    if not warehouse.has(table.name):
        return source_df
    row_struct = struct(*table.columns)
    existing_df = warehouse.read(table.name).select(
        *table.key, row_struct.alias("stored")
    )
    diff_df = source_df.join(existing_df, list(table.key), "left").filter(
        ~row_struct.eqNullSafe(col("stored"))
    )
    diff_df = checkpoint(diff_df)
    if (
        conflicting_key := diff_df.filter("stored IS NOT NULL")
        .select(*table.key)
        .first()
    ):
        raise loads.ConstraintViolationError(
            f"{table.name} holds another row under {conflicting_key.asDict()}"
        )
    return diff_df.select(*table.columns)


@contextmanager
def _stage(name: str) -> Iterator[None]:
    _log.info("stage '%s' starts", name)
    try:
        yield
    except Exception as error:
        raise StageFailedError(f"stage '{name}' failed: {error}") from error


def _count_output_rows(outputs: Mapping[str, DataFrame], kind: str) -> DataFrame:
    """Count rows per output in one aggregation. Zero-weight rows keep empty outputs in the result."""
    spark = next(iter(outputs.values())).sparkSession
    weights = spark.range(1).select(
        explode(lit(list(outputs))).alias("output_name"), lit(0).alias("weight")
    )
    for name, df in outputs.items():
        weights = weights.union(df.select(lit(name), lit(1)))
    return weights.groupBy("output_name").agg(
        lit(kind).alias("kind"), F.sum("weight").alias("row_count")
    )
