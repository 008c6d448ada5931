"""Validation of insert requests against database-style constraints, with rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from cohortloom.functions import json_text
from cohortloom.model import CUSTOMERS, EVENTS, INBOX_RECORDS, ORDER_ITEMS, Field, Table
from cohortloom.operators import arrival_order, campaigns, constraints, records, skew
from cohortloom.operators.constraints import (
    ACCEPTED,
    DUPLICATE,
    ORPHAN,
    OUTCOME_PRECEDENCE,
)
from cohortloom.sources.scratch import checkpoint, materialize
from cohortloom.sources.tables import Tables

IS_ACCEPTED = f"outcome = '{ACCEPTED}'"
IS_REJECTED = f"outcome != '{ACCEPTED}'"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Redeliveries are identical to the original in every column."""
    return requests.dropDuplicates(["request_id"])


def undecided(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the deduplicated requests whose ``request_id`` is not in ``receipts``."""
    # Request ids increase over time, so a range filter lets the scan skip most stored receipts.
    id_range = requests.agg(F.min("request_id"), F.max("request_id")).first()
    receipts_in_range = receipts.filter(col("request_id").between(*id_range))
    return deduplicate_requests(requests).join(
        receipts_in_range, "request_id", "left_anti"
    )


def with_event_defaults(requests: DataFrame) -> DataFrame:
    """Default an omitted ``happened_at`` to ``received_at``."""
    omitted_flags = {"happened_at": "time_omitted"}
    return constraints.fill_defaults(
        requests, EVENTS, col("received_at"), omitted_flags
    )


def with_line_defaults(requests: DataFrame) -> DataFrame:
    """Default an omitted ``discount_pct`` to zero."""
    omitted_flags = {"discount_pct": "discount_omitted"}
    return constraints.fill_defaults(
        requests, ORDER_ITEMS, col("received_at"), omitted_flags
    )


def report_applied_defaults(inbox: Tables) -> DataFrame:
    """For each request with a defaultable column, report if the default applied and the value."""
    event_defaults = with_event_defaults(inbox.inbox_events).selectExpr(
        "'inbox_events' AS source",
        "request_id",
        "'happened_at' AS column_name",
        "time_omitted AS defaulted",
        "happened_at AS time_value",
    )
    line_defaults = with_line_defaults(inbox.inbox_order_items).selectExpr(
        "'inbox_order_items' AS source",
        "request_id",
        "'discount_pct' AS column_name",
        "discount_omitted AS defaulted",
        "discount_pct AS number_value",
    )
    field = CUSTOMERS.field("created_at")
    created_at_struct = struct(
        lit(field.name).alias("column_name"),
        records.is_omitted(field).alias("defaulted"),
        records.value_to_store(field).alias("time_value"),
    )
    customer_defaults = records.parse_bodies(inbox.inbox_records, [CUSTOMERS]).select(
        lit(INBOX_RECORDS.name).alias("source"),
        "request_id",
        inline(when(isnotnull("sent"), array(created_at_struct))),
    )
    return (
        event_defaults.unionByName(customer_defaults)
        .unionByName(line_defaults, allowMissingColumns=True)
        .distinct()
    )


def find_malformed_payloads(requests: DataFrame) -> DataFrame:
    """Return event requests whose payload is non-null but not a single, strictly valid JSON value."""
    payload = col("payload")
    malformed = requests.filter(
        payload.isNotNull() & json_text.parse_strict(payload).isNull()
    )
    return malformed.select("request_id", "batch_id", "payload").distinct()


def validate_events(
    requests: DataFrame,
    stored: Tables,
    extractor: campaigns.Extractor = campaigns.first_value,
) -> DataFrame:
    """Fill defaults in deduplicated event requests; add ``outcome`` and, if accepted, ``campaign``."""
    with_defaults = with_event_defaults(requests)
    # Parse payloads while the requests are evenly partitioned, before the shuffle by customer.
    checked = campaigns.with_campaign(with_defaults, extractor).withColumn(
        "fault", constraints.first_value_violation(EVENTS, with_defaults.columns)
    )
    return constraints.with_orphan_flag(checked, EVENTS, stored, requests).select(
        *with_defaults.columns,
        coalesce("fault", _orphan_or_accepted()).alias("outcome"),
        expr("IF(fault IS NULL AND NOT is_orphan, campaign, NULL)").alias("campaign"),
    )


def validate_line_batches(requests: DataFrame, stored: Tables) -> DataFrame:
    """Fill default discounts in deduplicated order line requests and add the batch ``outcome``.

    Batches are applied atomically, in ``batch_id`` order.
    """
    key = list(ORDER_ITEMS.key)
    # Materialize because each of the three lookups below samples the requests before reading them.
    requests = materialize(requests)
    with_defaults = with_line_defaults(requests)
    flagged = constraints.with_key_exists_flag(
        with_defaults, ORDER_ITEMS, stored.order_items
    )
    line_outcome = coalesce(
        constraints.first_value_violation(ORDER_ITEMS, with_defaults.columns),
        when(col("is_stored"), DUPLICATE),
        _orphan_or_accepted(),
    )
    lines = checkpoint(
        constraints.with_orphan_flag(flagged, ORDER_ITEMS, stored, requests).select(
            *requests.columns, _outcome_rank(line_outcome).alias("rank")
        )
    )
    duplicate_rank = when(count("*") > 1, _outcome_rank(lit(DUPLICATE)))
    batch_outcomes = (
        lines.groupBy("batch_id", *key)
        .agg(least(F.min("rank"), duplicate_rank).alias("rank"))
        .groupBy("batch_id")
        .agg(element_at(lit(list(OUTCOME_PRECEDENCE)), F.min("rank")).alias("outcome"))
    )
    provisional = checkpoint(
        skew.join_lookup(lines.drop("rank"), batch_outcomes, ["batch_id"], "request_id")
    )

    claims = provisional.filter(col("outcome").isin(ACCEPTED, ORPHAN)).selectExpr(
        "batch_id", *key, f"{IS_ACCEPTED} AS eligible"
    )
    conflicts = arrival_order.find_conflicting_batches(claims, key).withColumn(
        "beaten", lit(True)
    )
    return provisional.join(conflicts, "batch_id", "left").selectExpr(
        *requests.columns, f"IF(beaten, '{DUPLICATE}', outcome) AS outcome"
    )


@dataclass(frozen=True)
class RecordValidationResult:
    """The ``requests`` with their ``outcome``, and the ``accepted`` rows for each table."""

    requests: DataFrame
    accepted: dict[Table, DataFrame]


def validate_records(
    requests: DataFrame, tables: Sequence[Table], stored: Tables
) -> RecordValidationResult:
    """Validate deduplicated JSON requests as if they were inserted sequentially, table by table.

    Parents must come before their children in ``tables``. Requests for other tables are ignored.
    """
    parsed = records.parse_bodies(requests, tables)
    checked = materialize(
        parsed.select(
            *requests.columns, "sent", records.first_body_error(tables).alias("fault")
        ),
        "table_name",
    )
    valid_requests = checked.filter("fault IS NULL")

    claims, accepted = [], {}
    for table in tables:
        rows = _with_key_and_parent_flags(
            records.to_typed_rows(valid_requests, table), table, stored
        )
        key = ["request_id"] if table.assigns_ids else table.key
        claims.append(
            rows.select(
                "request_id",
                concat_ws("/", *key, lit(table.name)).alias("key"),
                "is_stored",
                "is_orphan",
            )
        )
        accepted[table] = materialize(_get_first_eligible_per_key(rows, table, stored))
        updated_rows = stored[table].unionByName(accepted[table].drop("request_id"))
        stored = stored.with_table(table, updated_rows)

    outcomes = checkpoint(
        _resolve_claim_outcomes(reduce(DataFrame.unionByName, claims))
    )
    with_outcomes = checked.join(outcomes, "request_id", "left").select(
        *requests.columns, coalesce("fault", "outcome").alias("outcome")
    )
    return RecordValidationResult(with_outcomes, accepted)


def _with_key_and_parent_flags(
    rows: DataFrame, table: Table, stored: Tables
) -> DataFrame:
    if table.assigns_ids:
        flagged = rows.withColumn("is_stored", lit(False))
    else:
        flagged = constraints.with_key_exists_flag(rows, table, stored[table])
    rows = checkpoint(constraints.with_orphan_flag(flagged, table, stored, rows))
    for field in table.foreign_keys:
        if field.parent == table.name:
            rows = checkpoint(_resolve_self_references(rows, field))
    return rows


def _resolve_self_references(rows: DataFrame, foreign_key: Field) -> DataFrame:
    """Clear ``is_orphan`` where the parent is the row itself or an earlier accepted request."""
    requests = rows.filter("NOT is_stored").selectExpr(
        "request_id",
        "id",
        f"{foreign_key.name} AS parent_id",
        f"NOT is_orphan OR {foreign_key.name} = id AS supported",
    )
    resolved = arrival_order.find_requests_with_parent(requests).withColumn(
        "is_orphan", lit(False)
    )
    return (
        rows.drop("is_orphan")
        .join(resolved, "request_id", "left")
        .fillna(True, ["is_orphan"])
    )


def _get_first_eligible_per_key(
    rows: DataFrame, table: Table, stored: Tables
) -> DataFrame:
    eligible = rows.filter("NOT is_stored AND NOT is_orphan").drop(
        "is_stored", "is_orphan"
    )
    if table.assigns_ids:
        max_id = constraints.highest_id(stored[table])
        return constraints.assign_ids(eligible, max_id, ["request_id"])
    first_row = min_by(struct(*eligible.columns), "request_id").alias("first")
    return eligible.groupBy(*table.key).agg(first_row).select("first.*")


def _resolve_claim_outcomes(claims: DataFrame) -> DataFrame:
    """Return each request's outcome. The first non-orphan request for a new key is accepted."""
    winners = (
        claims.filter("NOT is_orphan")
        .groupBy("key")
        .agg(F.min("request_id").alias("winner"))
    )
    return skew.join_lookup(claims, winners, ["key"], "request_id", "left").selectExpr(
        "request_id",
        f"""CASE WHEN is_stored OR winner < request_id THEN '{DUPLICATE}'
                 WHEN is_orphan THEN '{ORPHAN}'
                 ELSE '{ACCEPTED}' END AS outcome""",
    )


def _orphan_or_accepted() -> Column:
    return expr(f"IF(is_orphan, '{ORPHAN}', '{ACCEPTED}')")


def _outcome_rank(outcome: Column) -> Column:
    return array_position(lit(list(OUTCOME_PRECEDENCE)), outcome).cast("int")
