"""Ingest inbox events into the event log and the campaign history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.jobs import loads
from cohortloom.jobs.campaigns import CampaignHistoryStore
from cohortloom.jobs.intake import (
    HISTORY_INGESTION,
    EVENT_LOG_INGESTION,
    IngestionTables,
    ensure_ingestion_unused,
)
from cohortloom.model import EVENTS
from cohortloom.operators import admission, campaigns, constraints, skew
from cohortloom.operators.admission import IS_ACCEPTED
from cohortloom.operators.history import PERIOD_KEY, build_periods_by_batch
from cohortloom.sources.scratch import checkpoint
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import (
    Layout,
    Upsert,
    Warehouse,
    id_range_partition_sql,
)

BY_BATCH = IngestionTables("campaign_history_by_batch")


def ingest_events(warehouse: Warehouse, source: Tables) -> DataFrame:
    """Atomically write inbox events to the event log and the history, and return all receipts.

    The first run bootstraps both tables from the events in ``source``.
    """
    ensure_ingestion_unused(warehouse, HISTORY_INGESTION)
    loads.bootstrap_tables(warehouse, source, [EVENTS])
    history_store = get_or_create_history(warehouse, warehouse.read(EVENTS.name))

    validated_df = _assign_event_ids(
        warehouse, source, EVENT_LOG_INGESTION, warehouse.highest(EVENTS.name)
    )
    accepted_df = validated_df.filter(IS_ACCEPTED)
    receipts = validated_df.selectExpr(
        "request_id",
        "outcome",
        f"IF({IS_ACCEPTED}, id, NULL) AS event_id",
        "customer_id",
        "happened_at",
        "campaign",
    )
    warehouse.publish(
        loads.build_append(EVENTS, accepted_df),
        history_store.updated_with(accepted_df),
        *EVENT_LOG_INGESTION.record(receipts, validated_df.drop("id", "campaign")),
    )
    return warehouse.read(EVENT_LOG_INGESTION.receipts)


def merge_into_history(warehouse: Warehouse, source: Tables) -> DataFrame:
    """Merge valid inbox events sequentially into the history only, and return the history.

    The first run bootstraps the history from the events in ``source``. Later runs don't read them.
    """
    ensure_ingestion_unused(warehouse, EVENT_LOG_INGESTION)
    history_store = get_or_create_history(warehouse, source.events)
    validated_df = _assign_event_ids(
        warehouse, source, HISTORY_INGESTION, history_store.highest_id()
    )
    receipts = validated_df.select("request_id", "outcome")
    warehouse.publish(
        history_store.updated_with(validated_df.filter(IS_ACCEPTED)),
        *HISTORY_INGESTION.record(receipts, validated_df.drop("id", "campaign")),
    )
    return history_store.read()


def merge_into_history_by_batch(warehouse: Warehouse, source: Tables) -> DataFrame:
    """Merge valid inbox events batch by batch into an initially empty history.

    Receipts retain the event fields the merge needs, and each customer with new events is
    recomputed from all of their events. A late-arriving request is therefore included in its
    original batch as if it had arrived on time, and no batch is applied twice.
    """
    validated_df = checkpoint(
        _validate_requests(warehouse, source, BY_BATCH, campaigns.first_scalar)
    )
    receipts = validated_df.select(
        "request_id", "outcome", "batch_id", "customer_id", "happened_at", "campaign"
    )
    events = receipts.filter(IS_ACCEPTED)
    if warehouse.has(BY_BATCH.receipts):
        prior_events = warehouse.read(BY_BATCH.receipts).filter(IS_ACCEPTED)
        affected_customers = events.select("customer_id").distinct()
        affected_events = skew.join_lookup(
            prior_events, affected_customers, ["customer_id"], "request_id"
        )
        events = checkpoint(events.unionByName(affected_events))
    periods = build_periods_by_batch(events.withColumnRenamed("request_id", "id"))
    warehouse.publish(
        Upsert(
            BY_BATCH.name,
            periods,
            PERIOD_KEY,
            layout=Layout(id_range_partition_sql("customer_id")),
        ),
        *BY_BATCH.record(receipts, validated_df.drop("campaign")),
    )
    return CampaignHistoryStore(warehouse, BY_BATCH.name).read()


def get_or_create_history(
    warehouse: Warehouse, events: DataFrame
) -> CampaignHistoryStore:
    """Return the campaign history store, building the table from ``events`` if it doesn't exist."""
    history_store = CampaignHistoryStore(warehouse)
    if not history_store.exists():
        warehouse.publish(history_store.built_from(events))
    return history_store


def _assign_event_ids(
    warehouse: Warehouse, source: Tables, ingestion: IngestionTables, max_id: int
) -> DataFrame:
    validated_df = _validate_requests(
        warehouse, source, ingestion, campaigns.first_value
    )
    return checkpoint(
        constraints.assign_ids(
            validated_df, max_id, ["request_id"], population=source.inbox_events
        )
    )


def _validate_requests(
    warehouse: Warehouse,
    source: Tables,
    ingestion: IngestionTables,
    extractor: campaigns.Extractor,
) -> DataFrame:
    requests = ingestion.undecided(warehouse, source.inbox_events)
    return admission.validate_events(
        requests, Tables.in_warehouse(warehouse, source), extractor
    )
