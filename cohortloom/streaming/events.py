"""Streaming jobs for events. None uses a watermark, because late events must always be counted.

First-touch state is one small row per customer and is kept in Spark's state store. State that grows
with event volume is kept in warehouse tables, where each micro-batch reads and writes only the
affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from cohortloom.jobs.campaigns import HISTORY_LAYOUT, CampaignHistoryStore
from cohortloom.model import INBOX_EVENTS
from cohortloom.operators import admission, attribution, campaigns, history
from cohortloom.operators.admission import IS_ACCEPTED, IS_REJECTED
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import (
    Append,
    Change,
    Layout,
    Upsert,
    Warehouse,
    id_range_partition_sql,
)
from cohortloom.streaming.runner import StreamJob

EVENT_LOG = "streamed_events"
QUARANTINE = "streamed_events_quarantine"
HISTORY = "streamed_campaign_history"
FIRST_TOUCHES = "first_touches"
DAILY_ACTIVITY = "campaign_daily_activity"
DAILY_VISITORS = "campaign_daily_visitors"


def event_ingest(
    warehouse: Warehouse, requests: DataFrame, load_tables: Callable[[], Tables]
) -> StreamJob:
    """Build a job that deduplicates event requests, logs valid ones and quarantines the rest.

    Customers are reloaded for each micro-batch so that validation picks up new sign-ups.
    """

    def read_processed() -> DataFrame:
        return warehouse.read(EVENT_LOG).unionByName(warehouse.read(QUARANTINE))

    def validate_new_requests(batch_df: DataFrame) -> DataFrame:
        # A redelivered request is an exact duplicate, so it falls in the same date partition.
        accepted_df, rejected_df = (
            warehouse.read_near(name, batch_df) for name in (EVENT_LOG, QUARANTINE)
        )
        new_df = admission.undecided(batch_df, accepted_df.unionByName(rejected_df))
        return admission.validate_events(new_df, load_tables())

    schema = f"{INBOX_EVENTS.schema}, outcome string, campaign string"
    return StreamJob(
        name="event_ingest",
        warehouse=warehouse,
        rows=requests,
        schemas={EVENT_LOG: schema, QUARANTINE: schema},
        layouts=dict.fromkeys(
            [EVENT_LOG, QUARANTINE], Layout("CAST(received_at AS date)")
        ),
        prepare=validate_new_requests,
        changes=lambda validated_df: [
            Append(EVENT_LOG, validated_df.filter(IS_ACCEPTED)),
            Append(QUARANTINE, validated_df.filter(IS_REJECTED)),
        ],
        result=lambda: read_processed().select(
            "request_id", "outcome", "customer_id", "happened_at", "campaign"
        ),
    )


def build_campaign_history_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Build a job that maintains the campaign history. Files may arrive out of id order."""
    store = CampaignHistoryStore(warehouse, HISTORY)
    return StreamJob(
        name="campaign_history",
        warehouse=warehouse,
        rows=campaigns.get_touches(events),
        schemas={HISTORY: history.PERIOD_SCHEMA},
        layouts={HISTORY: HISTORY_LAYOUT},
        changes=lambda touches_df: [store.updated_with(touches_df)],
        result=store.read,
    )


def build_first_touch_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Build a job that upserts each customer's first touch, accounting for late-arriving events."""
    touches_df = attribution.get_first_touches(events)
    return StreamJob(
        name="first_touch",
        warehouse=warehouse,
        rows=touches_df,
        output_mode="update",
        schemas={FIRST_TOUCHES: touches_df.schema.toDDL()},
        layouts={FIRST_TOUCHES: Layout(id_range_partition_sql("customer_id"))},
        prepare=None,
        changes=lambda updates_df: [Upsert(FIRST_TOUCHES, updates_df, ["customer_id"])],
        result=lambda: warehouse.read(FIRST_TOUCHES),
    )


def build_campaign_daily_activity_job(
    warehouse: Warehouse, events: DataFrame
) -> StreamJob:
    """Build a job that counts events and exact distinct customers per day and campaign."""
    group_keys = ["event_day", "campaign"]
    monthly_layout = Layout("trunc(event_day, 'month')")

    def build_changes(visits_df: DataFrame) -> list[Change]:
        days, months = visits_df.agg(
            collect_set("event_day"), collect_set(monthly_layout.partition_name)
        ).first()
        day_filter = expr(
            f"event_day IN ({', '.join(f"DATE '{day}'" for day in days)})"
        )
        known_visitors_df = (
            warehouse.read(DAILY_VISITORS, months)
            .filter(day_filter)
            .join(visits_df, ["event_day", "customer_id"], "left_semi")
        )
        join_condition = [
            expr(f"new.{column} <=> known.{column}")
            for column in known_visitors_df.columns
        ]
        new_visitors_df = visits_df.alias("new").join(
            known_visitors_df.alias("known"), join_condition, "left_anti"
        )
        deltas_df = visits_df.selectExpr(
            *group_keys, "count AS event_count", "0L AS customers"
        ).union(new_visitors_df.selectExpr(*group_keys, "0L", "1L"))
        totals_df = (
            warehouse.read(DAILY_ACTIVITY, months)
            .filter(day_filter)
            .unionByName(deltas_df)
            .groupBy(*group_keys)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("customers").alias("customers"),
            )
        )
        return [
            Append(DAILY_VISITORS, new_visitors_df.drop("count")),
            Upsert(DAILY_ACTIVITY, totals_df, group_keys, within=months),
        ]

    return StreamJob(
        name="campaign_daily_activity",
        warehouse=warehouse,
        rows=campaigns.with_campaign(events).selectExpr(
            "CAST(happened_at AS date) AS event_day", "campaign", "customer_id"
        ),
        schemas={
            DAILY_VISITORS: "event_day date, campaign string, customer_id bigint",
            DAILY_ACTIVITY: "event_day date, campaign string, event_count bigint, customers bigint",
        },
        layouts=dict.fromkeys([DAILY_VISITORS, DAILY_ACTIVITY], monthly_layout),
        prepare=lambda batch_df: batch_df.groupBy(*group_keys, "customer_id").count(),
        changes=build_changes,
        result=lambda: warehouse.read(DAILY_ACTIVITY),
    )
