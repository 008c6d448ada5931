"""Clustered tables for fast lookups through data skipping.

Parquet has no indexes, but it stores min/max statistics for each column per row group. When files
hold sorted, non-overlapping key ranges, a lookup by that key skips nearly all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortloom.functions.dates import timestamp_literal
from cohortloom.operators import campaigns
from cohortloom.sources.warehouse import Layout, Replace, Warehouse

EVENT_STORE_TABLE = "event_store"

# The id is a tiebreaker, so events with the same customer and timestamp can span several files.
EVENT_SORT_KEYS = ("customer_id", "happened_at", "id")


def write_clustered(
    warehouse: Warehouse, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Write ``df`` to files sorted by ``keys``, with non-overlapping key ranges."""
    warehouse.publish(Replace(table, df, Layout(order=list(keys))))


def cluster_events(
    events: DataFrame, parse_payloads: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range-partition and sort events by customer and time, applying ``parse_payloads``."""
    # Parse payloads after the shuffle; otherwise range sampling would parse them too.
    return parse_payloads(
        events.repartitionByRange(*EVENT_SORT_KEYS)
    ).sortWithinPartitions(*EVENT_SORT_KEYS)


def write_event_store(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write events with their campaign, clustered by customer and time, and return the table."""
    clustered_df = cluster_events(events, campaigns.with_campaign)
    warehouse.publish(
        Replace(
            EVENT_STORE_TABLE,
            clustered_df,
            Layout(order=EVENT_SORT_KEYS),
            arranged=True,
        )
    )
    return warehouse.read(EVENT_STORE_TABLE)


def read_customer_events(
    warehouse: Warehouse, customer_id: int, start: datetime, end: datetime
) -> DataFrame:
    """Read a customer's events in the half-open interval ``[start, end)``."""
    happened_at = col("happened_at")
    in_range = (happened_at >= timestamp_literal(start)) & (
        happened_at < timestamp_literal(end)
    )
    return warehouse.read(EVENT_STORE_TABLE).filter(
        (col("customer_id") == customer_id) & in_range
    )


def read_campaign_events(warehouse: Warehouse, campaign: str) -> DataFrame:
    """Read a campaign's events without scanning the payload column."""
    return (
        warehouse.read(EVENT_STORE_TABLE)
        .filter(col("campaign") == campaign)
        .drop("payload")
    )
