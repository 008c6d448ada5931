"""Named queries for campaign extraction, history, reach and sales attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.jobs import ingest
from cohortloom.jobs.campaigns import build_history, build_reach, build_spells
from cohortloom.operators import (
    attribution,
    campaigns,
    history,
    journeys,
    lift,
    sketches,
)
from cohortloom.operators.attribution import LOOKBACK_DAYS
from cohortloom.operators.payload_search import find_matching_events
from cohortloom.sources.tables import open_tables
from cohortloom.sources.warehouse import open_warehouse

PAYLOAD_PATTERNS = (
    '{"utm_campaign":"Coração Violeta"}',
    '{"device":"phone","type":"checkout"}',
    '{"context":{"campaign":"brisa_search"}}',
    '{"utm_campaign":["flash"]}',
    '{"utm_campaign":null}',
    '{"utm_campaign":4417.0}',
)


def event_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's campaign from all three extractors, and whether it has a campaign key."""
    events = open_tables(spark, data_dir).events
    return campaigns.with_all_readings(events).select(
        "id", *campaigns.STORED_EXTRACTOR_COLUMNS.values()
    )


def campaign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that have a campaign key, even if its value is JSON null."""
    return campaigns.get_tagged_events(open_tables(spark, data_dir).events)


def campaign_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants of campaign names, each with its canonical spelling."""
    return campaigns.find_spelling_variants(open_tables(spark, data_dir).events)


def build_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a normalized JSON payload for each event from its customer and campaign."""
    return campaigns.normalize_payloads(open_tables(spark, data_dir).events)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in event payloads, including when each was first seen."""
    return campaigns.payload_key_profile(open_tables(spark, data_dir).events)


def payload_search(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = PAYLOAD_PATTERNS
) -> DataFrame:
    """For each JSON pattern, return the events whose payloads contain it."""
    return find_matching_events(open_tables(spark, data_dir).events, patterns)


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with the campaign of their earliest tagged event."""
    tables = open_tables(spark, data_dir)
    return attribution.attribute_first_touch(tables.customers, tables.events)


def sales_campaign_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's campaign as of the order time."""
    return attribution.attribute_last_touch(open_tables(spark, data_dir))


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return sales and revenue per campaign, splitting each sale equally across recent touches."""
    return attribution.attribute_multi_touch(
        open_tables(spark, data_dir), lookback_days
    )


def campaign_conversion(
    spark: SparkSession, data_dir: str, within_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the paid-order conversion rate and time to convert for each first-touch campaign."""
    tables = open_tables(spark, data_dir)
    return attribution.campaign_conversion(tables.events, tables.orders, within_days)


def campaign_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in first-purchase probability when each campaign is removed."""
    tables = open_tables(spark, data_dir)
    return journeys.compute_removal_effects(
        journeys.count_journey_steps(tables.events, tables.orders)
    )


def campaign_lift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's lifetime revenue lift relative to similar unexposed customers."""
    return lift.estimate_campaign_lift(open_tables(spark, data_dir))


def campaign_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each customer's campaign periods from the full event log and write them."""
    events = open_tables(spark, data_dir).events
    return build_history(open_warehouse(spark, output_dir), events)


def campaign_history_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inbox events into the stored campaign history, applying each event individually."""
    warehouse = open_warehouse(spark, output_dir)
    return ingest.merge_into_history(warehouse, open_tables(spark, data_dir))


def campaign_history_by_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inbox events into the campaign history, applying each batch as a single statement."""
    warehouse = open_warehouse(spark, output_dir)
    return ingest.merge_into_history_by_batch(warehouse, open_tables(spark, data_dir))


def campaign_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose history has inverted periods, empty periods or duplicate keys."""
    return history.audit_history(
        history.build_campaign_history(open_tables(spark, data_dir).events)
    )


def campaign_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event-time campaign history, merging consecutive periods of the same campaign."""
    events = open_tables(spark, data_dir).events
    return build_spells(open_warehouse(spark, output_dir), events)


def campaign_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between campaigns."""
    return history.count_transitions(open_tables(spark, data_dir).events)


def campaign_audience_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their current campaign as of each month end."""
    return history.count_audience_by_month(open_tables(spark, data_dir).events)


def campaign_reach_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per campaign and month, then estimate reach at three rollup levels."""
    events = open_tables(spark, data_dir).events
    return sketches.build_reach_report(
        build_reach(open_warehouse(spark, output_dir), events)
    )


def campaign_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared customers for each pair of campaigns."""
    return sketches.estimate_audience_overlap(open_tables(spark, data_dir).events)
