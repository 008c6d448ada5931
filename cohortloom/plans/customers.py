"""Entry points for customer value, predictions, sessionization and row-level access control."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.model import EVENTS
from cohortloom.operators import (
    access,
    cohorts,
    predictions,
    rfm,
    sales,
    sketches,
    visits,
)
from cohortloom.rules import FIRST_DAY, LAST_DAY, WINDOWED
from cohortloom.sources.tables import file_pattern, open_tables

CUTOFF = date(2026, 1, 1)


def customer_rfm(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute recency, frequency, monetary value (RFM) and first touch per paying cohort member."""
    return rfm.compute_totals_with_first_touch(
        open_tables(spark, data_dir), WINDOWED.between(first_day, last_day)
    )


def customer_rfm_min_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's totals multiplied by their event count, and their min campaign name."""
    tables = open_tables(spark, data_dir)
    return rfm.compute_event_weighted_totals(
        sales.build_sales(tables, WINDOWED.unrounded()), tables.events
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return rfm.score_buyers(
        rfm.compute_buyer_totals(sales.build_sales(open_tables(spark, data_dir)))
    )


def rfm_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster buyers into segments by recency, frequency and monetary value."""
    return predictions.segment_buyers(
        sales.build_sales(open_tables(spark, data_dir)), count
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    horizon_end: date = date(2026, 4, 1),
) -> DataFrame:
    """Predict each buyer's 90-day repeat purchase probability from historical sales."""
    sales_df = sales.build_sales(open_tables(spark, data_dir))
    return predictions.repeat_purchase(sales_df, cutoff, horizon_end)


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    horizon_end: date = date(2026, 7, 1),
) -> DataFrame:
    """Forecast each buyer's revenue over the next six months from historical sales."""
    sales_df = sales.build_sales(open_tables(spark, data_dir))
    return predictions.value_forecast(sales_df, cutoff, horizon_end)


def customer_ltv_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of lifetime revenue per cohort."""
    members_df = cohorts.get_cohort_members(
        open_tables(spark, data_dir), WINDOWED.all_time()
    )
    return sketches.estimate_lifetime_value_quantiles(members_df)


def heavy_event_customers_approx(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters by share of events, which indicates shared or automated accounts."""
    return sketches.find_heavy_hitters(open_tables(spark, data_dir).events, share)


def customer_visits(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize customer events into visits, each with its entry campaign and attributed sales."""
    tables = open_tables(spark, data_dir)
    return visits.with_sales(
        visits.sessionize_events(tables.events, gap_minutes),
        sales.build_sales(tables),
        gap_minutes,
    )


def events_for_customer(
    spark: SparkSession, data_dir: str, scope: str | None = None
) -> DataFrame:
    """Return the events visible within a single-customer scope. A missing scope is an error."""
    return access.events_for_customer(open_tables(spark, data_dir).events, scope)


def guest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events visible within the shared guest account's scope."""
    return events_for_customer(spark, data_dir, access.GUEST_SCOPE)


def session_scoped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the session-scoped view after setting, changing and clearing its customer scope."""
    return access.read_for_each_scope(spark, file_pattern(spark, data_dir, EVENTS))
