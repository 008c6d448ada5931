"""Entry points for Structured Streaming jobs that read a table's files.

Each call incrementally processes the files added since the last call with the same ``output_dir``
and returns the stored result. If ``every`` is set to a trigger interval, such as ``1 minute``, the
job polls for new files at that interval until it is stopped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.model import CUSTOMERS, EVENTS, INBOX_EVENTS, ORDERS, PAYMENTS
from cohortloom.sources.tables import open_tables, stream_table
from cohortloom.sources.warehouse import open_warehouse
from cohortloom.streaming import events, orders, referrals


def event_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming event exactly once to either the event log or the quarantine table."""
    requests_stream = stream_table(spark, data_dir, INBOX_EVENTS)
    open_stored_tables = partial(open_tables, spark, data_dir)
    return events.event_ingest(
        open_warehouse(spark, output_dir), requests_stream, open_stored_tables
    ).run(every)


def campaign_history_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the campaign history as events arrive."""
    events_stream = stream_table(spark, data_dir, EVENTS)
    return events.build_campaign_history_job(
        open_warehouse(spark, output_dir), events_stream
    ).run(every)


def first_touch_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's first touch, updating it when an earlier event arrives late."""
    events_stream = stream_table(spark, data_dir, EVENTS)
    return events.build_first_touch_job(
        open_warehouse(spark, output_dir), events_stream
    ).run(every)


def campaign_daily_activity_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily event and customer counts per campaign, based on event time."""
    events_stream = stream_table(spark, data_dir, EVENTS)
    return events.build_campaign_daily_activity_job(
        open_warehouse(spark, output_dir), events_stream
    ).run(every)


def customer_rfm_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each buyer's recency, frequency and monetary value as orders arrive."""
    orders_stream = stream_table(spark, data_dir, ORDERS)
    static_tables = open_tables(spark, data_dir)
    return orders.customer_rfm(
        open_warehouse(spark, output_dir), orders_stream, static_tables
    ).run(every)


def cohort_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain cohort sizes, revenue and margin as orders arrive, including late orders."""
    orders_stream = stream_table(spark, data_dir, ORDERS)
    static_tables = open_tables(spark, data_dir)
    return orders.build_cohort_revenue_job(
        open_warehouse(spark, output_dir), orders_stream, static_tables
    ).run(every)


def order_payment_match_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match the payments stream to the orders stream, regardless of arrival order."""
    input_streams = (
        stream_table(spark, data_dir, table) for table in (ORDERS, PAYMENTS)
    )
    return orders.build_order_payment_match_job(
        open_warehouse(spark, output_dir), *input_streams
    ).run(every)


def referral_influence_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain direct and indirect referral counts as customers sign up."""
    customers_stream = stream_table(spark, data_dir, CUSTOMERS)
    return referrals.build_referral_influence_job(
        open_warehouse(spark, output_dir), customers_stream
    ).run(every)
