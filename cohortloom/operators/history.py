"""Campaign history: the periods a customer spent on each campaign (SCD Type 2).

The base history follows arrival order (id order) and opens a period for every touch.
``merge_consecutive_touches`` provides a consolidated view in event time. Events are ordered with
``skew.KeyedOrder``, so a customer with billions of events is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
)

from cohortloom.model import CAMPAIGN_HISTORY
from cohortloom.operators import campaigns, skew

# Stored periods include the ids of their opening and closing events to allow incremental updates.
PERIOD_SCHEMA = f"{CAMPAIGN_HISTORY.schema}, opened_by bigint, closed_by bigint"
PERIOD_KEY = ("opened_by",)


def build_periods(touches: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Build one period per touch, valid until the customer's next touch in id order.

    ``population`` is a cheaper proxy for ``touches``, used to detect hot customer keys.
    """
    ordering = skew.KeyedOrder(
        touches if population is None else population, "customer_id", ["id"]
    )
    with_next_touch = ordering.scan(
        touches,
        valid_to=skew.next_value("happened_at"),
        closed_by=skew.next_value("id"),
    )
    return with_next_touch.selectExpr(
        "customer_id",
        "campaign",
        "happened_at AS valid_from",
        "valid_to",
        "closed_by IS NULL AS current",
        "id AS opened_by",
        "closed_by",
    )


def build_campaign_history(events: DataFrame) -> DataFrame:
    """Build the campaign periods for a full event log."""
    return build_periods(campaigns.get_touches(events), population=events)


def is_open_at(event_id: int | None) -> Column:
    """Return whether a period is current or was closed by an event after ``event_id``."""
    return col("current") | (col("closed_by") > lit(event_id))


def get_changed_periods(history: DataFrame, touches: DataFrame) -> DataFrame:
    """Return the periods opened or modified by new touches, to be upserted on ``PERIOD_KEY``.

    When ids arrive in order, only each customer's current period is affected. An out-of-order touch
    also truncates the period it falls into, so the result is independent of arrival order.
    ``history`` only needs the periods that satisfy ``is_open_at`` for the lowest id in ``touches``.
    """
    touches = touches.select("id", "customer_id", "happened_at", "campaign")
    first_new_ids = touches.groupBy("customer_id").agg(
        F.min("id").alias("first_new_id")
    )
    existing_touches = history.selectExpr(
        "opened_by AS id", "customer_id", "valid_from AS happened_at", "campaign"
    )
    # Of the periods opened before a customer's first new touch, only the latest can change.
    affected_touches = (
        skew.join_lookup(existing_touches, first_new_ids, ["customer_id"], "id")
        .groupBy("customer_id", greatest("id", "first_new_id"))
        .agg(F.max(struct("id", "happened_at", "campaign")).alias("touch"))
        .select("customer_id", "touch.*")
    )
    return build_periods(
        touches.unionByName(affected_touches),
        population=touches.unionByName(existing_touches),
    )


def build_periods_by_batch(events: DataFrame) -> DataFrame:
    """Like ``build_periods``, but apply each batch of events as a single statement.

    ``events`` has id, batch_id, customer_id, happened_at and campaign. Any event for a customer,
    even one without a campaign, closes all their current periods at the time of their first event
    in that batch. Every touch in the batch then opens a period, so several can be current at once.
    """
    first_events = events.groupBy("customer_id", "batch_id").agg(
        struct(F.min("id").alias("id"), min_by("happened_at", "id").alias("at")).alias(
            "first"
        )
    )
    closing_events = skew.KeyedOrder(events, "customer_id", ["batch_id"]).scan(
        first_events, closer=skew.next_value("first")
    )
    touches = events.filter("campaign IS NOT NULL")
    return skew.join_lookup(
        touches, closing_events, ["customer_id", "batch_id"], "id"
    ).selectExpr(
        "customer_id",
        "campaign",
        "happened_at AS valid_from",
        "closer.at AS valid_to",
        "closer IS NULL AS current",
        "id AS opened_by",
        "closer.id AS closed_by",
    )


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return the (customer, campaign, start) keys shared by multiple periods, with their counts."""
    counts = history.groupBy(*CAMPAIGN_HISTORY.key).agg(count("*").alias("periods"))
    return counts.filter("periods > 1")


def audit_history(history: DataFrame) -> DataFrame:
    """Return the customers whose periods have a negative or zero duration, or duplicate keys."""
    return (
        history.groupBy("customer_id")
        .agg(
            count("*").alias("periods"),
            expr("count_if(valid_to < valid_from)").alias("backward"),
            expr("count_if(valid_to = valid_from)").alias("zero_length"),
            expr("count(*) - count(DISTINCT campaign, valid_from)").alias(
                "repeated_keys"
            ),
        )
        .filter("backward > 0 OR zero_length > 0 OR repeated_keys > 0")
    )


def order_by_event_time(events: DataFrame) -> skew.KeyedOrder:
    """Return a per-customer ordering by event time, with id as the tiebreaker."""
    return skew.KeyedOrder(events, "customer_id", ["happened_at", "id"])


def merge_consecutive_touches(events: DataFrame) -> DataFrame:
    """Build the event-time history, merging consecutive touches of a campaign into one period."""
    ordering = order_by_event_time(events)
    numbered = ordering.scan(
        campaigns.get_touches(events),
        touch_no=skew.running_sum(lit(1)),
        first_touch_at=skew.running_min("happened_at"),
        next_campaign=skew.next_value("campaign"),
        valid_to=skew.next_value("happened_at"),
    )
    # Each merged period is represented by its last touch and starts where the previous one ends.
    period_ends = ordering.scan(
        numbered.filter("campaign IS DISTINCT FROM next_campaign").withColumn(
            "ended_at", coalesce("valid_to", "happened_at")
        ),
        spell_no=skew.running_sum(lit(1)),
        previous_end=skew.previous_value("ended_at"),
        earlier_touches=skew.previous_value("touch_no"),
    )
    return period_ends.selectExpr(
        "customer_id",
        "spell_no",
        "campaign",
        "coalesce(previous_end, first_touch_at) AS valid_from",
        "valid_to",
        "valid_to IS NULL AS current",
        "touch_no - coalesce(earlier_touches, 0) AS touches",
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the transitions and distinct customers from each campaign to a different one."""
    return (
        order_by_event_time(events)
        .scan(campaigns.get_touches(events), to_campaign=skew.next_value("campaign"))
        .filter("campaign != to_campaign")
        .groupBy(col("campaign").alias("from_campaign"), "to_campaign")
        .agg(
            count("*").alias("switches"),
            count_distinct("customer_id").alias("customers"),
        )
    )


def count_audience_by_month(events: DataFrame) -> DataFrame:
    """Count the customers on each campaign at the end of every month that has an event.

    To avoid a row per customer for every month, each transition is encoded as +1 and -1 deltas, and
    only the running totals per campaign are exploded across months. Both windows have at most one
    row per month in each partition.
    """
    month = trunc("happened_at", "month").alias("month")
    month_end_campaigns = (
        campaigns.get_touches(events)
        .groupBy("customer_id", month)
        .agg(max_by("campaign", struct("happened_at", "id")).alias("campaign"))
        .withColumn(
            "left_in",
            expr("lead(month) OVER (PARTITION BY customer_id ORDER BY month)"),
        )
    )
    running_totals = (
        month_end_campaigns.selectExpr(
            "campaign", "stack(2, month, 1, left_in, -1) AS (month, change)"
        )
        .filter("month IS NOT NULL")
        .groupBy("campaign", "month")
        .agg(F.sum("change").alias("change"))
        .selectExpr(
            "campaign",
            "month",
            "lead(month) OVER (PARTITION BY campaign ORDER BY month) AS until",
            "sum(change) OVER (PARTITION BY campaign ORDER BY month) AS customers",
        )
        .filter("customers > 0")
    )
    all_months = events.select(month).distinct().agg(collect_list("month")).scalar()
    return running_totals.withColumn("months", all_months).selectExpr(
        "explode(filter(months, m -> m >= month AND (until IS NULL OR m < until))) AS month_start",
        "campaign",
        "customers",
    )
