"""Sessionize each customer's events into visits, split when inactivity exceeds a given gap.

Events are pre-aggregated into time buckets as long as that gap, since a customer's events in one
bucket always belong to the same visit. The windows and the join then run on buckets rather than
events, so the rows per customer are bounded by the time range regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    struct,
    when,
)

from cohortloom.functions.dates import epoch_micros
from cohortloom.functions.money import MONEY_TOTAL_TYPE, amount_or_zero
from cohortloom.operators import campaigns


def sessionize_events(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Return one row per visit, numbered from 1 per customer, with its first-touch campaign."""
    if gap_minutes < 1:
        raise ValueError("the gap must be at least a minute")
    touch = when(isnotnull("campaign"), struct("happened_at", "id", "campaign"))
    buckets = (
        campaigns.with_campaign(events)
        .groupBy("customer_id", _time_bucket("happened_at", gap_minutes))
        .agg(
            F.min("happened_at").alias("started_at"),
            F.max("happened_at").alias("ended_at"),
            count("*").alias("event_count"),
            F.min(touch).alias("touch"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("started_at")
    is_same_visit = col("started_at") <= lag("ended_at").over(
        window
    ) + _minutes_interval(gap_minutes)
    return (
        buckets.withColumn("opens", ~is_same_visit.eqNullSafe(True))
        .withColumn("visit_no", count_if("opens").over(window))
        .groupBy("customer_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.min("touch")["campaign"].alias("campaign"),
        )
    )


def with_sales(visits: DataFrame, sales: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``orders``, ``revenue`` and ``margin`` for sales from visit start to end plus the gap."""
    start_bucket, end_bucket = (
        _time_bucket(name, gap_minutes) for name in ("started_at", "ended_at")
    )
    bucketed_visits = visits.withColumn(
        "slot", explode(sequence(start_bucket, end_bucket + 1))
    )
    bucketed_sales = sales.select(
        col("customer_id").alias("buyer_id"),
        _time_bucket("created_at", gap_minutes).alias("sale_slot"),
        "created_at",
        "revenue",
        "margin",
    )
    join_condition = expr("customer_id = buyer_id AND slot = sale_slot") & col(
        "created_at"
    ).between(col("started_at"), col("ended_at") + _minutes_interval(gap_minutes))
    amounts = (
        amount_or_zero(F.sum(name), MONEY_TOTAL_TYPE).alias(name)
        for name in ("revenue", "margin")
    )
    return (
        bucketed_visits.join(bucketed_sales, join_condition, "left")
        .groupBy(*visits.columns)
        .agg(count("buyer_id").alias("orders"), *amounts)
    )


def _time_bucket(timestamp_column: str, minutes: int) -> Column:
    micros = epoch_micros(col(timestamp_column))
    bucket_size = minutes * 60_000_000
    return call_function(
        "div", micros - pmod(micros, lit(bucket_size)), lit(bucket_size)
    )


def _minutes_interval(minutes: int) -> Column:
    return make_dt_interval(mins=lit(minutes))
