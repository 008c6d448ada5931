"""Approximate aggregations that use bounded-size sketches to trade accuracy for speed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from cohortloom.functions.dates import month_offset_calendar, month_start
from cohortloom.operators import campaigns, sales, skew
from cohortloom.sources.scratch import checkpoint

# Base-2 logarithms of the sketch sizes. Each gives a standard error of about 1%.
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 13

# The rank error of a quantile is at most row count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_CAMPAIGNS_PER_TILE = 64


def estimate_retention(orders: DataFrame) -> DataFrame:
    """Count paid orders and distinct buyers by all-time cohort and age in a single scan.

    Cohort assignment already aggregates to one row per customer and month. Counting those rows is
    exact and cheaper than using a sketch.
    """
    age = month_offset_calendar(col("cohort_month"), col("order_month"))
    return (
        orders.groupBy("customer_id", month_start("created_at").alias("order_month"))
        .agg(count_if(sales.is_paid()).alias("paid_orders"))
        .withColumn(
            "cohort_month", expr("min(order_month) OVER (PARTITION BY customer_id)")
        )
        .filter("paid_orders > 0")
        .groupBy("cohort_month", age.alias("age"))
        .agg(F.sum("paid_orders").alias("paid_orders"), count("*").alias("buyers"))
    )


def build_reach_sketches(events: DataFrame) -> DataFrame:
    """Return the touch count and a mergeable HLL sketch of customers per campaign and month."""
    return (
        campaigns.get_touches(events)
        .groupBy("campaign", month_start("happened_at").alias("month_start"))
        .agg(
            count("*").alias("touches"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def build_reach_report(reach_sketches: DataFrame) -> DataFrame:
    """Roll up touches and estimated reach per campaign and month, per campaign, and in total."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'campaign' ELSE 'total' END"
    )
    return (
        reach_sketches.rollup("campaign", "month_start")
        .agg(
            level.alias("level"),
            F.sum("touches").alias("touches"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("reach"),
        )
        .select("level", "campaign", "month_start", "touches", "reach")
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of shared customers for each pair of campaigns.

    The self-join runs on per-campaign theta sketches, never on customers or events. The output
    needs every pair, so a tiled equi-join distributes the pairs across the cluster.
    """
    audiences = checkpoint(
        campaigns.get_touches(events)
        .groupBy("campaign")
        .agg(theta_sketch_agg("customer_id", THETA_LG_NOM_ENTRIES).alias("audience"))
    )
    num_tiles = max(1, math.ceil(audiences.count() / _CAMPAIGNS_PER_TILE))
    num_partitions = min(num_tiles * num_tiles, skew.shuffle_width(events.sparkSession))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return audiences.selectExpr(
            f"campaign AS campaign_{suffix}",
            f"audience AS audience_{suffix}",
            f"pmod(hash(campaign), {num_tiles}) AS tile_{suffix}",
            f"explode(sequence(0, {num_tiles - 1})) AS tile_{other_suffix}",
        ).repartition(num_partitions, "tile_a", "tile_b")

    overlap = theta_sketch_estimate(theta_intersection("audience_a", "audience_b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("shuffle_hash"), ["tile_a", "tile_b"])
        .filter("campaign_a < campaign_b")
        .select("campaign_a", "campaign_b", overlap.alias("shared_customers"))
    )


def estimate_lifetime_value_quantiles(members: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of buyer revenue for each cohort."""
    quantiles = percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        members.filter("orders > 0")
        .groupBy("cohort_month")
        .agg(
            count("*").alias("buyers"),
            quantiles.cast("array<decimal(14,2)>").alias("at"),
        )
        .selectExpr(
            "cohort_month", "buyers", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return customers with at least ``min_share`` of all events, with their event counts.

    Map-side partial aggregation makes exact counts cheaper than a frequent-items sketch.
    """
    total = events.agg(count("*")).scalar()
    counts = events.groupBy("customer_id").agg(count("*").alias("event_count"))
    return counts.filter(
        col("event_count") >= total * lit(min_share).cast("decimal(9,8)")
    )
