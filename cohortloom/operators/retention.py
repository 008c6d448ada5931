"""Retention and repeat purchase metrics, computed from orders without reading line items.

Cohorts here are all-time: the month of a customer's first order, regardless of status. Orders are
first aggregated into a set of distinct months or days per customer. The set size is bounded by the
date range rather than the order count, and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    expr,
    inline,
    lag,
    lit,
    ln,
    posexplode,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    when,
)

from cohortloom.functions.dates import month_offset_calendar, month_start
from cohortloom.operators import sales


def build_retention_matrix(orders: DataFrame) -> DataFrame:
    """Return each cohort's retention rate for every month with orders, from its cohort month on."""
    month = month_start("created_at")
    customer_months = (
        orders.groupBy("customer_id")
        .agg(
            F.min(month).alias("cohort_month"),
            collect_set(month).alias("months"),
            collect_set(when(sales.is_paid(), month)).alias("paid_months"),
        )
        .select("cohort_month", "paid_months", explode("months").alias("month"))
    )
    cohort_counts = customer_months.groupBy("cohort_month", "month").agg(
        count("*").alias("ordering"),
        expr("count_if(array_contains(paid_months, month))").alias("buyers"),
    )
    # Aggregate to one row per month so each can list all cohorts to date, including inactive ones.
    months = cohort_counts.groupBy("month").agg(
        expr("map_from_entries(collect_list(struct(cohort_month, buyers)))").alias(
            "buyers_of"
        ),
        expr(
            "max(struct(cohort_month, ordering AS members)) FILTER (WHERE cohort_month = month)"
        ).alias("new_cohort"),
    )
    cohorts_to_date = collect_list("new_cohort").over(Window.orderBy("month"))
    buyers = expr("coalesce(try_element_at(buyers_of, cohort_month), 0)")
    return (
        months.withColumn("cohorts", cohorts_to_date)
        .select("month", "buyers_of", inline("cohorts"))
        .select(
            "cohort_month",
            month_offset_calendar(col("cohort_month"), col("month")).alias("age"),
            "members",
            buyers.alias("buyers"),
            (buyers / col("members")).alias("rate"),
        )
    )


def retention_curve_fit(
    matrix: DataFrame, horizon: int = 24, min_points: int = 3
) -> DataFrame:
    """Fit ``rate = a * age ** b`` to each cohort of a retention matrix by log-log regression."""
    log_columns = ln("rate"), ln("age")
    intercept = regr_intercept(*log_columns)
    slope = regr_slope(*log_columns)
    return (
        matrix.filter("age >= 1 AND buyers > 0")
        .groupBy("cohort_month")
        .agg(
            count("*").cast("int").alias("points"),
            exp(intercept).alias("rate_month_1"),
            exp(intercept + slope * ln(lit(horizon))).alias(f"rate_month_{horizon}"),
        )
        .filter(col("points") >= min_points)
    )


def monthly_buyer_flows(orders: DataFrame) -> DataFrame:
    """Count new, retained and returned buyers per month, and those lapsed since the prior month."""
    flows = (
        sales.filter_paid_orders(orders)
        .groupBy("customer_id")
        .agg(sort_array(collect_set(month_start("created_at"))).alias("months"))
        .select("months", posexplode("months").alias("position", "order_month"))
        .groupBy("order_month")
        .agg(
            count("*").alias("buyers"),
            expr("count_if(position = 0)").alias("new_buyers"),
            expr(
                "count_if(get(months, position - 1) = add_months(order_month, -1))"
            ).alias("retained"),
        )
    )
    # An unpartitioned window is safe because there is only one row per month.
    previous = lag(struct("order_month", "buyers")).over(Window.orderBy("order_month"))
    return flows.withColumn("previous", previous).selectExpr(
        "order_month",
        "buyers",
        "new_buyers",
        "retained",
        "buyers - new_buyers - retained AS returned",
        """IF(previous.order_month = add_months(order_month, -1), previous.buyers - retained, 0)
           AS lapsed""",
    )


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Return the mean, median and 90th percentile of days between purchase dates per cohort.

    The percentiles are exact, computed from a histogram with one row per interval length.
    """
    purchase_day = when(sales.is_paid(), col("created_at").cast("date"))
    histogram = (
        orders.groupBy("customer_id")
        .agg(
            month_start(F.min("created_at")).alias("cohort_month"),
            sort_array(collect_set(purchase_day)).alias("days"),
        )
        .select("cohort_month", "days", posexplode("days").alias("position", "day"))
        .filter("position > 0")
        .groupBy(
            "cohort_month", expr("datediff(day, get(days, position - 1))").alias("gap")
        )
        .agg(
            count("*").alias("gaps"), expr("count_if(position = 1)").alias("first_gaps")
        )
    )
    window = Window.partitionBy("cohort_month")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("gaps").over(window.orderBy("gap")),
            "total": F.sum("gaps").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return expr(f"min(gap) FILTER (WHERE 100 * so_far >= {percent} * total)")

    return cumulative.groupBy("cohort_month").agg(
        F.sum("first_gaps").alias("repeat_buyers"),
        F.sum("gaps").alias("gaps"),
        expr("sum(gap * gaps) / sum(gaps)").alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
