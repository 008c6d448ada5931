"""Campaign lift estimation by exact matching on pre-exposure covariates.

Active, high-spending customers both buy more and see more campaigns, so a naive comparison of
reached and unreached customers overstates every campaign's effect. Instead, each customer gets an
index day: the day of their first touch by the campaign. Covariates are measured before that day and
revenue from that day onward. The estimate is observational: unobserved confounders can still bias
it, and controls reached by the campaign at another time bias it downward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log2,
    row_number,
    struct,
    trunc,
    try_divide,
    zeroifnull,
)

from cohortloom.operators import campaigns, sales
from cohortloom.sources.scratch import checkpoint, materialize
from cohortloom.sources.tables import Tables

_STRATA_COLUMNS = ["spend_band", "activity_band"]
_MOMENT_COLUMNS = ["n", "total", "squares"]


def estimate_campaign_lift(tables: Tables) -> DataFrame:
    """Estimate each campaign's incremental revenue per reached customer, with its standard error.

    Visiting is itself predictive of sales, so the controls are visits in the same stratum and week
    (``controls`` is ``visits``). If a campaign has no such control visits, it is compared with all
    customers in the same stratum on the index day (``controls`` is ``customers``). ``matched``
    counts the reached customers who have controls; the estimates apply to them only and are null if
    there are none. Bias from confounders that the strata miss is shared by all campaigns, so
    compare campaigns by ``lift_over_average``, where it cancels out.
    """
    customer_days = materialize(_build_customer_days(tables))
    week = trunc("day", "week").alias("week")
    visitor_moments = (
        customer_days.filter("visited")
        .groupBy(week, *_STRATA_COLUMNS)
        .agg(*_moment_aggregates("1", "visitor_"))
    )
    index_days = (
        campaigns.get_touches(tables.events)
        .groupBy("customer_id", "campaign")
        .agg(F.min("happened_at").cast("date").alias("day"))
    )
    reached = index_days.join(customer_days, ["customer_id", "day"])
    # Control moments are the stratum totals minus the reached customers, avoiding a pairwise join.
    strata = (
        reached.groupBy("campaign", "day", *_STRATA_COLUMNS)
        .agg(*_moment_aggregates("1"))
        .join(
            _compute_daily_population_moments(customer_days), ["day", *_STRATA_COLUMNS]
        )
        .groupBy("campaign", week, *_STRATA_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in _MOMENT_COLUMNS),
            *(
                expr(f"sum(n * (all_{m} - {m})) / sum(n) AS spare_{m}")
                for m in _MOMENT_COLUMNS
            ),
        )
        .join(visitor_moments, ["week", *_STRATA_COLUMNS])
        .withColumn(
            "by_visit", expr("bool_or(visitor_n > n) OVER (PARTITION BY campaign)")
        )
        .selectExpr(
            "campaign",
            "n",
            "IF(by_visit, 'visits', 'customers') AS controls",
            *(
                f"IF(by_visit, visitor_{m} - {m}, spare_{m}) AS control_{m}"
                for m in _MOMENT_COLUMNS
            ),
            "IF(control_n > 0, n, 0) AS weight",
            "total / n AS mean",
            "try_divide(control_total, control_n) AS control_mean",
            # Use the whole stratum's mean; otherwise a single reached customer adds no variance.
            "greatest(squares + control_squares - pow(total + control_total, 2) / (n + control_n),"
            " 0) / greatest(n + control_n - 1, 1) AS variance",
        )
    )
    estimates = strata.groupBy("campaign", "controls").agg(
        F.sum("n").cast("bigint").alias("reached"),
        F.sum("weight").cast("bigint").alias("matched"),
        expr("try_divide(sum(weight * mean), sum(weight))").alias("mean_revenue"),
        expr("try_divide(sum(weight * control_mean), sum(weight))").alias(
            "control_revenue"
        ),
        expr(
            "try_divide(sqrt(sum(variance * weight * (1 + try_divide(n, control_n)))), sum(weight))"
        ).alias("std_error"),
    )
    lifts = checkpoint(estimates).selectExpr(
        "campaign",
        "controls",
        "reached",
        "matched",
        "mean_revenue",
        "control_revenue",
        "mean_revenue - control_revenue AS lift",
        "std_error",
        "lift * matched AS total_lift",
    )
    average_lift = lifts.agg(try_divide(F.sum("total_lift"), F.sum("matched"))).scalar()
    return lifts.withColumn("lift_over_average", col("lift") - average_lift)


def _build_customer_days(tables: Tables) -> DataFrame:
    """Build one row per customer and day with a sign-up, event or sale.

    Each row has the covariates and future revenue (``ahead``) as of the start of the day. The
    ``evening`` struct holds the same values as of the end of the day. The windows run over daily
    aggregates rather than raw events.
    """
    daily_facts = (
        sales.build_sales(tables)
        .selectExpr(
            "customer_id", "created_at AS moment", "false AS visited", "revenue"
        )
        .union(tables.events.selectExpr("customer_id", "happened_at", "true", "0"))
        .union(tables.customers.selectExpr("id", "created_at", "false", "0"))
        .groupBy("customer_id", col("moment").cast("date").alias("day"))
        .agg(F.max("visited").alias("visited"), F.sum("revenue").alias("revenue"))
    )
    customer_window = Window.partitionBy("customer_id")

    def build_state_columns(frame_end: int) -> list[Column]:
        history_window = customer_window.orderBy("day").rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        cumulative_spend = zeroifnull(F.sum("revenue").over(history_window))
        active_days = count_if("visited").over(history_window)
        return [
            floor(log2(1 + greatest(cumulative_spend, lit(0)))).alias("spend_band"),
            floor(2 * log2(1 + active_days)).alias("activity_band"),
            (F.sum("revenue").over(customer_window) - cumulative_spend)
            .cast("double")
            .alias("ahead"),
        ]

    has_prior_day = (row_number().over(customer_window.orderBy("day")) > 1).alias(
        "known"
    )
    end_of_day_state = struct(*build_state_columns(0)).alias("evening")
    return daily_facts.select(
        "customer_id",
        "day",
        "visited",
        has_prior_day,
        *build_state_columns(-1),
        end_of_day_state,
    )


def _compute_daily_population_moments(customer_days: DataFrame) -> DataFrame:
    """Compute moments per stratum and day over all customers, whether or not they were active.

    To avoid generating rows for inactive days, state changes are encoded as signed deltas that
    remove a customer from one stratum and add them to another. A running sum per stratum then
    gives the daily totals.
    """
    state_cols = [*_STRATA_COLUMNS, "ahead"]
    deltas = (
        customer_days.selectExpr("day", *state_cols, "IF(known, 0, 1) AS sign")
        .union(customer_days.selectExpr("day + 1", *state_cols, "-1"))
        .union(customer_days.selectExpr("day + 1", "evening.*", "1"))
    )
    cumulative_window = Window.partitionBy(*_STRATA_COLUMNS).orderBy("day")
    running_totals = (
        F.sum(name).over(cumulative_window).alias(f"all_{name}")
        for name in _MOMENT_COLUMNS
    )
    return (
        deltas.groupBy("day", *_STRATA_COLUMNS)
        .agg(*_moment_aggregates("sign"))
        .select("day", *_STRATA_COLUMNS, *running_totals)
    )


def _moment_aggregates(weight: str, prefix: str = "") -> list[Column]:
    return [
        expr(f"sum({weight} * pow(ahead, {power})) AS {prefix}{name}")
        for power, name in enumerate(_MOMENT_COLUMNS)
    ]
