"""First-touch, last-touch and multi-touch attribution of customers and sales to campaigns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, struct, when

from cohortloom.functions import dates
from cohortloom.functions.dates import DateWindow, month_start
from cohortloom.operators import campaigns, sales, skew
from cohortloom.rules import RuleSet
from cohortloom.sources.tables import Tables

LOOKBACK_DAYS = 30

# Use decimals for shares so that running totals cancel exactly, regardless of summation order.
_CREDIT_TYPE = "decimal(37,15)"

# Sort order for timeline entries with the same timestamp: touches, then sales, then expiries.
_TOUCH, _SALE, _EXPIRY = 0, 1, 2


def first_touch_agg() -> Column:
    """Return an aggregate that selects the earliest tagged event, breaking ties by lowest id."""
    return F.min(struct("happened_at", "id", "campaign"))


def get_first_touches(events: DataFrame) -> DataFrame:
    """Return the event_id, touched_at and campaign of each customer's earliest tagged event.

    An event is tagged if the campaign key is present, so a first touch can have a null campaign.
    """
    earliest = (
        campaigns.get_tagged_events(events)
        .groupBy("customer_id")
        .agg(first_touch_agg().alias("touch"))
    )
    return earliest.selectExpr(
        "customer_id",
        "touch.id AS event_id",
        "touch.happened_at AS touched_at",
        "touch.campaign",
    )


def attribute_first_touch(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Return every customer with their first-touch campaign and time, or nulls if there is none."""
    return (
        customers.selectExpr("id AS customer_id")
        .join(get_first_touches(events), "customer_id", "left")
        .select("customer_id", "campaign", "touched_at")
    )


def get_credited_campaigns(
    events: DataFrame, rule_sets: Sequence[RuleSet]
) -> DataFrame:
    """Return the credited campaign per customer with a tagged event, in one column per rule set.

    Each column is named after its rule set, which credits either the first touch or the campaign
    that sorts first by folded name, then by original name.
    """

    def build_sort_key(rules: RuleSet) -> Column:
        campaign = col(rules.name)
        if rules.least_campaign is None:
            return struct("happened_at", "id", campaign.alias("campaign"))
        name_sort_key = struct(
            rules.fold(campaign).alias("folded"), campaign.alias("campaign")
        )
        return when(campaign.isNotNull(), name_sort_key)

    extractors = {
        rules.name: rules.least_campaign or campaigns.first_value for rules in rule_sets
    }
    return (
        campaigns.get_tagged_events(events, **extractors)
        .select(
            "customer_id",
            *(build_sort_key(rules).alias(rules.name) for rules in rule_sets),
        )
        .groupBy("customer_id")
        .agg(*(F.min(name).getField("campaign").alias(name) for name in extractors))
    )


def rule_set_comparison(tables: Tables, window: DateWindow) -> DataFrame:
    """Count customers and campaign mismatches for each pair of windowed and all-time cohorts."""
    created_at = col("created_at")
    cohort_members = (
        tables.orders.groupBy("customer_id")
        .agg(
            month_start(F.min(when(window.contains(created_at), created_at))).alias(
                "window_cohort"
            ),
            month_start(F.min(created_at)).alias("all_time_cohort"),
        )
        .filter("window_cohort IS NOT NULL")
    )
    credited_campaigns = (
        campaigns.get_tagged_events(tables.events)
        .groupBy("customer_id")
        .agg(
            first_touch_agg().getField("campaign").alias("first_campaign"),
            F.min("campaign").alias("least_campaign"),
        )
    )
    # First-touch attribution requires a row in the customers table; ``least_campaign`` does not.
    campaign_differs = expr(
        "IF(is_stored, first_campaign, NULL) IS DISTINCT FROM least_campaign"
    )
    stored_customers = tables.customers.selectExpr(
        "id AS customer_id", "true AS is_stored"
    )
    return (
        cohort_members.join(credited_campaigns, "customer_id", "left")
        .join(stored_customers, "customer_id", "left")
        .groupBy("window_cohort", "all_time_cohort")
        .agg(
            count("*").alias("customers"),
            count_if(campaign_differs).alias("campaign_differs"),
        )
    )


def campaign_conversion(
    events: DataFrame, orders: DataFrame, within_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the conversion rate and mean hours to convert for each first-touch campaign.

    A customer converts by placing a paid order within ``within_days`` of their first touch.
    """
    # The join implies this filter. Applying it up front lets both uses share one scan of events.
    first_touches = get_first_touches(events.filter("customer_id IS NOT NULL"))
    touched_at = col("touched_at")
    created_at = col("created_at")
    in_window = created_at.between(touched_at, touched_at + dates.days(within_days))
    conversion_times = (
        skew.join_lookup(
            sales.filter_paid_orders(orders), first_touches, ["customer_id"], "order_id"
        )
        .groupBy("customer_id")
        .agg(
            F.min(when(in_window, dates.hours_between(touched_at, created_at))).alias(
                "hours"
            )
        )
    )
    return (
        first_touches.join(conversion_times, "customer_id", "left")
        .groupBy("campaign")
        .agg(
            count("*").alias("customers"),
            count("hours").alias("converted"),
            (count("hours") / count("*")).alias("rate"),
            avg("hours").alias("mean_hours"),
        )
    )


def attribute_last_touch(tables: Tables) -> DataFrame:
    """Attribute each sale to the customer's latest touch at or before it; the highest id wins ties.

    This is an as-of join implemented as a union: touches and sales are sorted into one timeline
    and touches are forward-filled, which avoids joining each sale to all of a customer's touches.
    """
    touches = campaigns.get_touches(tables.events).selectExpr(
        "customer_id",
        "happened_at AS at",
        f"{_TOUCH} AS kind",
        "id",
        "struct(campaign, happened_at AS touched_at) AS touch",
    )
    timeline = touches.unionByName(
        _build_sale_entries(tables), allowMissingColumns=True
    )
    return (
        _build_timeline_order(tables)
        .scan(timeline, latest=skew.latest_value("touch"))
        .filter(col("kind") == _SALE)
        .selectExpr("id AS order_id", "customer_id", "revenue", "latest.*")
    )


def attribute_multi_touch(
    tables: Tables, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Split each sale equally across the customer's distinct recent touches and sum by campaign.

    Each touch adds a start and an expiry entry to the customer's timeline. One running sum counts
    the active touches at each sale, and a second accumulates the credit per active touch. A touch's
    credit is that total at its expiry minus the total at its start, so the cost is linear in the
    number of touches plus sales. Sales with no active touch are attributed to the null campaign.
    """
    touches = campaigns.get_touches(tables.events).groupBy(
        "customer_id", "campaign", "happened_at"
    )
    touch_boundaries = touches.agg(F.min("id").alias("id")).selectExpr(
        "customer_id",
        "campaign",
        "id",
        f"""stack(2, happened_at, {_TOUCH}, 1,
                     happened_at + make_dt_interval({lookback_days:d}), {_EXPIRY}, -1)
            AS (at, kind, step)""",
    )
    timeline = touch_boundaries.unionByName(
        _build_sale_entries(tables).withColumn("step", lit(0)), allowMissingColumns=True
    )

    def accumulate_share(amount: str) -> skew.Scan:
        share = f"CAST(CAST({amount} AS decimal(14,2)) / CAST(live AS decimal(15,0)) AS {_CREDIT_TYPE})"
        return skew.running_sum(
            expr(f"IF(kind = {_SALE} AND live > 0, {share}, 0)"), _CREDIT_TYPE
        )

    def sum_credit(amount: str, running_total: str) -> Column:
        signed_total = f"IF(kind = {_EXPIRY}, {running_total}, -{running_total})"
        return expr(
            f"CAST(sum(IF(kind = {_SALE}, {amount}, {signed_total})) AS double)"
        )

    timeline_order = _build_timeline_order(tables)
    with_active_counts = timeline_order.scan(
        timeline, live=skew.running_sum(col("step"))
    )
    return (
        timeline_order.scan(
            with_active_counts,
            sales_so_far=accumulate_share("1"),
            revenue_so_far=accumulate_share("revenue"),
        )
        .filter(f"kind != {_SALE} OR live = 0")
        .groupBy("campaign")
        .agg(
            sum_credit("1", "sales_so_far").alias("credited_sales"),
            sum_credit("revenue", "revenue_so_far").alias("credited_revenue"),
        )
        .filter("credited_sales > 0")
    )


def _build_sale_entries(tables: Tables) -> DataFrame:
    return sales.build_sales(tables).selectExpr(
        "customer_id",
        "created_at AS at",
        f"{_SALE} AS kind",
        "order_id AS id",
        "revenue",
    )


def _build_timeline_order(tables: Tables) -> skew.KeyedOrder:
    events = tables.events.selectExpr(
        "customer_id", "happened_at AS at", f"{_TOUCH} AS kind", "id"
    )
    orders = tables.orders.selectExpr(
        "customer_id", "created_at AS at", f"{_SALE} AS kind", "id"
    )
    return skew.KeyedOrder(
        events.unionByName(orders), "customer_id", ["at", "kind", "id"]
    )
