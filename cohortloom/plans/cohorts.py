"""Entry points for cohort reports, retention analysis and the overview snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from cohortloom.jobs import overview
from cohortloom.operators import attribution, cohorts, report, retention, sketches
from cohortloom.rules import CALENDAR, ELAPSED, FIRST_DAY, LAST_DAY, WINDOWED
from cohortloom.sources.tables import open_orders_in_window, open_tables
from cohortloom.sources.warehouse import open_warehouse


def ltv_by_cohort(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    view: str = "ltv_by_cohort",
) -> DataFrame:
    """Compute LTV for cohorts acquired in a date window, by first touch and referral reach.

    The report is also registered as a temp view named ``view``. To set the date window from SQL,
    see ``sql_interface``.
    """
    rules = WINDOWED.between(first_day, last_day)
    report_df = report.cohort_report(open_tables(spark, data_dir), rules)
    report_df.createOrReplaceTempView(view)
    return report_df


def ltv_all_time_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time cohort report using elapsed months.

    Buyers are attributed to their minimum campaign name. Text comparisons ignore case and accents.
    """
    return report.cohort_report(open_tables(spark, data_dir), ELAPSED)


def ltv_all_time_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time cohort report using calendar months.

    Buyers are attributed to their minimum campaign name. Text comparisons ignore case and padding.
    """
    return report.cohort_report(open_tables(spark, data_dir), CALENDAR)


def materialize_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cohort report snapshot, materializing it first if it does not exist."""
    return overview.materialize(
        open_warehouse(spark, output_dir), open_tables(spark, data_dir)
    )


def refresh_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and return the snapshot. The previous version stays readable during the refresh."""
    return overview.refresh(
        open_warehouse(spark, output_dir), open_tables(spark, data_dir)
    )


def overview_subtotals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up the snapshot by cohort and campaign, by cohort, and to a grand total."""
    return report.subtotals(materialize_overview(spark, data_dir, output_dir))


def first_orders(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return each customer's first order in the date window and the resulting cohort."""
    rules = WINDOWED.between(first_day, last_day)
    return cohorts.first_orders(
        open_orders_in_window(spark, data_dir, rules.window), rules
    )


def cohort_orders(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the sales included in the cohort report, with their cohort and month offset."""
    rules = WINDOWED.between(first_day, last_day)
    return cohorts.get_cohort_orders(open_tables(spark, data_dir), rules).selectExpr(
        "order_id",
        "customer_id",
        "cohort_month",
        "order_month",
        "months_since_first",
        "revenue",
        f"CAST(margin AS {MONEY_TYPE}) AS margin",
    )


def cohort_member_detail(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the campaign, sales and referral reach of each customer in the cohort report."""
    return report.member_detail(
        open_tables(spark, data_dir), WINDOWED.between(first_day, last_day)
    )


def cohort_revenue(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute lifetime revenue and margin per cohort, counting each sale once."""
    members_df = cohorts.get_cohort_members(
        open_tables(spark, data_dir), WINDOWED.between(first_day, last_day)
    )
    return cohorts.compute_cohort_totals(members_df, "revenue", "margin").selectExpr(
        "cohort_month",
        f"CAST(revenue AS {MONEY_TOTAL_TYPE}) AS revenue",
        f"CAST(margin AS {MONEY_TOTAL_TYPE}) AS margin",
    )


def cohort_moving_average(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute lifetime revenue and margin per cohort, with three-cohort moving averages."""
    return cohorts.with_moving_averages(
        cohort_revenue(spark, data_dir, first_day, last_day)
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count distinct buyers per cohort in months 0 to 3 after their first order."""
    rules = WINDOWED.between(first_day, last_day)
    return cohorts.compute_cohort_retention(open_tables(spark, data_dir), rules)


def cohort_retention_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per all-time cohort in its first four calendar months."""
    return cohorts.compute_cohort_retention(open_tables(spark, data_dir), CALENDAR)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention matrix: the share of each cohort that buys in each subsequent month."""
    return retention.build_retention_matrix(open_tables(spark, data_dir).orders)


def cohort_retention_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct buyer counts by cohort and month offset."""
    return sketches.estimate_retention(open_tables(spark, data_dir).orders)


def retention_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law decay curve to each cohort's retention and extrapolate to month 24."""
    return retention.retention_curve_fit(cohort_retention_matrix(spark, data_dir))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue and margin per acquired customer, by cohort, campaign and age."""
    return report.ltv_curve(open_tables(spark, data_dir))


def cohort_campaign_cube(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute subtotals by cohort, campaign and referral status, counting each sale once."""
    return report.campaign_cube(
        open_tables(spark, data_dir), WINDOWED.between(first_day, last_day)
    )


def monthly_buyer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly buyer counts into new, retained, reactivated and churned customers."""
    return retention.monthly_buyer_flows(open_tables(spark, data_dir).orders)


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between a customer's consecutive purchases, by cohort."""
    return retention.repurchase_intervals(open_tables(spark, data_dir).orders)


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose cohort or campaign differs between the windowed and all-time rules."""
    return attribution.rule_set_comparison(
        open_tables(spark, data_dir), WINDOWED.window
    )
