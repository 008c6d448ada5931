"""Recency, frequency and monetary value of buyers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from cohortloom.functions.dates import epoch_micros
from cohortloom.functions.money import MONEY_TYPE, UNROUNDED_MONEY_TYPE
from cohortloom.operators import attribution, campaigns, cohorts, skew
from cohortloom.rules import WINDOWED, RuleSet
from cohortloom.sources.scratch import checkpoint
from cohortloom.sources.tables import Tables


def compute_buyer_totals(sales: DataFrame, money_type: str = MONEY_TYPE) -> DataFrame:
    """Per buyer: the number of sales, the time of the latest, and their summed revenue."""
    return sales.groupBy("customer_id").agg(
        count("*").alias("freq"),
        F.max("created_at").alias("recency_date"),
        F.sum("revenue").cast(money_type).alias("monetary"),
    )


def compute_totals_with_first_touch(
    tables: Tables, rules: RuleSet = WINDOWED
) -> DataFrame:
    """The totals and first-touch campaign of every cohort member who has a sale."""
    return (
        cohorts.get_cohort_members(tables, rules)
        .filter("orders > 0")
        .join(
            attribution.attribute_first_touch(tables.customers, tables.events),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "orders AS freq",
            "last_sale_at AS recency_date",
            f"CAST(revenue AS {MONEY_TYPE}) AS monetary",
            "campaign",
        )
    )


def compute_event_weighted_totals(
    unrounded_sales: DataFrame, events: DataFrame
) -> DataFrame:
    """Totals in which a sale counts once per event of its buyer, with the least campaign name.

    That is what joining sales to events would sum to; multiplying gets there without the pairs.
    """
    activity = (
        campaigns.with_campaign(events)
        .groupBy("customer_id")
        .agg(count("*").alias("events"), F.min("campaign").alias("campaign"))
    )
    return (
        compute_buyer_totals(unrounded_sales, UNROUNDED_MONEY_TYPE)
        .join(activity, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(events, 0) AS event_count",
            "freq * coalesce(events, 1) AS freq",
            "recency_date",
            # These widths add up to 38 digits, the most that multiply without losing places.
            """CAST(CAST(monetary AS decimal(24,8)) * CAST(coalesce(events, 1) AS decimal(13,0))
                    AS decimal(28,2)) AS monetary""",
            "campaign",
        )
    )


def score_buyers(totals: DataFrame, bands: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``bands`` by the exact share of buyers with a smaller value.

    Ranking all buyers would sort them in one task. But a score only changes at a few values, so
    those are found first, and each buyer is then compared with them.
    """
    totals = checkpoint(totals)
    measures = {
        "r_score": epoch_micros(col("recency_date")),
        "f_score": col("freq"),
        "m_score": expr("CAST(100 * monetary AS bigint)"),
    }
    tops = _compute_band_upper_bounds(totals, measures, bands)
    score_columns = [
        sum(((value > top).cast("int") for top in tops.get(name, ())), lit(1)).alias(
            name
        )
        for name, value in measures.items()
    ]
    return totals.select(
        "customer_id", "recency_date", "freq", "monetary", *score_columns
    )


def _compute_band_upper_bounds(
    rows: DataFrame, measures: Mapping[str, Column], bands: int
) -> dict[str, list]:
    """Per measure, the least values that 1/bands, 2/bands, ... of the rows don't exceed."""
    values = rows.select(
        *(value.alias(name) for name, value in measures.items())
    ).unpivot([], list(measures), "measure", "value")
    ranked = skew.KeyedOrder(values, "measure", ["value"]).scan(
        values.groupBy("measure", "value").count(),
        reached=skew.running_sum(col("count")),
    )
    row_count = rows.count()
    tops = [
        expr(f"min(value) FILTER (WHERE reached * {bands} >= {band * row_count})")
        for band in range(1, bands)
    ]
    return dict(ranked.groupBy("measure").agg(array(*tops)).collect())
