"""Entry points for referral graph analysis and referral revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import referral_trees, referrals, sales
from cohortloom.operators.referrals import MAX_DEPTH
from cohortloom.sources.tables import open_tables


def referral_closure(
    spark: SparkSession, data_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return each customer's descendants in the referral graph, up to ``max_depth``."""
    return referrals.build_referral_closure(
        open_tables(spark, data_dir).customers, max_depth
    )


def referral_influence(
    spark: SparkSession, data_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count each customer's direct and indirect referrals, up to ``max_depth``."""
    return referrals.compute_referral_influence(
        open_tables(spark, data_dir).customers, max_depth
    )


def referral_revenue_by_depth(
    spark: SparkSession, data_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Aggregate customers, buyers and revenue at each depth below a referrer."""
    tables = open_tables(spark, data_dir)
    return referrals.compute_revenue_by_depth(
        tables.customers, sales.build_sales(tables), max_depth
    )


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each customer's referral tree."""
    return referral_trees.find_roots(open_tables(spark, data_dir).customers)


def referral_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find self-referrals and referral cycles, which inflate referral counts."""
    return referral_trees.find_cycles(open_tables(spark, data_dir).customers)


def referral_downline_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth and revenue of each customer's full referral subtree."""
    tables = open_tables(spark, data_dir)
    return referral_trees.compute_downline_value(
        tables.customers, sales.build_sales(tables)
    )
