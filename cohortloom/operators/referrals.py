"""Referral graph traversal to a fixed depth.

Every customer has at most one referrer. There is no cycle detection: only the depth limit stops a
traversal, so a customer on a cycle is counted once per depth. See ``referral_trees`` for traversal
without a depth limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode_outer, zeroifnull

from cohortloom.functions.money import MONEY_TOTAL_TYPE, amount_or_zero
from cohortloom.operators import skew

MAX_DEPTH = 4


def build_referral_closure(
    customers: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Pair every customer with themselves and with each ancestor up to ``max_depth`` levels above.

    A customer's path is their own id followed by their referrer's path, so every iteration joins
    one row per customer on the same salted key.
    """
    if max_depth < 0:
        raise ValueError("max_depth can't be negative")
    edges = customers.filter("referrer_id IS NOT NULL").select("id", "referrer_id")
    root_paths = customers.filter("referrer_id IS NULL").selectExpr(
        "id", "array(id) AS path"
    )
    salting = skew.Salting(edges, ["referrer_id"])
    paths = customers.selectExpr("id", "array(id) AS path")
    for _ in range(max_depth):
        joined = salting.join(edges, paths.toDF("referrer_id", "above"), "id", "left")
        paths = root_paths.union(
            joined.selectExpr("id", "array(id) || coalesce(above, array())")
        )
    return paths.select(
        "id", posexplode_outer("path").alias("depth", "root_id")
    ).selectExpr("root_id", "id AS customer_id", "depth")


def propagate_to_ancestors(
    base_level: DataFrame, customers: DataFrame, num_hops: int
) -> DataFrame:
    """Roll sums up the graph, returning (root_id, depth, measures) rows for 0 to ``num_hops`` hops.

    Each hop aggregates per referrer before joining, so even a referrer with millions of referrals
    contributes a single row to the join.
    """
    if num_hops < 0:
        raise ValueError("the depth must be at least 1")
    edges = customers.filter("referrer_id IS NOT NULL").selectExpr(
        "id AS root_id", "referrer_id"
    )
    measures = [
        column for column in base_level.columns if column not in ("root_id", "depth")
    ]

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy("root_id", "depth").agg(
            *(F.sum(m).alias(m) for m in measures)
        )

    levels = [sum_measures(base_level)]
    for _ in range(num_hops):
        joined = levels[-1].join(edges, "root_id")
        levels.append(
            sum_measures(
                joined.selectExpr(
                    "referrer_id AS root_id", "depth + 1 AS depth", *measures
                )
            )
        )
    return reduce(DataFrame.unionByName, levels)


def compute_referral_influence(
    customers: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count direct and indirect (depth 2 to ``max_depth``) referrals per customer (``root_id``)."""
    if max_depth < 1:
        raise ValueError("the depth must be at least 1")
    edges = customers.filter("referrer_id IS NOT NULL").select("id", "referrer_id")
    # Each iteration propagates every customer's counts to their referrer, covering one more level.
    edge_counts = edges.withColumn("below", lit(0))
    for _ in range(max_depth):
        counts = edge_counts.groupBy(col("referrer_id").alias("root_id")).agg(
            count("*").alias("direct_refs"),
            zeroifnull(F.sum("below")).alias("indirect_refs"),
        )
        totals = counts.selectExpr(
            "root_id AS id", "direct_refs + indirect_refs AS below"
        )
        edge_counts = edges.join(totals, "id", "left")
    return (
        customers.selectExpr("id AS root_id")
        .join(counts, "root_id", "left")
        .selectExpr(
            "root_id",
            "CAST(coalesce(direct_refs, 0) AS int) AS direct_refs",
            "CAST(coalesce(indirect_refs, 0) AS int) AS indirect_refs",
        )
    )


def compute_revenue_by_depth(
    customers: DataFrame, sales: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Aggregate referred customers, buyers and revenue per referrer and depth."""
    spend = sales.groupBy(col("customer_id").alias("id")).agg(
        F.sum("revenue").alias("revenue")
    )
    direct_referrals = (
        customers.filter("referrer_id IS NOT NULL")
        .join(spend, "id", "left")
        .selectExpr(
            "referrer_id AS root_id",
            "1 AS depth",
            "1 AS referred",
            "IF(revenue IS NULL, 0, 1) AS buyers",
            "revenue",
        )
    )
    return (
        propagate_to_ancestors(direct_referrals, customers, max_depth - 1)
        .join(customers.selectExpr("id AS root_id"), "root_id")
        .withColumn("revenue", amount_or_zero("revenue", MONEY_TOTAL_TYPE))
    )
