"""Referral graph traversal without a depth limit: roots, cycles and full downlines.

All three jobs use pointer jumping. Every customer holds a pointer to an ancestor, and each
iteration follows the pointers a few times, multiplying the distance covered. A chain of a million
customers takes ten iterations. Each iteration materializes only the walks that are still active.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, posexplode_outer

from cohortloom.functions.money import MONEY_TOTAL_TYPE, amount_or_zero
from cohortloom.operators import skew
from cohortloom.sources.scratch import checkpoint, materialize

# Pointers followed per iteration. Three joins on the same key quadruple the distance.
_HOPS_PER_ITERATION = 3


def find_roots(customers: DataFrame) -> DataFrame:
    """Find each customer's root referrer and depth; ``in_loop`` flags chains that reach a cycle."""
    initial = customers.selectExpr(
        "id", "id AS reached", "0L AS steps", "referrer_id AS next"
    )
    finished = initial.filter("next IS NULL")
    active = initial.filter("next IS NOT NULL")
    while True:
        update_exprs = [
            "coalesce(found_reached, reached) AS reached",
            "coalesce(steps + 1 + found_steps, steps) AS steps",
        ]
        walks = materialize(_jump_pointers(active, update_exprs, "left", finished))
        finished = finished.unionByName(walks.filter("next IS NULL"))
        active = walks.filter("next IS NOT NULL")
        # Depths are contiguous, so if no walk finishes in an iteration, the rest never will.
        walk_count, active_count = walks.agg(count("*"), count("next")).first()
        if active_count in (0, walk_count):
            break
    return finished.unionByName(active).selectExpr(
        "id AS customer_id",
        "IF(next IS NULL, reached, NULL) AS root_id",
        "CAST(IF(next IS NULL, steps, NULL) AS int) AS depth",
        "next IS NOT NULL AS in_loop",
    )


def find_cycles(customers: DataFrame) -> DataFrame:
    """Return the customers on a referral cycle, with the cycle's lowest id and its length."""
    members = _find_cycle_members(customers)
    lengths = members.groupBy("cycle_id").agg(
        count("*").cast("int").alias("cycle_length")
    )
    return skew.join_lookup(members, lengths, ["cycle_id"], "id").selectExpr(
        "id AS customer_id", "cycle_id", "cycle_length"
    )


def compute_downline_value(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each customer's downline size, depth and revenue, counting each descendant once.

    Removing the cycle edges leaves a forest, whose subtrees are aggregated first. The downline of a
    customer on a cycle then spans all trees rooted on that cycle.
    """
    spend = sales.groupBy(col("customer_id").alias("id")).agg(
        F.sum("revenue").alias("spent")
    )
    nodes = materialize(
        customers.join(spend, "id", "left")
        .join(_find_cycle_members(customers), "id", "left")
        .withColumn("spent", amount_or_zero("spent", MONEY_TOTAL_TYPE))
        .drop("created_at")
    )
    forest = nodes.selectExpr(
        "id", "IF(cycle_id IS NULL, referrer_id, NULL) AS next", "spent AS revenue"
    )
    trees = nodes.join(_compute_subtree_totals(forest), "id")
    cycle_totals = _aggregate_cycle_totals(
        checkpoint(trees.filter("cycle_id IS NOT NULL"))
    )
    return (
        trees.filter("cycle_id IS NULL")
        .select(*cycle_totals.columns)
        .unionByName(cycle_totals)
        .selectExpr(
            "id AS customer_id",
            "size - 1 AS downline_size",
            "CAST(height AS int) AS max_depth",
            f"CAST(revenue - spent AS {MONEY_TOTAL_TYPE}) AS downline_revenue",
        )
    )


def _find_cycle_members(customers: DataFrame) -> DataFrame:
    """Return each cycle member's ``id``, ``cycle_id`` and ``position`` (hops to the lowest id).

    A customer is pruned when their pointer has no target or no pointer targets them. Once nothing
    is pruned, the pointers form a permutation of the remaining customers, so all are on cycles.
    """
    walks = customers.filter("referrer_id IS NOT NULL").selectExpr(
        "id", "referrer_id AS next", "id AS lowest", "0L AS position"
    )
    distance, previous_count = 1, None
    while True:
        update_exprs = [
            "least(lowest, found_lowest) AS lowest",
            f"IF(found_lowest < lowest, {distance} + found_position, position) AS position",
        ]
        targets = walks.selectExpr("next AS id").distinct()
        walks = materialize(
            _jump_pointers(walks, update_exprs, "inner").join(
                targets, "id", "left_semi"
            )
        )
        # A position at or beyond the previous distance means this iteration found a lower id.
        walk_count, updated_count = walks.agg(
            count("*"), count_if(col("position") >= distance)
        ).first()
        if walk_count in (0, previous_count) and updated_count == 0:
            return walks.selectExpr("id", "lowest AS cycle_id", "position")
        distance = distance * (_HOPS_PER_ITERATION + 1)
        previous_count = walk_count


def _compute_subtree_totals(forest: DataFrame) -> DataFrame:
    """Compute ``size``, ``height`` and ``revenue`` of each ``id``'s subtree, including its root.

    A row's totals cover the nodes fewer than ``distance`` levels below it, where ``distance`` is
    how far its pointer jumps. Propagating them to each ancestor that the pointers reach therefore
    extends those ancestors' totals without double counting.
    """
    agg_exprs = [
        F.sum("size").alias("size"),
        F.max("height").alias("height"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    ]
    partial_totals = forest.selectExpr(
        "id", "next", "1L AS size", "0L AS height", "revenue"
    )
    finished_parts, distance = [], 1
    while True:
        finished_parts.append(partial_totals.filter("next IS NULL"))
        active = partial_totals.filter("next IS NOT NULL")
        if active.isEmpty():
            return (
                reduce(DataFrame.unionByName, finished_parts)
                .groupBy("id")
                .agg(*agg_exprs)
            )
        update_exprs = [
            "size",
            "height",
            "revenue",
            "array(id) || nvl(found_path, array(next)) AS path",
        ]
        active = _jump_pointers(
            active.withColumn("path", array("id")), update_exprs, "left"
        )
        propagated = active.select(
            "*", posexplode_outer("path").alias("hop", "receiver")
        ).selectExpr(
            "receiver AS id",
            "IF(hop = 0, next, NULL) AS next",
            "size",
            f"height + hop * {distance}L AS height",
            "revenue",
        )
        grouped = propagated.filter("id IS NOT NULL").groupBy("id")
        partial_totals = materialize(
            grouped.agg(F.max("next").alias("next"), *agg_exprs)
        )
        distance *= _HOPS_PER_ITERATION + 1


def _aggregate_cycle_totals(trees: DataFrame) -> DataFrame:
    """Replace each cycle member's subtree totals with the totals of all trees on its cycle.

    ``reach`` is the distance from a tree's deepest node to the cycle's lowest id. Relative to a
    member, a tree at the same or a later position has depth ``reach - position``. A tree at an
    earlier position wraps around the cycle, which adds the cycle length (``lap``).
    """
    trees = trees.withColumn("reach", expr("position + height"))
    cycle_totals = trees.groupBy("cycle_id").agg(
        count("*").alias("lap"),
        F.sum("size").alias("cycle_size"),
        F.sum("revenue").alias("cycle_revenue"),
        F.max("reach").alias("cycle_reach"),
    )
    ordered = skew.KeyedOrder(trees, "cycle_id", ["position"]).scan(
        trees, earlier_reach=skew.max_before("reach")
    )
    return skew.join_lookup(
        ordered, cycle_totals, ["cycle_id"], "id", population=trees
    ).selectExpr(
        "id",
        "spent",
        "cycle_size AS size",
        "greatest(cycle_reach, earlier_reach + lap) - position AS height",
        "cycle_revenue AS revenue",
    )


def _jump_pointers(
    active: DataFrame,
    update_exprs: list[str],
    how: str,
    finished: DataFrame | None = None,
) -> DataFrame:
    """Extend each active walk by following its pointer ``_HOPS_PER_ITERATION`` times.

    ``update_exprs`` are SQL expressions that merge a walk with its successor, whose columns are
    prefixed with ``found_``. Every hop prepends the original walk to the extended walk starting at
    its ``next``, so all joins share the same left side and hot keys are detected only once.
    """
    pointers = active.withColumn("found_id", col("next"))
    salting = skew.Salting(pointers, ["found_id"])
    walks = active
    for _ in range(_HOPS_PER_ITERATION):
        all_walks = walks if finished is None else walks.unionByName(finished)
        successors = all_walks.toDF(
            *(f"found_{column}" for column in all_walks.columns)
        )
        joined = salting.join(pointers, successors, "id", how)
        walks = joined.selectExpr("id", "found_next AS next", *update_exprs)
    return walks
