"""Markov-chain attribution of first purchases.

A journey is a customer's sequence of campaigns in event time, up to their first paid order. Without
a paid order, it ends in non-conversion. Transition counts across all journeys define a first-order
chain. A campaign's removal effect is the share of conversions lost if every transition into it is
redirected to non-conversion.

The chain doesn't need to be solved again for each removed campaign. When it is estimated from
complete journeys, a campaign is visited ``visits / journeys`` times per journey on average, and
every conversion through it has exactly one last visit. The loss is therefore that ratio times the
probability of converting without revisiting the campaign. All of these probabilities come from a
single matrix of expected visits (the fundamental matrix).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cohortloom.operators import campaigns, history, sales, skew
from cohortloom.sources.scratch import checkpoint, materialize

# The transition matrix is split into square tiles of at most this many rows (8 MB per tile).
TILE_ROWS = 1024

_TILE_SCHEMA = "i int, j int, cells array<double>"


def count_journey_steps(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Count transitions from ``source`` to ``target``. A null target marks the end of a journey."""
    conversions = (
        sales.filter_paid_orders(orders)
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("bought_at"))
    )
    journeys = skew.join_lookup(
        campaigns.get_touches(events),
        conversions,
        ["customer_id"],
        "id",
        "left",
        population=events,
    ).filter("bought_at IS NULL OR happened_at <= bought_at")
    return (
        history.order_by_event_time(events)
        .scan(journeys, target=skew.next_value("campaign"))
        .groupBy(col("campaign").alias("source"), "target")
        .agg(
            count("*").alias("steps"),
            expr("count_if(target IS NULL AND bought_at IS NOT NULL)").alias(
                "conversions"
            ),
        )
    )


def compute_removal_effects(steps: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Compute the conversion probability with and without each campaign, and the relative drop."""
    steps = checkpoint(steps)
    campaign_count, journey_count, conversion_count = steps.selectExpr(
        "count(DISTINCT source)",
        "coalesce(sum(steps) FILTER (WHERE target IS NULL), 0)",
        "coalesce(sum(conversions), 0)",
    ).first()
    # State 0 is conversion. It is visited at most once, so its expected visit count equals the
    # conversion probability.
    visit_counts = steps.groupBy("source").agg(F.sum("steps").alias("visits"))
    states = checkpoint(skew.with_row_numbers(visit_counts, "state", ["source"]))
    target_states = states.selectExpr("source AS target", "state AS next")
    transitions = (
        steps.join(states, "source")
        .join(target_states, "target", "left")
        .selectExpr(
            "state",
            "coalesce(next, 0) AS next",
            "IF(next IS NULL, conversions, steps) / visits AS chance",
        )
    )
    expected_visits = _compute_expected_visits(
        transitions, campaign_count + 1, tile_rows
    )
    remaining_conversions = (
        f"greatest({conversion_count} - visits * to_conversion / to_itself, 0)"
    )
    return states.join(expected_visits, "state").selectExpr(
        "source AS campaign",
        f"try_divide({conversion_count}, {journey_count}) AS base_probability",
        f"try_divide({remaining_conversions}, {journey_count}) AS probability_without",
        f"1 - try_divide({remaining_conversions}, {conversion_count}) AS removal_effect",
    )


def _compute_expected_visits(
    transitions: DataFrame, state_count: int, tile_rows: int
) -> DataFrame:
    """Compute the expected visit counts ``to_conversion`` and ``to_itself`` from each ``state``.

    These are entries of the fundamental matrix ``(I - Q)^-1``, where ``Q`` holds the transition
    probabilities. The inverse is computed on the executors by block Gauss-Jordan elimination, with
    one shuffle per row of tiles. The chain is absorbing, so no pivot is singular.
    """
    tiles_per_side = math.ceil(state_count / tile_rows)
    tile_size = math.ceil(state_count / tiles_per_side)

    def to_arrow_tile(key: tuple, matrix: np.ndarray) -> pa.Table:
        return pa.table({"i": [key[0]], "j": [key[1]], "cells": [matrix.ravel()]})

    def build_tile(key: tuple, entries: pa.Table) -> pa.Table:
        matrix = np.eye(tile_size) * (key[0] == key[1])
        indices = tuple(
            entries[name].to_numpy() % tile_size for name in ("state", "next")
        )
        np.subtract.at(matrix, indices, entries["chance"].to_numpy())
        return to_arrow_tile(key, matrix)

    def apply_elimination_step(tiles: DataFrame, k: int) -> DataFrame:
        def update_tile(key: tuple, input_tiles: pa.Table) -> pa.Table:
            i, j = (index.as_py() for index in key)
            tile_map = dict.fromkeys(
                [(i, j), (i, k), (k, j)], np.zeros((tile_size, tile_size))
            )
            for row, column, cells in zip(
                input_tiles["i"], input_tiles["j"], input_tiles["cells"]
            ):
                tile_map[row.as_py(), column.as_py()] = cells.values.to_numpy().reshape(
                    tile_size, tile_size
                )
            pivot_row = np.linalg.solve(
                tile_map[k, k], np.eye(tile_size) if j == k else tile_map[k, j]
            )
            if i == k:
                return to_arrow_tile(key, pivot_row)
            return to_arrow_tile(
                key, tile_map[i, j] * (j != k) - tile_map[i, k] @ pivot_row
            )

        for axis in "ij":
            target_indices = f"explode(IF({axis} = {k}, sequence(0, {tiles_per_side - 1}), array({axis})))"
            tiles = tiles.withColumn(f"to_{axis}", expr(target_indices))
        return materialize(
            tiles.groupBy("to_i", "to_j").applyInArrow(update_tile, _TILE_SCHEMA)
        )

    tiles = (
        transitions.union(
            transitions.sparkSession.range(state_count).selectExpr("id", "id", "0D")
        )
        .selectExpr(
            "*", f"int(state DIV {tile_size}) AS i", f"int(next DIV {tile_size}) AS j"
        )
        .groupBy("i", "j")
        .applyInArrow(build_tile, _TILE_SCHEMA)
    )
    for pivot in range(tiles_per_side):
        tiles = apply_elimination_step(tiles, pivot)
    return (
        tiles.filter("j = 0 OR j = i")
        .selectExpr("*", f"explode(sequence(0, {tile_size - 1})) AS row")
        .groupBy(expr(f"i * {tile_size}L + row AS state"))
        .agg(
            expr(
                f"max(cells[row * {tile_size}]) FILTER (WHERE j = 0) AS to_conversion"
            ),
            expr(
                f"max(cells[row * {tile_size} + row]) FILTER (WHERE j = i) AS to_itself"
            ),
        )
    )
