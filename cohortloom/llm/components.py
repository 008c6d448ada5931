"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    when,
)

from cohortloom.llm.frames import hash_bucket, materialize
from cohortloom.operators.skew import join_lookup

EDGE_SCHEMA = "high long, low long"
EDGES_PER_GROUP = 500_000


def connected_components(
    links: DataFrame, links_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Map each node (``high``) to the minimum node of its connected component (``low``).

    Every edge in ``links`` must have ``high > low``. A component's minimum node gets no row. Each
    iteration first contracts bounded groups of edges in memory. A component of n nodes takes
    O(log^2 n) iterations, and the edge count never increases.
    """
    links = materialize(links)
    num_edges = num_changed = links.count()
    while num_changed:
        grouped = links.groupBy(
            hash_bucket(math.ceil(num_edges / links_per_group), "high", "low")
        )
        contracted = materialize(grouped.applyInArrow(_contract_edges, EDGE_SCHEMA))
        links = materialize(_small_star_step(_large_star_step(contracted), contracted))
        num_edges, num_changed = links.agg(count("*"), count_if("moved")).first()
    return links.select("high", "low")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ``src``-``dst`` edges to (node, minimum node) edges with the same components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _contract_edges(links: pa.Table) -> pa.Table:
    star_edges = to_star_edges(links["high"].to_numpy(), links["low"].to_numpy())
    return pa.table(list(star_edges), ["high", "low"])


def _large_star_step(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = (
        links.groupBy("high").agg(F.min("low").alias("least")).toDF("low", "least")
    )
    return join_lookup(
        links, min_neighbours, ["low"], spread_by="high", how="left"
    ).select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star_step(links: DataFrame, population: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    is_not_min = col("low") != col("least")
    return (
        join_lookup(
            links, min_neighbours, ["high"], spread_by="low", population=population
        )
        .select(
            when(is_not_min, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | is_not_min).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
