"""Near-duplicate detection with SimHash (Charikar, 2002) and a grid join on segment popcounts.

A fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one
count by one, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Points within distance d differ on at most d axes. With the axes
partitioned into g groups, such points share a cell in at least one of the grids that omit d groups.

A point is packed into one integer, with each count encoded in unary. Its cell is that integer ANDed
with the grid's mask, and the Manhattan distance is the number of differing bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
)

from cohortloom.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from cohortloom.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    hash_bucket,
    explode_range,
    materialize,
    select_one_row_per_key,
    row_key_columns,
    text_or_empty,
)
from cohortloom.llm.tasks import limit_arrow_batch_size
from cohortloom.operators.skew import join_lookup

SEED = 42
MAX_CELL_POINTS = 1024

_NUM_AXES = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
_EQUAL_COUNT_PROBABILITY = 3 / 8
_CELL_MATES, _MAX_GRIDS = 128, 256
_MAX_BUFFERED_EDGES = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's ``ROW_KEY``, ``doc_id``, 64-bit ``fingerprint``, ``component`` and
    ``component_id``. Fingerprints are connected if their Hamming distance is at most
    ``max_distance``. ``component`` is the minimum fingerprint in the component, and
    ``component_id`` the minimum id. Only distinct fingerprints are compared, so exact duplicates
    add no comparison cost.

    A text that is null or has no words gets fingerprint 0 and is matched like any other. Every
    row, including duplicates, gets a result. Null ids are ignored in the minimum, so
    ``component_id`` is null only if all ids in the component are. Other columns are dropped.
    Empty input produces no rows.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            fingerprint(text.as_py(), shingle_words) for text in texts.cast(pa.binary())
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    fingerprint_col = fingerprint_udf(text_or_empty()).alias("fingerprint")
    rows = materialize(
        limit_arrow_batch_size(docs).select(
            *row_key_columns(), "doc_id", fingerprint_col
        )
    )
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    star_edges = connected_components(find_spanning_edges(distinct, max_distance))
    members = materialize(
        distinct.join(star_edges, col("fingerprint") == col("high"), "left").select(
            "fingerprint", "first_id", coalesce("low", "fingerprint").alias("component")
        )
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = join_lookup(members, min_ids, ["component"], spread_by="fingerprint").drop(
        "first_id"
    )
    return join_lookup(rows, labels, ["fingerprint"], spread_by="id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, per ``find_near_duplicate_groups`` component.

    If rows tie on that id, or are exact duplicates, only one of them is kept.
    """
    min_key = F.min(struct(*ROW_KEY)).alias("first")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return select_one_row_per_key(
        docs, groups.groupBy("component").agg(min_key).select("first.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a UTF-8 text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65535):
        bits = np.unpackbits(hashes[start : start + 65535].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0])


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_distance``.

    A cell with more than ``cell_points`` points is split into parts, and each pair of parts forms
    a separate tile. Matching pairs are never shuffled: each task reduces its own to star edges.
    """
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_grid_masks(distinct_fingerprints.count(), max_distance)
        )
    )
    cell_keys = ["grid", "cell"]
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(masks).alias("grid")
    ).withColumn("cell", _embed_fingerprint(col("fingerprint")).bitwiseAND(col("grid")))
    num_parts = ceil(count("*") / cell_points).alias("parts")
    oversized_cells = materialize(
        bucketed.groupBy(*cell_keys).agg(num_parts).filter("parts > 1")
    )
    tiles = (
        bucketed.join(broadcast_if_small(oversized_cells), cell_keys, "left")
        .fillna({"parts": 1})
        .withColumn("part", hash_bucket(col("parts"), "fingerprint"))
        .withColumn("partner", explode_range(col("parts")))
        .filter("parts = 1 OR part != partner")
        .groupBy(*cell_keys, least("part", "partner"), greatest("part", "partner"))
        .agg(collect_list("fingerprint").alias("fingerprints"))
        .filter(size("fingerprints") > 1)
        .select(
            "fingerprints",
            transform("fingerprints", _embed_fingerprint).alias("points"),
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_find_edges_in_tiles(batch, max_distance)), ["high", "low"]
            )

    return tiles.mapInArrow(find_edges, EDGE_SCHEMA)


def build_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid. Larger inputs get more, finer grids but the same matches."""
    if not 0 <= max_distance < _NUM_AXES:
        raise ValueError(f"max_distance must be from 0 to {_NUM_AXES - 1}")
    num_groups = max_distance + 1
    while (
        0 < max_distance
        and num_groups < _NUM_AXES
        and num_points
        * _EQUAL_COUNT_PROBABILITY ** (_NUM_AXES * (1 - max_distance / num_groups))
        > _CELL_MATES
        and math.comb(num_groups + 1, max_distance) <= _MAX_GRIDS
    ):
        num_groups += 1
    group_masks = [
        sum(3 << 2 * axis for axis in range(group, _NUM_AXES, num_groups))
        for group in range(num_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _embed_fingerprint(fingerprint: Column) -> Column:
    low_bits = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high_bits = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low_bits.bitwiseOR(high_bits).bitwiseOR(
        shiftleft(low_bits.bitwiseAND(high_bits), 1)
    )


def _find_edges_in_tiles(
    tiles: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find matching pairs within each tile as star edges, vectorized across tiles per offset."""
    fingerprints, points = (
        tiles[name].flatten().to_numpy() for name in ("fingerprints", "points")
    )
    tile_sizes = pc.list_value_length(tiles["points"]).to_numpy()
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)

    def filter_by_distance(
        values: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        differing_bits = (values.take(indices) ^ values.take(indices + offset)).view(
            np.uint64
        )
        return indices[np.bitwise_count(differing_bits) <= max_distance]

    edges, num_buffered, indices = (
        [np.empty((2, 0), np.int64)],
        0,
        np.arange(len(fingerprints)),
    )
    for offset in range(1, tile_sizes.max(initial=0)):
        indices = indices[indices + offset < tile_ends.take(indices)]
        matches = filter_by_distance(
            fingerprints, filter_by_distance(points, indices, offset), offset
        )
        edges.append(np.stack([fingerprints[matches], fingerprints[matches + offset]]))
        if (num_buffered := num_buffered + len(matches)) > _MAX_BUFFERED_EDGES:
            edges = [np.stack(to_star_edges(*np.hstack(edges)))]
            num_buffered = 0
    return to_star_edges(*np.hstack(edges))
