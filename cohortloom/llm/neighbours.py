"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots by distance in a similar order. Each vector is added to the
posting lists of its nearest pivots, along with their ranks. A query reads only the posting lists of
its own nearest pivots, orders the vectors by Spearman's footrule distance between the two rankings,
and reranks the top candidates by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    min_by,
    row_number,
    size,
    xxhash64,
)

from cohortloom.llm.frames import hash_bucket, explode_range, materialize
from cohortloom.llm.tasks import lengths_to_offsets, ranges, broadcast_model

_SHARD_SCHEMA = (
    "shard int, ids array<long>, vectors {vector}, "
    "list_offsets array<long>, posted_rows array<int>, posted_ranks array<short>"
)
_MATCH_COLUMNS = ["query_id", "vec_id", "score", "depth"]


class Pivots(NamedTuple):
    """Pivot vectors, and the number of nearest pivots (``prefix``) used to represent a vector."""

    points: np.ndarray
    prefix: int

    def rankings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        centroid = self.points.mean(axis=0)
        points = self.points - centroid
        distances = (points**2).sum(axis=1) - 2 * (vectors - centroid) @ points.T
        return np.argsort(distances, axis=1)[:, : self.prefix]


class InvertedFile(NamedTuple):
    """Inverted index for one shard: its vectors and a posting list of rows for each pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    list_offsets: np.ndarray
    posted_rows: np.ndarray
    posted_ranks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, pivots: Pivots) -> InvertedFile:
        pivot_ids = pivots.rankings(vectors).ravel()
        rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), pivots.prefix)
        offsets = lengths_to_offsets(
            np.bincount(pivot_ids, minlength=len(pivots.points))
        )
        return cls(
            ids, vectors.ravel(), offsets, rows.astype(np.int32), ranks.astype(np.int16)
        )

    def footrules(self, ranking: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to ``ranking``.

        A pivot missing from a ranking is treated as ranked just past the end of the prefix.
        """
        prefix_length = len(ranking)
        starts = self.list_offsets[ranking]
        lengths = self.list_offsets[ranking + 1] - starts
        postings = ranges(starts, lengths)
        query_ranks = np.repeat(np.arange(prefix_length, dtype=np.int16), lengths)
        # Relative to disjoint rankings, each shared pivot reduces the distance by twice its weight.
        overlap_weights = prefix_length - np.maximum(
            self.posted_ranks.take(postings), query_ranks
        )
        overlap_scores = np.bincount(
            self.posted_rows.take(postings), overlap_weights, len(self.ids)
        )
        return prefix_length * (prefix_length + 1) - 2 * overlap_scores

    def nearest(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` rows nearest to ``query`` and their exact distances.

        ``rows`` must be in ascending order.
        """
        vectors = self.vectors.reshape(len(self.ids), -1)[rows]
        distances = np.sqrt(((vectors - query.astype(np.float64)) ** 2).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        return rows[top_k], distances[top_k]


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded index over a table of ``vec_id`` and ``embedding``, with one inverted file per shard.

    A row is excluded, both as a candidate and as a query, if its id or vector is null, the vector
    is zero or has a null or non-finite component, or its dimension differs from the table's most
    common one. Duplicate ids are resolved by choosing one row by hash. Other columns are ignored.
    Rows are sharded by id, so large numbers of identical vectors do not cause skew. Empty input
    gives empty results.
    """

    shards: DataFrame
    shard_count: int
    dimensions: int
    pivots: Broadcast

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        num_pivots: int = 1024,
        prefix_length: int = 96,
        shard_rows: int = 4096,
    ) -> PermutationIndex:
        """Sample up to ``num_pivots`` pivots and index each row by its ``prefix_length`` nearest."""
        valid_embeddings = _filter_valid_embeddings(embeddings)
        dimension_counts = valid_embeddings.groupBy(
            size("vector").alias("length")
        ).count()
        dimensions, row_count = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = valid_embeddings.filter(size("vector") == dimensions)
        sample = vectors.groupBy(hash_bucket(num_pivots, "draw")).agg(
            min_by("vector", "draw")
        )
        points = np.array([point for _, point in sorted(sample.collect())]).reshape(
            -1, dimensions
        )
        pivots_bc = broadcast_model(
            embeddings.sparkSession, Pivots(points, min(prefix_length, len(points)))
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            shard_index = InvertedFile.of(*_to_ids_and_matrix(rows), pivots_bc.value)
            arrays = {
                name: pa.array([values])
                for name, values in shard_index._asdict().items()
            }
            return pa.table({"shard": rows["shard"][:1], **arrays})

        shard_count = max(1, math.ceil(row_count / shard_rows))
        sharded_vectors = _deduplicate_by_id(vectors).withColumn(
            "shard", hash_bucket(shard_count, "vec_id")
        )
        schema = _SHARD_SCHEMA.format_map(dict(sharded_vectors.dtypes))
        shards = materialize(
            sharded_vectors.groupBy("shard").applyInArrow(build_shard, schema)
        )
        return cls(shards, shard_count, dimensions, pivots_bc)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        depth: float | None = None,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours, excluding the query itself.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. ``score`` is the
        exact Euclidean distance, with ties broken by the smaller id. ``depth`` is the fraction of
        each shard, in footrule order and including ties, that is reranked by exact distance. It
        defaults to ``depth_for_recall``, and 1 makes the search exact.
        """
        depth = self.depth_for_recall(queries, k) if depth is None else depth

        def select_candidates(footrules: np.ndarray) -> np.ndarray:
            cutoff_idx = min(
                max(math.ceil(depth * len(footrules)), k - 1), len(footrules) - 1
            )
            return footrules <= np.partition(footrules, cutoff_idx)[cutoff_idx]

        matches = self._scan(self._fitting(queries), k, select_candidates, block_rows)
        return matches.select("query_id", "rank", "vec_id", "score")

    def depth_for_recall(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        sample_size: int = 128,
    ) -> float:
        """Return the minimum depth that achieves ``recall`` on ``sample_size`` sampled queries.

        A brute-force search over all rows gives the true neighbours and their footrule depths.
        """
        sample = self._fitting(queries).orderBy(xxhash64("vec_id")).limit(sample_size)
        ground_truth = self._scan(sample, k, np.isfinite, block_rows=sample_size)
        depths = [row.depth for row in ground_truth.select("depth").collect()]
        return float(np.quantile(depths, recall, method="higher")) if depths else 1.0

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_by_id(
            _filter_valid_embeddings(queries).filter(size("vector") == self.dimensions)
        )

    def _scan(
        self,
        queries: DataFrame,
        k: int,
        select_candidates: Callable[[np.ndarray], np.ndarray],
        block_rows: int,
    ) -> DataFrame:
        """Search every shard with every query block, and keep the global top ``k`` per query."""
        pivots_bc = self.pivots

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            matches = [(np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2]
            if len(shard) and len(block):
                arrays = (
                    shard[name][0].values.to_numpy() for name in InvertedFile._fields
                )
                shard_index, (ids, vectors) = InvertedFile(*arrays), _to_ids_and_matrix(
                    block
                )
                for query_id, query, ranking in zip(
                    ids, vectors, pivots_bc.value.rankings(vectors)
                ):
                    other_rows = np.flatnonzero(shard_index.ids != query_id)
                    if not len(other_rows):
                        continue
                    footrules = shard_index.footrules(ranking)
                    rows, distances = shard_index.nearest(
                        query, other_rows[select_candidates(footrules[other_rows])], k
                    )
                    depths = (footrules[other_rows] < footrules[rows, None]).mean(
                        axis=1
                    )
                    matches.append(
                        (
                            np.full(len(rows), query_id),
                            shard_index.ids[rows],
                            distances,
                            depths,
                        )
                    )
            return pa.table(
                [np.concatenate(column) for column in zip(*matches)], _MATCH_COLUMNS
            )

        queries = materialize(queries)
        num_blocks = max(1, math.ceil(queries.count() / block_rows))
        shards = self.shards.withColumn("block", explode_range(num_blocks))
        query_blocks = queries.withColumn("block", hash_bucket(num_blocks, "vec_id"))
        query_blocks = query_blocks.withColumn("shard", explode_range(self.shard_count))
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            shards.groupBy("shard", "block")
            .cogroup(query_blocks.groupBy("shard", "block"))
            .applyInArrow(
                search_shard, "query_id long, vec_id long, score double, depth double"
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector.

    Float vectors are stored as floats and upcast to double only inside tasks.
    """
    vector = col("embedding").cast("array<double>")
    stored_vector = (
        col("embedding")
        if ("embedding", "array<float>") in embeddings.dtypes
        else vector
    )
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    ).select(
        col("vec_id").cast("long"),
        stored_vector.alias("vector"),
        xxhash64(vector).alias("draw"),
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep one vector per id. Map-side aggregation stops a hot id from skewing a shard or block."""
    return vectors.groupBy("vec_id").agg(min_by("vector", "draw").alias("vector"))


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of deduplicated ``rows`` in ascending order, and a matrix of their vectors."""
    rows = rows.sort_by("vec_id")
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), -1)
