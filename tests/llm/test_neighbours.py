import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from cohortloom.llm import queries
from cohortloom.llm.neighbours import InvertedFile, PermutationIndex, Pivots


def table(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    return embeddings_df.withColumns(
        dict.fromkeys(["vector", "shard", "draw", "score"], lit(7))
    )


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int]
) -> list[tuple]:
    def find_nearest(query_id: int) -> list[tuple[float, int]]:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        return sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:10]

    return [
        (query_id, rank, neighbour_id, pytest.approx(distance, abs=1e-12))
        for query_id in sorted(query_ids)
        for rank, (distance, neighbour_id) in enumerate(find_nearest(query_id), 1)
    ]


def recall(actual: list, expected: list[tuple]) -> float:
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    return len(hits) / len(expected)


def test_computes_footrule_distance_from_posting_lists():
    rng = np.random.default_rng(0)
    pivots = Pivots(rng.normal(size=(20, 4)), prefix=6)
    vectors = rng.normal(size=(30, 4))
    rankings = pivots.rankings(vectors)
    ranks = np.full((30, 20), 6)
    np.put_along_axis(ranks, rankings, np.arange(6), axis=1)
    actual = InvertedFile.of(np.arange(30), vectors, pivots).footrules(rankings[3])
    assert actual.tolist() == np.abs(ranks - ranks[3]).sum(axis=1).tolist()


def test_calibrated_depth_meets_target_recall_on_held_out_queries(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(3000, 32)).tolist()))
    embeddings_df = table(spark, list(vectors.items()))
    index = PermutationIndex.build(embeddings_df, shard_rows=700)
    depth = index.depth_for_recall(embeddings_df.filter("vec_id >= 100"))
    actual = index.search(
        embeddings_df.filter("vec_id < 100"), depth=depth, block_rows=40
    ).collect()
    assert depth < 0.1
    assert recall(actual, brute_force_neighbours(vectors, list(range(100)))) >= 0.93


def test_handles_ties_and_edge_case_rows(spark):
    vectors = {vec_id: [float(vec_id % 3), 1.0] for vec_id in range(-2, 40)}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 1.0]),
        (0, vectors[0]),
    ]
    embeddings_df = table(spark, rows)
    actual = (
        PermutationIndex.build(embeddings_df, shard_rows=15)
        .search(embeddings_df)
        .collect()
    )
    assert sorted(map(tuple, actual)) == brute_force_neighbours(vectors, list(vectors))


def test_computes_distances_in_double_precision_and_deduplicates_ids(spark):
    float32_vectors = np.random.default_rng(2).normal(size=(20, 4)).astype(np.float32)
    vectors = dict(enumerate(float32_vectors.tolist()))
    embeddings_df = table(spark, [*vectors.items(), *[(3, vectors[3])] * 200])
    embeddings_df = embeddings_df.withColumn(
        "embedding", col("embedding").cast("array<float>")
    )
    index = PermutationIndex.build(embeddings_df, shard_rows=50)
    assert index.shards.agg(F.sum(size("ids"))).first()[0] == len(vectors)
    actual = index.search(embeddings_df, depth=1).collect()
    assert sorted(map(tuple, actual)) == brute_force_neighbours(vectors, list(vectors))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_rows_than_requested_neighbours(spark, count):
    vectors = {vec_id: [vec_id**2, 1.0] for vec_id in map(float, range(count))}
    embeddings_df = table(
        spark, [(int(vec_id), vector) for vec_id, vector in vectors.items()]
    )
    actual = PermutationIndex.build(embeddings_df).search(embeddings_df).collect()
    assert sorted(map(tuple, actual)) == brute_force_neighbours(vectors, list(vectors))


def test_recall_on_sample_data(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "embeddings").collect()
    vectors = {row.vec_id: row.embedding for row in rows}
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
