import pytest
from pyspark.sql.functions import lit

from cohortloom.llm import queries
from cohortloom.llm.sharding import assign_shards, hash_path, text_bytes, write_shards
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)

ROWS = make_edge_case_rows() + [(i, generate_text(i % 2, 20)) for i in range(300)]


def shard_sequentially(
    rows: list[tuple], max_bytes: int, bucket: int = 1
) -> dict[int, tuple]:
    depth = bucket.bit_length() - 1
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len({path for path, _ in rows}) == 1:
        return {path: (bucket, depth, total_bytes) for path, _ in rows}
    shards = {}
    for child_bucket in (2 * bucket, 2 * bucket + 1):
        child_rows = [row for row in rows if row[0] >> (61 - depth) == child_bucket]
        shards |= shard_sequentially(child_rows, max_bytes, child_bucket)
    return shards


@pytest.mark.parametrize("limit", [200, 5000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    docs = documents(spark, ROWS).withColumns(
        {"path": hash_path(), "shard": lit("stale")}
    )
    expected = shard_sequentially(docs.select("path", text_bytes()).collect(), limit)
    actual = collect_row_counts(
        assign_shards(docs, limit), "path", "shard", "depth", "shard_bytes"
    )
    assert actual.total() == len(ROWS)
    assert {path: tuple(shard) for path, *shard in actual} == expected


def test_writes_one_file_per_shard_and_preserves_rows(spark, tmp_path):
    docs = documents(spark, ROWS)
    written_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=8000)
    assert collect_row_counts(written_df, "doc_id", "text") == collect_row_counts(
        docs, "doc_id", "text"
    )
    partition_dirs = sorted(file.parent.name for file in tmp_path.rglob("*.parquet"))
    assert partition_dirs == sorted(
        f"shard={shard}" for (shard,) in collect_row_counts(written_df, "shard")
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).count() == 0


def test_sample_shards_cover_all_documents_with_correct_sizes(spark, sample_dir):
    shards_df = queries.document_shards(spark, sample_dir)
    assert (
        shards_df.count() == queries.read_table(spark, sample_dir, "documents").count()
    )
    sizes = shards_df.groupBy("shard", "shard_bytes").sum("n_bytes").collect()
    assert all(
        reported_bytes == actual_bytes for _, reported_bytes, actual_bytes in sizes
    )
