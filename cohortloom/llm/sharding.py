"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using the DataFrame API.

A bucket holds the documents whose hash starts with its prefix. Only buckets over the size limit
split on the next bit, so shards that still fit remain stable as the corpus grows.
A bucket id is its prefix with a leading 1 bit: the root is 1, and n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cohortloom.llm.frames import (
    broadcast_if_small,
    materialize,
    text_or_empty,
    get_unused_column_name,
)

MAX_SHARD_BYTES = 64 << 20

_HASH_BITS = 62
# Each pass scans _SPARE_BITS more bits than a uniform split would need, up to _PASS_BITS in total.
_SPARE_BITS, _PASS_BITS = 3, 16


def hash_path() -> Column:
    """Return a document's bucket id at maximum depth, hashed from both its id and its text."""
    hash_bits = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _HASH_BITS)
    return hash_bits.bitwiseOR(lit(1 << _HASH_BITS))


def text_bytes() -> Column:
    """Return the size of a document's text in UTF-8 bytes, which counts toward its shard size."""
    return octet_length(text_or_empty()).cast("long")


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add each document's ``shard``, that shard's ``depth`` in hash bits and its ``shard_bytes``.

    A shard exceeds ``max_bytes`` only if it cannot be split: it holds one oversized document, or
    duplicate rows with the same id and text. Null texts count as zero bytes, and a null id is
    hashed like any other. Other columns pass through; output columns overwrite input columns of
    the same name. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    doc_sizes = materialize(
        docs.select(hash_path().alias("path"), text_bytes().alias("bytes"))
    )
    path_col = get_unused_column_name(docs)
    level_cols = []
    joined = docs.withColumn(path_col, hash_path())
    for depth, slots in _build_shard_directory(doc_sizes, max_bytes):
        level_cols.append(level_col := get_unused_column_name(joined))
        join_condition = col(level_col)["slot"] == _bucket_at_depth(
            col(path_col), depth
        )
        joined = joined.join(
            slots.select(struct("*").alias(level_col)), join_condition, "left"
        )
    shard_columns = {
        field: coalesce(*(col(name)[field] for name in level_cols))
        for field in ("shard", "depth", "shard_bytes")
    }
    return joined.withColumns(shard_columns).drop(path_col, *level_cols)


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write each shard of ``assign_shards`` as one Parquet file in hash order, and read them back.

    ``output_dir`` must not exist yet. Each shard is written to a ``shard=<number>`` partition.
    """
    sharded = assign_shards(docs, max_bytes)
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", hash_path())
    ordered.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _build_shard_directory(
    doc_sizes: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Return the directory levels as (depth, slot-to-shard mapping) pairs.

    Each additional level covers only the slots that were still too large, so one deep bucket
    doesn't double the whole directory.
    """
    levels, start_depth = [], 0
    largest_bytes = doc_sizes.agg(F.sum("bytes")).first()[0] or 0
    while largest_bytes is not None:
        bits_needed = (largest_bytes // max_bytes).bit_length() + _SPARE_BITS
        depth = min(start_depth + min(bits_needed, _PASS_BITS), _HASH_BITS)
        slots = materialize(_split_into_slots(doc_sizes, start_depth, depth, max_bytes))
        num_slots, largest_bytes = slots.agg(
            count("*"), F.max(when(~col("final"), col("shard_bytes")))
        ).first()
        final_slots = broadcast_if_small(slots.filter("final"), num_slots)
        levels.append((depth, final_slots))
        doc_sizes = doc_sizes.join(
            final_slots,
            _bucket_at_depth(col("path"), depth) == col("slot"),
            "left_anti",
        )
        start_depth = depth
    return levels


def _split_into_slots(
    doc_sizes: DataFrame, start_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Split oversized buckets from ``start_depth`` down to ``depth``; return one row per slot."""
    aggregates = (
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    buckets = (
        doc_sizes.withColumns({"low": col("path"), "high": col("path")})
        .groupBy(_bucket_at_depth(col("path"), depth).alias("slot"))
        .agg(*aggregates)
        .withColumn("depth", explode(sequence(lit(start_depth), lit(depth))))
        .groupBy("depth", expr(f"shiftright(slot, {depth} - depth)").alias("shard"))
        .agg(*aggregates)
    )

    def is_leaf(size: Column, min_path: Column, max_path: Column) -> Column:
        return (size <= max_bytes) | (min_path == max_path)

    sibling_window = Window.partitionBy(shiftright("shard", 1))
    parent_stats = (
        agg.over(sibling_window)
        for agg in (F.sum("bytes"), F.min("low"), F.max("high"))
    )
    start_slot, stop_slot = (
        expr(f"shiftleft(shard + {step}, {depth} - depth)") for step in (0, 1)
    )
    return (
        buckets.withColumn("final", is_leaf(col("bytes"), col("low"), col("high")))
        .withColumn("reached", (col("depth") == start_depth) | ~is_leaf(*parent_stats))
        .filter(col("reached") & (col("final") | (col("depth") == depth)))
        .select(
            explode(sequence(start_slot, stop_slot - 1)).alias("slot"),
            "shard",
            "depth",
            col("bytes").alias("shard_bytes"),
            "final",
        )
    )


def _bucket_at_depth(path: Column, depth: int) -> Column:
    return shiftright(path, _HASH_BITS - depth)
