"""Packing of tokenized documents into training sequences by multiway differencing.

The largest differencing method (Karmarkar and Karp, 1982) distributes chunks over a given number of
bins with nearly equal sums. It starts with one partial partition per chunk and repeatedly merges
the two most imbalanced ones, pairing the fullest bin of one with the emptiest bin of the other.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from cohortloom.llm.frames import (
    broadcast_if_small,
    hash_bucket,
    materialize,
    text_or_empty,
    get_unused_column_name,
)
from cohortloom.llm.subwords import SubwordTokenizer
from cohortloom.llm.tasks import (
    binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    ranges,
    broadcast_model,
    slice_batches,
)

SEQUENCE_CAPACITY = 2048

_ID_BYTES = 4
# The remainder of a long document is halved until it is at most this fraction of a sequence.
_MIN_SPLIT_FRACTION = 1 / 32


def pack_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Chunk documents with ``split_into_chunks``, then apply ``assign_chunks_to_sequences``."""
    return assign_chunks_to_sequences(
        split_into_chunks(docs, tokenizer, end_id, capacity), capacity
    )


def split_into_chunks(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    A document that fits in one sequence is not split. A longer one yields full-length chunks, and
    its remainder is halved repeatedly, because differencing needs small chunks to balance its bins.

    Each chunk has ``doc_id``, its ``start`` offset in the document, ``length``, the document's
    ``doc_tokens``, and its ``ids`` as little-endian uint32 values. A null or empty text consists of
    the end token only. Every row is chunked, including duplicates and rows with a null id. Other
    columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = tokenizer_bc.value.encode(batch["text"], end_id)
            boundaries = _cuts(offsets, capacity)
            row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": boundaries[:-1] - offsets[row_indices],
                    "length": np.diff(boundaries),
                    "doc_tokens": np.diff(offsets)[row_indices],
                    "ids": binary_array(ids.astype("<u4", copy=False), boundaries),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return limit_arrow_batch_size(texts).mapInArrow(tokenize_and_split, schema)


def _cuts(offsets: np.ndarray, capacity: int) -> np.ndarray:
    """Return the chunk start offsets, plus the final end, for documents delimited by ``offsets``."""
    full_counts, remainders = np.divmod(np.diff(offsets), capacity)
    chunk_numbers = ranges(np.ones_like(full_counts), full_counts)
    boundaries = [
        offsets,
        np.repeat(offsets[:-1], full_counts) + chunk_numbers * capacity,
    ]
    ends = offsets[1:][full_counts > 0]
    remainders = remainders[full_counts > 0]
    while (needs_split := remainders > max(_MIN_SPLIT_FRACTION * capacity, 1)).any():
        ends = ends[needs_split]
        remainders = (remainders[needs_split] + 1) // 2
        boundaries.append(ends - remainders)
    return np.unique(np.concatenate(boundaries))


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY, group_size: int = 4096
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``. Chunks are laid out contiguously from 0.

    Chunks are hash-partitioned into groups of about ``group_size``, and each group is packed by one
    task. Sequence ids are unique but not consecutive. Ties in length are broken by ``doc_id`` and
    ``start``, so the result is independent of the input partitioning, unless a row has enough
    duplicates to make its group oversized. Other columns pass through; output columns overwrite
    existing ones of the same name. Empty input gives an empty result.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_groups = max(1, math.ceil(chunks.count() / group_size))
    group_col = get_unused_column_name(chunks)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = group["length"].to_numpy()
        bin_ids = pack_into_bins(lengths, capacity)
        order = np.argsort(bin_ids, kind="stable")
        offsets = np.empty(len(order), np.int64)
        offsets[order] = lengths_to_offsets(lengths[order])[:-1]
        offsets -= lengths_to_offsets(np.bincount(bin_ids, lengths).astype(np.int64))[
            bin_ids
        ]
        sequence_ids = bin_ids * num_groups + group[group_col][0].as_py()
        assigned = group.drop_columns(group_col).append_column(
            "sequence_id", [sequence_ids]
        )
        return assigned.append_column("offset", [offsets])

    output_template = chunks.withColumns(
        dict.fromkeys(["sequence_id", "offset"], lit(0).cast("long"))
    )
    grouped = _assign_hash_groups(
        chunks, group_col, num_groups, 2 * group_size
    ).groupBy(group_col)
    return grouped.applyInArrow(pack_group, output_template.schema.toNullable())


def _assign_hash_groups(
    chunks: DataFrame, group_col: str, num_groups: int, max_group_size: int
) -> DataFrame:
    """Add each chunk's hash group as ``group_col``. ``chunks`` must be materialized.

    Duplicate rows hash to the same group, which can cause skew. A group larger than
    ``max_group_size`` is redistributed over all groups by each chunk's position in the materialized
    files, which is stable across task retries.
    """
    content_bucket = hash_bucket(num_groups, "doc_id", "start", "doc_tokens")
    position_bucket = hash_bucket(num_groups, monotonically_increasing_id())
    group_sizes = chunks.groupBy(content_bucket.alias(group_col)).count()
    skewed_groups = broadcast_if_small(
        materialize(group_sizes.filter(col("count") > max_group_size).select(group_col))
    )
    fallback_col = get_unused_column_name(chunks, "_spare")
    return (
        chunks.withColumn(fallback_col, position_bucket)
        .join(skewed_groups, content_bucket == col(group_col), "left")
        .withColumn(
            group_col,
            when(isnull(group_col), content_bucket).otherwise(col(fallback_col)),
        )
        .drop(fallback_col)
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    The ids are padded to ``capacity`` with ``pad_id``, unless the token count is a power of two.
    """
    num_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens).cast("int")
    )
    pad_bytes = unhex(
        repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            concat(
                aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)),
                pad_bytes,
            ).alias("ids"),
        )
    )


def pack_into_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin id of each length, raising the bin count from a lower bound until all fit."""
    if lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens can't fit a window of {capacity}"
        )
    is_full = lengths == capacity
    bin_ids = np.cumsum(is_full) - 1
    partial_lengths = lengths[~is_full]
    num_bins = max(
        math.ceil(partial_lengths.sum() / capacity),
        int((2 * partial_lengths > capacity).sum()),
        1,
    )
    while len(partial_lengths):
        assignments = partition_by_differencing(partial_lengths.tolist(), num_bins)
        overflow = np.maximum(
            np.bincount(assignments, partial_lengths) - capacity, 0
        ).sum()
        if not overflow:
            bin_ids[~is_full] = assignments + is_full.sum()
            break
        num_bins += math.ceil(overflow / capacity)
    return bin_ids


def partition_by_differencing(lengths: list[int], num_bins: int) -> np.ndarray:
    """Balance ``lengths`` across at most ``num_bins`` bins and return the bin id of each length.

    A partial partition is a min-heap of its non-empty bins, each stored as its sum and the index of
    one representative chunk.
    """
    partitions = [
        (-size, chunk_idx, size, [(size, chunk_idx)])
        for chunk_idx, size in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    parents = np.arange(len(lengths))
    while len(partitions) > 1:
        _, partition_id, max_size, bins = heapq.heappop(partitions)
        _, _, other_max_size, other_bins = heapq.heappop(partitions)
        max_size = max(max_size, other_max_size)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        # The fullest bins on each side pair with empty bins on the other, so they are unchanged.
        merge_range = range(len(bins) + len(other_bins) - num_bins)
        ascending = [heapq.heappop(bins) for _ in merge_range]
        descending = [heapq.heappop(other_bins) for _ in merge_range][::-1]
        for (size, chunk_idx), (other_size, other_chunk_idx) in zip(
            ascending, descending
        ):
            parents[other_chunk_idx] = chunk_idx
            other_bins.append((size + other_size, chunk_idx))
            max_size = max(max_size, size + other_size)
        for bin_entry in other_bins:
            heapq.heappush(bins, bin_entry)
        min_size = bins[0][0] if len(bins) == num_bins else 0
        heapq.heappush(partitions, (min_size - max_size, partition_id, max_size, bins))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]
