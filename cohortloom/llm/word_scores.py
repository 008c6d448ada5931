"""A corpus-wide word unigram model, used as a baseline for stronger language models.

Words are counted and joined by 64-bit hash; collisions are negligible even with billions of
distinct words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    when,
    zeroifnull,
)

from cohortloom.llm.frames import ROW_KEY, ROW_KEY_SCHEMA, materialize
from cohortloom.llm.tasks import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    broadcast_model,
    slice_batches,
)
from cohortloom.llm.words import hash_words
from cohortloom.operators.skew import join_lookup

MAX_COMMON_WORDS = 1 << 20

# Number of words a task buffers before emitting partial counts.
_WORDS_PER_COUNT = 3_000_000
# Hash of the end-of-text token appended to every text.
_END_TOKEN_HASH = 0


def compute_unigram_scores(
    texts: DataFrame, num_slots: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score keyed ``texts`` with an add-one smoothed unigram model fit on the ``training`` rows.

    A text's tokens are its ASCII-lowercased words plus one end-of-text token. For each ``ROW_KEY``,
    return ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training
    tokens) and ``base_score`` (log10 probability). The most frequent word in each of ``num_slots``
    hash slots is looked up in a broadcast table, and all other words through a join. The result
    does not depend on ``num_slots``.
    """
    word_counts = materialize(
        _count_words(limit_arrow_batch_size(texts.filter("training")))
    )
    totals = word_counts.agg(
        F.sum("trained"),
        count("*"),
        F.sum(when(col("word") == _END_TOKEN_HASH, col("trained"))),
    )
    num_tokens, vocab_size, num_end_tokens = (total or 0 for total in totals.first())
    common_words = word_counts.groupBy(pmod("word", lit(num_slots))).agg(
        max_by("word", "trained").alias("word"), F.max("trained").alias("trained")
    )
    partial_scores = _score_common_words(
        texts, common_words.select("word", "trained").toArrow(), num_slots
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_words = partial_scores.select("row", explode("rare_words").alias("word"))
    rare_scores = (
        join_lookup(rare_words, word_counts, ["word"], spread_by="row")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"), expr("sum(log10(trained + 1)) AS rare_logs")
        )
    )
    log_count_sum = (
        col("logs") + zeroifnull("rare_logs") + math.log10(num_end_tokens + 1)
    )
    return (
        partial_scores.drop("rare_words")
        .join(rare_scores, "row", "left")
        .select(
            *ROW_KEY,
            "n_tokens",
            (col("known") + zeroifnull("rare_known") + int(num_end_tokens > 0)).alias(
                "n_known"
            ),
            lit(num_tokens).cast("long").alias("train_tokens"),
            (
                log_count_sum
                - col("n_tokens") * math.log10(num_tokens + vocab_size + 1)
            ).alias("base_score"),
        )
        .dropDuplicates(ROW_KEY)
    )


def _hash_batch_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, lengths = hash_words(pc.ascii_lower(batch["text"]))
    return hashes.view(np.int64), lengths


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` hash in ``texts`` with its occurrence count as ``trained``."""

    def build_count_batch(tokens: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique_counts(np.concatenate(tokens))), ["word", "trained"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = []
        for batch in slice_batches(batches):
            tokens += [
                _hash_batch_words(batch)[0],
                np.full(len(batch), _END_TOKEN_HASH),
            ]
            if sum(map(len, tokens)) > _WORDS_PER_COUNT:
                yield build_count_batch(tokens)
                tokens = []
        if tokens:
            yield build_count_batch(tokens)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word long, trained long"
    )
    return partial_counts.groupBy("word").agg(F.sum("trained").alias("trained"))


def _score_common_words(
    texts: DataFrame, common_words: pa.Table, num_slots: int
) -> DataFrame:
    # Empty slots hold the end-of-text hash, which matches no word.
    slot_words = np.full(num_slots, _END_TOKEN_HASH)
    slot_log_counts = np.zeros(num_slots)
    used_slots = common_words["word"].to_numpy() % num_slots
    slot_words[used_slots], slot_log_counts[used_slots] = common_words[
        "word"
    ], np.log10(common_words["trained"].to_numpy() + 1)
    broadcast_lookup = broadcast_model(
        texts.sparkSession, (slot_words, slot_log_counts)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, log_counts = broadcast_lookup.value
        for batch in slice_batches(batches):
            words, lengths = _hash_batch_words(batch)
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            slots = words % num_slots
            num_rows = len(batch)
            is_rare = vocabulary.take(slots) != words
            word_log_counts = log_counts.take(slots) * ~is_rare
            rare_offsets = lengths_to_offsets(
                np.bincount(row_indices[is_rare], minlength=num_rows)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "n_tokens": lengths + 1,
                    "known": np.bincount(
                        row_indices[word_log_counts > 0], minlength=num_rows
                    ),
                    "logs": np.bincount(row_indices, word_log_counts, num_rows).astype(
                        np.float64
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, words[is_rare]
                    ),
                }
            )

    score_schema = "n_tokens long, known long, logs double, rare_words array<long>"
    return texts.mapInArrow(score_partition, f"{ROW_KEY_SCHEMA}, {score_schema}")
