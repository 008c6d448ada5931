"""Document scoring with a self-attention language model trained on the corpus.

Training is data-parallel. In each of a few passes, every task updates a copy of the broadcast
weights on its own partition, and Spark averages the weight deltas. The passes use increasingly
large subsets of the training set, so that tasks begin the long final pass from a common warm start.
Together the passes make up exactly one epoch.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cohortloom.llm.attention import AttentionModel
from cohortloom.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_results,
    hash_bucket,
    select_keyed_texts,
    materialize,
)
from cohortloom.llm.subwords import SubwordTokenizer
from cohortloom.llm.tasks import (
    binary_array,
    byte_view,
    limit_arrow_batch_size,
    broadcast_model,
    slice_batches,
)
from cohortloom.llm.token_classes import NUM_CONTEXTS, count_contexts
from cohortloom.llm.word_scores import compute_unigram_scores

# The training pass for each of the 16 hash buckets, and the learning rate for each pass.
_PASS_BY_BUCKET = [0] + [1] * 3 + [2] * 12
_LEARNING_RATES = [0.15, 0.08, 0.04]
_NO_PASS = -1
# Damps Adagrad's first steps, which would otherwise move every weight by the full learning rate.
_INITIAL_SQUARED_GRADIENTS = 10.0

_RESULT_COLUMNS = [
    "n_subwords",
    "score",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def score_documents(
    docs: DataFrame, is_training: Column, tokenizer: SubwordTokenizer
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Adds ``score``, the model's log10 probability of a text's ``n_subwords`` tokens including the
    end token, and the columns of ``compute_unigram_scores`` as a baseline. Scores vary slightly
    with the input partitioning, which determines the training order.

    A null or empty text consists of the end token only, and a null ``is_training`` is treated as
    false. Duplicate rows are trained on once per occurrence and get identical scores; ids, null or
    not, are used only to distinguish rows. With no training data, the subword distribution is
    roughly uniform. Other columns pass through; output columns overwrite existing ones of the same
    name. Empty input gives an empty result.
    """
    texts = select_keyed_texts(docs, is_training.eqNullSafe(True).alias("training"))
    corpus = TokenizedCorpus(texts, tokenizer)
    scores = corpus.score(corpus.train()).join(compute_unigram_scores(texts), ROW_KEY)
    return join_results(
        docs, scores, lambda result: {name: result[name] for name in _RESULT_COLUMNS}
    )


class TokenizedCorpus:
    """Keyed texts materialized as token ids, so that the tokenizer runs once for all passes."""

    def __init__(self, texts: DataFrame, tokenizer: SubwordTokenizer):
        self._spark = texts.sparkSession
        self._end_id = end_id = tokenizer.size
        tokenizer_bc = broadcast_model(self._spark, tokenizer)

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                ids, offsets = tokenizer_bc.value.encode(batch["text"], end_id)
                packed_ids = binary_array(
                    ids.astype(np.min_scalar_type(end_id)), offsets
                )
                yield batch.drop_columns("text").append_column("ids", packed_ids)

        assigned_pass = lit(_PASS_BY_BUCKET)[
            hash_bucket(len(_PASS_BY_BUCKET), *ROW_KEY)
        ]
        tokenized = (
            limit_arrow_batch_size(texts.select(*ROW_KEY, "training", "text"))
            .mapInArrow(tokenize, f"{ROW_KEY_SCHEMA}, training boolean, ids binary")
            .withColumn(
                "pass", when(col("training"), assigned_pass).otherwise(_NO_PASS)
            )
        )
        self._rows = materialize(tokenized, "pass")

    def train(self) -> AttentionModel:
        """Train a model for one epoch over every token of the training texts."""
        model = AttentionModel(self._id_counts())
        for pass_idx, learning_rate in enumerate(_LEARNING_RATES):
            model.weights += self._mean_change(
                model, col("pass") == pass_idx, learning_rate
            )
        return model

    def score(self, model: AttentionModel) -> DataFrame:
        """Return ``n_subwords`` and ``score`` per ``ROW_KEY``. The model must share the vocabulary."""
        model_bc = broadcast_model(self._spark, model)
        end_id = self._end_id

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, ids, offsets in _unpack_token_batches(batches, end_id):
                scores = model_bc.value.log10_probabilities(ids, offsets)
                columns = [*batch.select(ROW_KEY).columns, np.diff(offsets), scores]
                yield pa.record_batch(columns, [*ROW_KEY, "n_subwords", "score"])

        schema = f"{ROW_KEY_SCHEMA}, n_subwords long, score double"
        return (
            self._rows.select(*ROW_KEY, "ids")
            .mapInArrow(score_batches, schema)
            .dropDuplicates(ROW_KEY)
        )

    def _id_counts(self) -> np.ndarray:
        """Count the occurrences of each token id in each context across the training texts."""
        end_id = self._end_id

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros((end_id + 1, NUM_CONTEXTS))
            for _, ids, _ in _unpack_token_batches(batches, end_id):
                count_contexts(counts, ids)
            return counts.ravel()

        totals = self._sum_over_tasks(
            col("pass") != _NO_PASS, count_tokens, (end_id + 1) * NUM_CONTEXTS
        )
        return totals.reshape(-1, NUM_CONTEXTS)

    def _mean_change(
        self, model: AttentionModel, row_filter: Column, learning_rate: float
    ) -> np.ndarray:
        """Train on each partition and return the mean weight delta, weighted by token count."""
        model_bc = broadcast_model(self._spark, model)

        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            local_model = copy.deepcopy(model_bc.value)
            num_tokens = 0
            squared_gradients = np.full_like(
                local_model.weights, _INITIAL_SQUARED_GRADIENTS
            )
            for _, ids, offsets in _unpack_token_batches(batches, local_model.end_id):
                local_model.learn(ids, offsets, learning_rate, squared_gradients)
                num_tokens += len(ids)
            return num_tokens * np.append(
                local_model.weights - model_bc.value.weights, 1.0
            )

        totals = self._sum_over_tasks(
            row_filter, train_partition, len(model.weights) + 1
        )
        model_bc.destroy()
        return totals[:-1] / max(totals[-1], 1)

    def _sum_over_tasks(
        self, row_filter: Column, partition_fn, size: int
    ) -> np.ndarray:
        """Sum per-task vectors of length ``size`` in a shuffle, so only the total is collected."""

        def emit_nonzero_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector = partition_fn(batches)
            indices = np.flatnonzero(vector)
            yield pa.record_batch({"place": indices, "value": vector[indices]})

        partial_sums = (
            self._rows.filter(row_filter)
            .select("ids")
            .mapInArrow(emit_nonzero_entries, "place long, value double")
        )
        sums = (
            partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        )
        total = np.zeros(size)
        total[sums["place"].to_numpy()] = sums["value"].to_numpy()
        return total


def _unpack_token_batches(
    batches: Iterator[pa.RecordBatch], end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    id_dtype = np.min_scalar_type(end_id)
    for batch in slice_batches(batches, "ids"):
        data, offsets = byte_view(batch["ids"])
        yield batch, data.view(id_dtype), offsets // id_dtype.itemsize
