"""NumPy implementation of a single-layer causal self-attention model, run on one task's tokens.

Each text is split into blocks of ``STRIDE`` token ids. A window is a block plus the previous one,
so windows overlap by half and each token is predicted once, from all earlier tokens in its window.
The model predicts a token's class, as learned by ``token_classes``; within a class, probability is
distributed according to the tokens' corpus counts.

Activations have one column per position, so NumPy's inner loops run along the long axis. Logits are
base 2, since ``exp2`` costs half as much as ``exp``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortloom.llm.tasks import lengths_to_offsets, ranges, find_run_starts
from cohortloom.llm.token_classes import cluster_ids, smoothed_id_frequencies

STRIDE, WIDTH, CLASSES = 8, 8, 32

_WINDOWS_PER_STEP = 700
_MAX_LOGIT = 40
# Relative position (query minus key) within a window. Negative distances are future tokens.
_DISTANCES = np.arange(STRIDE, 2 * STRIDE) - np.arange(2 * STRIDE)[:, None]
_CAUSAL_MASK = _DISTANCES >= 0
# With a single head, the query and key projections can be fused into one matrix. The last
# row of the output matrix holds the per-class bias.
_WEIGHT_SHAPES = {
    "query_key": (WIDTH, WIDTH),
    "by_distance": (2 * STRIDE,),
    "value": (WIDTH, WIDTH),
    "output": (WIDTH + 1, CLASSES),
}
_DENSE_END_OFFSETS = np.cumsum([np.prod(shape) for shape in _WEIGHT_SHAPES.values()])


class TokenBlocks(NamedTuple):
    """Texts padded to whole blocks, each prefixed with a block of end tokens as initial context."""

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, offsets: np.ndarray, end_id: int) -> TokenBlocks:
        lengths = np.diff(offsets)
        starts = lengths_to_offsets((-(-lengths // STRIDE) + 1) * STRIDE)
        positions = ranges(starts[:-1] + STRIDE, lengths)
        padded = np.full(starts[-1] + 1, end_id, np.int32)
        padded[1:][positions] = ids
        is_real = np.zeros(starts[-1], bool)
        is_real[positions] = True
        return cls(padded[:-1], padded[1:], is_real)

    def steps(self) -> Iterator[TokenBlocks]:
        """Yield mini-batches of windows. Each batch's inputs start one block before its targets."""
        size = _WINDOWS_PER_STEP * STRIDE
        for start in range(STRIDE, len(self.targets), size):
            target_slice = slice(start, start + size)
            input_slice = slice(start - STRIDE, start + size)
            yield TokenBlocks(
                self.inputs[input_slice],
                self.targets[target_slice],
                self.is_real[target_slice],
            )


class _Activations(NamedTuple):
    own: np.ndarray
    windows: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


class AttentionModel:
    """Attention model with weights in one flat array, so updates are easy to average over tasks."""

    def __init__(self, counts: np.ndarray, seed: int = 0):
        """Initialize as a unigram model from token-by-context ``counts``; the end token is last."""
        self.end_id = len(counts) - 1
        token_probs = smoothed_id_frequencies(counts)
        self._class_of = cluster_ids(counts, CLASSES)
        class_probs = np.bincount(self._class_of, token_probs, CLASSES)
        self._within_class = np.log10(token_probs / class_probs[self._class_of])

        num_weights = _DENSE_END_OFFSETS[-1] + len(counts) * WIDTH
        self.weights = (
            np.random.default_rng(seed).normal(0, 0.1, num_weights).astype(np.float32)
        )
        params = self._parts()
        params["by_distance"][:] = -np.log2(1 + np.arange(2 * STRIDE))
        params["output"][-1] = np.log2(np.maximum(class_probs, 1e-12))

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability. Texts span ``offsets`` and end with ``end_id``."""
        params, log_probs = self._parts(), []
        for batch in TokenBlocks.of(ids, offsets, self.end_id).steps():
            activations = self._forward(params, batch.inputs)
            probs = (
                activations.odds.take(self._true_cells(batch.targets))
                / activations.total_odds
            )
            log_probs.append(np.log10(probs[batch.is_real]))
        return np.add.reduceat(
            np.concatenate(log_probs) + self._within_class.take(ids), offsets[:-1]
        )

    def learn(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
        grad_sq_sums: np.ndarray,
    ) -> None:
        """Run one Adagrad epoch, accumulating squared gradients per weight in ``grad_sq_sums``."""
        for batch in TokenBlocks.of(ids, offsets, self.end_id).steps():
            indices, gradient = self.gradient(batch)
            grad_sq_sums[indices] = updated_sums = (
                grad_sq_sums.take(indices) + gradient * gradient
            )
            self.weights[indices] -= learning_rate * gradient / np.sqrt(updated_sums)

    def gradient(self, batch: TokenBlocks) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of a batch's cross-entropy in bits, as (indices, values)."""
        params = self._parts()
        activations = self._forward(params, batch.inputs)
        # The logit gradient is d_logits_unscaled * scale; scaling is deferred to smaller arrays.
        d_logits_unscaled = activations.odds
        scale = batch.is_real / activations.total_odds
        d_logits_unscaled.ravel()[
            self._true_cells(batch.targets)
        ] -= activations.total_odds
        d_hidden = params["output"][:-1] @ d_logits_unscaled * scale

        # ln(2) comes from the derivative of exp2 and applies only to the attention score path.
        d_context = math.log(2) * params["value"] @ d_hidden
        d_scores = _matmul_per_window(activations.windows, d_context)
        d_scores -= (d_context * activations.context).sum(axis=0)
        d_scores *= activations.attention
        d_queries = _matmul_per_window(activations.windows.mT, d_scores)
        d_windows = _reshape_to_windows(activations.attention) @ _reshape_to_blocks(
            d_hidden.T @ params["value"].T
        )
        d_windows += _reshape_to_windows(d_scores) @ _reshape_to_blocks(
            activations.own @ params["query_key"]
        )

        d_inputs = np.zeros((len(d_windows) + 1, STRIDE, WIDTH), d_windows.dtype)
        d_inputs[:-1] = d_windows[:, :STRIDE]
        d_inputs[1:] += d_windows[:, STRIDE:]
        d_inputs = d_inputs.reshape(-1, WIDTH).T.astype(np.float64, order="C")
        d_inputs[:, STRIDE:] += d_hidden + params["query_key"] @ d_queries
        sorted_ids = np.sort(batch.inputs)
        unique_ids = sorted_ids[find_run_starts(sorted_ids)].astype(np.int64)
        id_to_row = np.empty(self.end_id + 1, np.int64)
        id_to_row[unique_ids] = np.arange(len(unique_ids))
        rows = id_to_row.take(batch.inputs)

        ones = np.ones(len(d_windows), d_scores.dtype)
        d_scores_by_position = ones @ d_scores.reshape(2 * STRIDE, -1, STRIDE)
        gradients = [
            (d_queries @ activations.own).T,
            np.bincount(_DISTANCES[_CAUSAL_MASK], d_scores_by_position[_CAUSAL_MASK]),
            activations.context @ d_hidden.T,
            activations.hidden * scale @ d_logits_unscaled.T,
            np.stack([np.bincount(rows, d_feature) for d_feature in d_inputs], axis=1),
        ]
        num_dense = _DENSE_END_OFFSETS[-1]
        embedding_indices = num_dense + unique_ids[:, None] * WIDTH + np.arange(WIDTH)
        indices = np.concatenate([np.arange(num_dense), embedding_indices], axis=None)
        return indices, np.concatenate(gradients, axis=None, dtype=self.weights.dtype)

    def _forward(
        self, params: dict[str, np.ndarray], inputs: np.ndarray
    ) -> _Activations:
        embedded = params["embeddings"].take(inputs, axis=0)
        query_inputs = embedded[STRIDE:]
        shape = len(query_inputs) // STRIDE, 2 * STRIDE, WIDTH
        windows = np.ndarray(
            shape,
            embedded.dtype,
            embedded,
            strides=_reshape_to_blocks(embedded).strides,
        )
        hidden = np.ones((WIDTH + 1, len(query_inputs)), query_inputs.dtype)
        hidden[:-1] = query_inputs.T

        attention = _clipped_exp2(
            _matmul_per_window(windows, params["query_key"].T @ hidden[:-1])
        )
        attention *= np.tile(
            np.exp2(params["by_distance"])[_DISTANCES] * _CAUSAL_MASK, len(windows)
        )
        attention *= 1 / attention.sum(axis=0)
        context = _matmul_per_window(windows.mT, attention)

        hidden[:-1] += params["value"].T @ context
        exp_logits = _clipped_exp2(params["output"].T @ hidden)
        return _Activations(
            query_inputs,
            windows,
            attention,
            context,
            hidden,
            exp_logits,
            exp_logits.sum(axis=0),
        )

    def _parts(self) -> dict[str, np.ndarray]:
        shapes = {**_WEIGHT_SHAPES, "embeddings": (-1, WIDTH)}
        views = (
            self.weights[start:stop]
            for start, stop in pairwise([0, *_DENSE_END_OFFSETS, None])
        )
        return {
            name: view.reshape(shape)
            for (name, shape), view in zip(shapes.items(), views)
        }

    def _true_cells(self, targets: np.ndarray) -> np.ndarray:
        return self._class_of.take(targets) * len(targets) + np.arange(len(targets))


def _reshape_to_blocks(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, STRIDE, WIDTH)


def _reshape_to_windows(columns: np.ndarray) -> np.ndarray:
    return columns.reshape(len(columns), -1, STRIDE).swapaxes(0, 1)


def _matmul_per_window(matrices: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Multiply each window's columns by that window's matrix in a single batched matmul."""
    products = np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
    np.matmul(matrices, _reshape_to_windows(columns), out=_reshape_to_windows(products))
    return products


def _clipped_exp2(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
