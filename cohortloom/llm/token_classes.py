"""Clustering of subword ids by context, for a softmax over classes instead of the full vocabulary.

A model that predicts only the class is limited by how much information the class carries about the
id. Ids are therefore grouped by their preceding token, as in distributional clustering (Pereira,
Tishby and Lee, 1993). This separates languages, and word-initial tokens from word endings.
"""

from __future__ import annotations

import numpy as np

# An id's context is the previous id modulo this value. The size of the count table then depends
# only on the vocabulary, not on the corpus.
NUM_CONTEXTS = 32

_SMOOTHING = 0.1
# Clustering stops when an iteration improves log-likelihood by less than this many nats per token.
_MIN_GAIN = 1e-5


def count_contexts(counts: np.ndarray, ids: np.ndarray) -> None:
    """Update ``counts[id, context]`` in place from whole texts, each terminated by the end id."""
    flat_indices = ids.astype(np.int64) * NUM_CONTEXTS + np.roll(ids, 1) % NUM_CONTEXTS
    np.add.at(counts.reshape(-1), flat_indices, counts.dtype.type(1))


def smoothed_id_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return each id's relative frequency in the corpus, with additive smoothing."""
    totals = counts.sum(axis=1) + _SMOOTHING
    return totals / totals.sum()


def cluster_ids(counts: np.ndarray, classes: int) -> np.ndarray:
    """Return each id's class, iteratively reassigning ids to maximize context likelihood.

    Classes are initialized as bins of equal probability mass, in order of frequency. An id that
    never occurs keeps its initial class.
    """
    frequencies = smoothed_id_frequencies(counts)
    order = np.argsort(-frequencies, kind="stable")
    preceding_mass = np.cumsum(frequencies[order]) - frequencies[order]
    id_to_class = np.empty(len(counts), np.int64)
    id_to_class[order] = np.minimum(preceding_mass * classes, classes - 1)

    observed_ids = np.flatnonzero(counts.any(axis=1))
    counts, score = counts[observed_ids], -np.inf
    while len(observed_ids):
        class_counts = (
            np.eye(classes)[id_to_class[observed_ids]].T @ counts + _SMOOTHING
        )
        log_likelihoods = (
            counts @ np.log(class_counts / class_counts.sum(axis=1, keepdims=True)).T
        )
        id_to_class[observed_ids] = log_likelihoods.argmax(axis=1)
        prev_score = score
        score = log_likelihoods.max(axis=1).sum() / counts.sum()
        if score - prev_score < _MIN_GAIN:
            break
    return id_to_class
