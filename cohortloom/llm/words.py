"""Vectorized ASCII whitespace tokenization and word hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortloom.llm.tasks import byte_view

KEY_BYTES = 15
# Padding required after a buffer's last word so that ``pack_word_keys`` stays in bounds.
KEY_PADDING = np.full(KEY_BYTES + 1, ord(" "), np.uint8)

_KEY_MASKS = (
    (255 * np.tri(KEY_BYTES + 2, KEY_BYTES + 1, -1)).astype(np.uint8).view(np.uint64)
)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def split_words(texts: pa.Array) -> pa.Array:
    """Split ``texts`` on ASCII whitespace and return all words as one flat array."""
    tokens = pc.ascii_split_whitespace(texts).flatten()
    return tokens.filter(pc.greater(pc.binary_length(tokens), 0))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and the word count per text. ``texts`` must have no nulls."""
    data, offsets = byte_view(texts)
    data = np.append(data, KEY_PADDING)
    in_word = (data != ord(" ")) & (data - np.uint8(9) > 4)
    continues_word = np.append(False, in_word[:-1] & in_word[1:])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word)
    sizes = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1 - starts

    hashes = hash_word_keys(pack_word_keys(data, starts, sizes))
    long_indices = np.flatnonzero(sizes > KEY_BYTES)
    view = memoryview(data)
    spans = zip(starts[long_indices].tolist(), sizes[long_indices].tolist())
    long_hashes = (
        xxhash.xxh3_64_intdigest(view[start : start + size]) for start, size in spans
    )
    hashes[long_indices] = np.fromiter(long_hashes, np.uint64)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def pack_word_keys(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Pack each word's bytes and length into two uint64 values, lossless up to ``KEY_BYTES``.

    Longer words are truncated and given the sentinel length ``KEY_BYTES + 1``.
    """
    sizes = np.minimum(sizes, KEY_BYTES + 1)
    prefixes = np.ndarray(len(data) - KEY_BYTES, "V16", data, strides=1)[starts]
    keys = prefixes.view(np.uint64).reshape(-1, 2) & _KEY_MASKS.take(sizes, axis=0)
    keys.view(np.uint8)[:, KEY_BYTES] = sizes
    return keys


def hash_word_keys(keys: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each key from ``pack_word_keys``."""
    return mix64(mix64(keys[:, 0]) + keys[:, 1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    for multiplier in _HASH_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(32)
    return values
