"""Subword tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from cohortloom.llm.tasks import byte_view, lengths_to_offsets, ranges, find_run_starts
from cohortloom.llm.words import KEY_BYTES, KEY_PADDING, hash_word_keys, pack_word_keys

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that byte-level BPE maps to their own code point. The rest map to U+0100 onward, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Runs on which tiktoken takes quadratic time, and characters so new that regex engines disagree.
_FALLBACK_PATTERNS = [
    r"\S{500}",
    r"[\s\pZ]{500}",
    r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]",
]


_SPACE_BYTE = 0x20
# Leading bytes that never start an ASCII or Unicode whitespace character.
_IS_WORD_START_BYTE = np.array(
    [code > _SPACE_BYTE and code not in b"\xc2\xe1\xe2\xe3" for code in range(256)]
)
_SLOT_BITS, _KEPT_IDS = 20, 7


class SubwordTokenizer:
    """Produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    For a plain byte-level BPE vocabulary, tiktoken produces the same ids from the same file six
    times faster, so it is the fast path. Texts that contain added tokens or match
    ``_FALLBACK_PATTERNS`` fall back to ``tokenizers``.
    """

    def __init__(self, path: str | None = None):
        """Load the local file ``path``, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self._definition = file.read_text(encoding="utf-8")
        self.size = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

        config = json.loads(self._definition)
        self._ranks = _build_byte_ranks(config)
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._unusual = "|".join([*_FALLBACK_PATTERNS, *added_token_patterns])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each; return flat ids and text offsets."""
        needs_fallback = pc.match_substring_regex(texts, self._unusual).to_numpy(False)
        needs_fallback |= not self._ranks
        id_chunks = [np.empty(0, np.uint32)]
        lengths = np.zeros(len(texts), np.int64)
        for start, stop in pairwise([*find_run_starts(needs_fallback), len(texts)]):
            encode = (
                self._encode_unusual
                if needs_fallback[start]
                else self._byte_level.encode
            )
            ids, lengths[start:stop] = encode(texts[start:stop])
            id_chunks.append(ids)
        return np.insert(
            np.concatenate(id_chunks), np.cumsum(lengths), end_id
        ), lengths_to_offsets(lengths + 1)

    def _encode_unusual(self, texts: pa.Array) -> tuple[np.ndarray, list[int]]:
        encodings = (
            self._general.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids_per_text), list(map(len, ids_per_text))

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_level(self) -> _ByteLevelEncoder:
        return _ByteLevelEncoder(self._ranks)


class _ByteLevelEncoder:
    """Wraps tiktoken with a cache of short words, using one vectorized lookup per batch.

    No BPE merge crosses the boundary before a word's leading space, so a word's ids don't depend on
    its context. A cache key is the word's bytes and length; the value is its ids and their count.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._widths = np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
            np.int64
        )
        self._keys = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        id_dtype = np.min_scalar_type(len(self._widths))
        self._values = np.zeros((1 << _SLOT_BITS, _KEPT_IDS + 1), id_dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, text_offsets = byte_view(texts)
        data = np.append(data, KEY_PADDING)
        spaces = np.flatnonzero(data[:-1] == _SPACE_BYTE)
        is_boundary = np.zeros(len(data), bool)
        is_boundary[spaces] = _IS_WORD_START_BYTE.take(data.take(spaces + 1))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        first_words = np.searchsorted(boundaries, text_offsets)

        keys = pack_word_keys(data, starts, sizes)
        slots = (hash_word_keys(keys) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        cached_keys = self._keys.take(slots, axis=0)
        cached_values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != keys[:, 0]) | (cached_keys[:, 1] != keys[:, 1])
        )

        is_first_word = np.isin(misses, first_words)
        miss_ids, miss_offsets = self._merge(
            data, starts[misses], sizes[misses], is_first_word
        )
        id_buffer = np.concatenate(
            [cached_values, miss_ids, np.zeros(_KEPT_IDS, np.uint32)],
            axis=None,
            dtype=cached_values.dtype,
        )
        id_starts = np.arange(0, cached_values.size, _KEPT_IDS + 1)
        id_counts = cached_values[:, -1].astype(np.int64)
        id_starts[misses], id_counts[misses] = cached_values.size + miss_offsets[
            :-1
        ], np.diff(miss_offsets)

        to_cache = misses[
            (sizes[misses] <= KEY_BYTES) & (id_counts[misses] <= _KEPT_IDS)
        ]
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        self._keys[slots[to_cache]] = keys[to_cache]
        new_ids = id_buffer.take(id_starts[to_cache, None] + np.arange(_KEPT_IDS))
        self._values[slots[to_cache]] = np.column_stack([new_ids, id_counts[to_cache]])
        return id_buffer.take(ranges(id_starts, id_counts)), np.diff(
            lengths_to_offsets(id_counts)[first_words]
        )

    def _merge(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        is_first_word: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words, then recover per-word id offsets from the token byte lengths.

        A text's first word has no leading space to separate it, so it starts a new chunk.
        """
        word_bytes = data.take(ranges(starts, sizes)).tobytes()
        offsets = lengths_to_offsets(sizes)
        chunk_bounds = pairwise(
            [0, *offsets[:-1][is_first_word].tolist(), len(word_bytes)]
        )
        ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(
                    word_bytes[start:stop].decode(), disallowed_special=()
                )
                for start, stop in chunk_bounds
            ]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._widths.take(ids)), offsets)


def _build_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(code): code for code in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + index): code for index, code in enumerate(non_printable)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
