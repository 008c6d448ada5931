"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed from left to right into the longest phrases that occur in a language's
sample. The more similar the two are, the fewer phrases are needed. A suffix automaton built from
each sample finds the longest matches in one transition per byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    length,
    lit,
    min_by,
    sort_array,
    substring,
    xxhash64,
)

from cohortloom.llm.frames import hash_bucket, text_or_empty, expand_struct
from cohortloom.llm.tasks import (
    byte_view,
    limit_arrow_batch_size,
    broadcast_model,
    iter_slice_bounds,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_RESULT_SCHEMA = "lang_pred string, score double, bits_per_byte double"
# Sentinel bytes that never occur in UTF-8: a start-of-text marker and a sample passage separator.
_OPENER, _PARTING = 0xFF, 0xFE
_SPACE_BYTE = ord(" ")
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else _SPACE_BYTE for code in range(256)
)
_LANE, _RUN_UP = 500, 80


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton accepting a sample's substrings. Bytes absent from the sample map to symbol 0."""

    sample_bytes: int
    symbol_of: bytes
    states: int
    edges: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally, one symbol at a time (Blumer et al., 1985)."""
        alphabet = bytes(sorted(set(sample)))
        symbol_of = bytes(alphabet.find(code) + 1 for code in range(256))
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for symbol in sample.translate(symbol_of):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(
            len(sample),
            symbol_of,
            len(transitions),
            np.array(edges, np.int32).reshape(-1, 3),
        )

    @property
    def phrase_bits(self) -> float:
        """The bits needed to encode a phrase as a position in the sample or as a literal byte."""
        return math.log2(self.sample_bytes + 256)

    def phrase_starts(self, text: bytes) -> np.ndarray:
        """Return 1 for each byte at which the greedy parse of ``text`` starts a phrase, else 0.

        The text is scanned in many vectorized lanes. Greedy parses synchronize quickly, so each
        lane predicts its initial state from a short warm-up. The few mispredictions are rescanned.
        """
        table = self._table()
        symbols = text.translate(self.symbol_of)
        padded = np.frombuffer(bytes(_RUN_UP) + symbols + bytes(_LANE), np.uint8)
        symbols_by_step = np.ascontiguousarray(
            sliding_window_view(padded, _RUN_UP + _LANE)[::_LANE].T
        )
        visited = np.empty(symbols_by_step.shape, np.int32)
        entries = np.zeros(symbols_by_step.shape[1], np.int32)
        for step_symbols, row in zip(symbols_by_step, visited):
            entries = table.take((entries >> 1) + step_symbols, out=row, mode="clip")
        path = visited[_RUN_UP:].T.flatten()[: len(text)]

        table_view = memoryview(table)
        path_view = memoryview(path)
        for lane in np.flatnonzero(
            visited[_RUN_UP - 1, 1:] != visited[-1, :-1]
        ).tolist():
            for position in range((lane + 1) * _LANE, len(text)):
                entry = table_view[(path_view[position - 1] >> 1) + symbols[position]]
                if entry == path_view[position]:
                    break
                path_view[position] = entry
        return path & 1

    def _table(self) -> np.ndarray:
        """Build the transition table. Entries are 2 * next state offset, + 1 if a phrase starts."""
        num_symbols = max(self.symbol_of) + 1
        sources, symbols, targets = self.edges.T
        from_root = sources == 0
        entries = 2 * num_symbols * targets + from_root
        fallback_row = np.ones(num_symbols, np.int32)
        fallback_row[symbols[from_root]] = entries[from_root]
        table = np.tile(fallback_row, self.states)
        table[sources * num_symbols + symbols] = entries
        return table


def train_language_models(
    labelled_docs: DataFrame, max_passages: int = 128, passage_chars: int = 512
) -> dict[str, SuffixAutomaton]:
    """Build an automaton per ``lang`` from up to ``max_passages`` passages of ``passage_chars``.

    Passages are sampled by text hash alone, so duplicates count once and row order doesn't matter.
    Rows with a null language or no letters are ignored.
    """
    max_offset = greatest(length("text") - passage_chars, lit(0))
    passage = substring("text", hash_bucket(max_offset + 1, "text") + 1, passage_chars)
    samples = (
        labelled_docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", xxhash64("text").alias("draw"), passage.alias("passage"))
        .groupBy("lang", hash_bucket(max_passages, "draw"))
        .agg(min_by("passage", "draw").alias("passage"))
        .groupBy("lang")
        .agg(sort_array(collect_list("passage")))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    start_marker = bytes([_OPENER])
    separator = bytes([_PARTING])
    return {
        lang: SuffixAutomaton.of(
            _normalize_texts(pa.array(texts)).tobytes().replace(start_marker, separator)
        )
        for lang, texts in samples
    }


def identify_languages(
    docs: DataFrame, models: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` from each full text, without a shuffle.

    Phrase counts are normalised by the logarithm of each sample's length. The language with the
    lowest count is predicted, with ties broken by name. ``score`` is its softmax probability over
    the negated counts, and ``bits_per_byte`` its cross-entropy estimate. A text that is null or has
    no letters gets ``und``, 0 and null, as does every text if ``models`` is empty. Ids, duplicate
    rows and other columns have no effect; an output column overwrites one of the same name.
    """
    models_broadcast = broadcast_model(docs.sparkSession, dict(sorted(models.items())))

    @arrow_udf(_RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in iter_slice_bounds(texts):
                yield _identify_batch(texts[start:stop], models_broadcast.value)

    return expand_struct(limit_arrow_batch_size(docs), identify(text_or_empty()))


def _identify_batch(
    texts: pa.Array, models: dict[str, SuffixAutomaton]
) -> pa.StructArray:
    predicted_indices = np.full(len(texts), len(models))
    scores = np.zeros(len(texts))
    entropies = np.zeros(len(texts))
    is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(False) & bool(
        models
    )
    if is_classifiable.any():
        normalized = _normalize_texts(texts.filter(is_classifiable))
        text_starts = np.flatnonzero(normalized == _OPENER)
        stream = normalized.tobytes()
        phrase_counts = [
            np.add.reduceat(model.phrase_starts(stream), text_starts)
            for model in models.values()
        ]
        phrase_bits = np.array([[model.phrase_bits] for model in models.values()])
        bits = (np.array(phrase_counts) - 1) * phrase_bits
        min_bits = bits.min(axis=0)
        predicted_indices[is_classifiable] = bits.argmin(axis=0)
        scores[is_classifiable] = 1 / np.exp((min_bits - bits) / phrase_bits.max()).sum(
            axis=0
        )
        entropies[is_classifiable] = min_bits / (
            np.diff(text_starts, append=len(stream)) - 1
        )
    labels = pa.array([*models, UNDETERMINED], pa.string()).take(predicted_indices)
    columns = [labels, pa.array(scores), pa.array(entropies, mask=~is_classifiable)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])


def _normalize_texts(texts: pa.Array) -> np.ndarray:
    """Lowercase texts, prefix each with a start marker, collapse ASCII non-letters to one space."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    with_markers = np.insert(data, offsets[:-1], _OPENER).tobytes()
    letters = np.frombuffer(with_markers.translate(_LETTER_TRANSLATION_TABLE), np.uint8)
    keep_mask = letters != _SPACE_BYTE
    keep_mask[1:] |= letters[:-1] != _SPACE_BYTE
    return letters[keep_mask]
