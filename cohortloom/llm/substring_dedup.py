"""Exact substring deduplication across documents, using Aho-Corasick automata.

1. Every window of words gets an *anchor* (a minimizer): the minimum hash of its n-grams. Equal
   windows have equal anchors, and adjacent windows usually share one. Such a run of windows forms
   a *segment*, or *stretch*. A segment whose anchor is in no other document can't hold a duplicate.
2. The remaining segments are sharded by anchor. Comparing their windows confirms the duplicated
   *passages*: within the shard's task, or with a shuffle if an anchor is too hot for one task.
3. Each shard's passages are compiled into an automaton, and the segments of all documents are
   streamed through it. It reads one symbol per word, and each match is verified against the text.

A passage spans the windows that occur in exactly the same segments, so a segment containing one of
them contains the whole passage. Its text comes from its *owner*, the document with the smallest id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    expr,
    min_by,
    size,
    split,
    xxhash64,
)

from cohortloom.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_results,
    broadcast_if_small,
    hash_bucket,
    explode_range,
    select_keyed_texts,
    materialize,
    get_unused_column_name,
    expand_struct,
)
from cohortloom.llm.tasks import (
    binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    iter_slice_bounds,
    slice_batches,
)
from cohortloom.llm.words import mix64, split_words, hash_words
from cohortloom.operators.skew import join_lookup

# Approximate number of passages a task compiles, and of segments it streams, at a time.
SHARD_ROWS = 5000

# An anchor is a hot key if its documents alone would exceed this fraction of a shard.
_HOT_ANCHOR_FRACTION = 0.2
_NUM_SYMBOLS = 64
_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, stop long"
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start:long,stop:long>>"


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Remove from ``text`` each run of ``window`` words also found in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Every window is checked
    against the original input, and a word is removed along with its trailing whitespace. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based, half-open ranges
    of word indices).

    Null, empty and short texts are unchanged, as is a text that only repeats itself. Null ids sort
    last, and rows that share an id are not deduplicated against each other. Other columns pass
    through; output columns overwrite input columns of the same name. Empty input produces an
    empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = limit_arrow_batch_size(select_keyed_texts(docs))
    segments = materialize(
        _find_shared_segments(texts, window, _HOT_ANCHOR_FRACTION * shard_rows), "hot"
    )
    cold_segments = segments.filter("NOT hot")
    hot_segments = segments.filter("hot")

    def search_shard(shard: pa.Table) -> pa.Table:
        return _match_passages(_find_passages_in_shard(shard, window), shard)

    shards = cold_segments.groupBy(
        hash_bucket(cold_segments.count() // shard_rows + 1, "anchor")
    )
    occurrences = shards.applyInArrow(search_shard, _SPAN_SCHEMA)
    if not hot_segments.isEmpty():
        passages = materialize(_find_passages_by_shuffle(hot_segments, window))
        occurrences = occurrences.union(
            _match_in_tiles(passages, hot_segments, shard_rows)
        )
    spans = occurrences.groupBy(*ROW_KEY).agg(
        collect_set(array("start", "stop")).alias("spans")
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            for start, stop in iter_slice_bounds(texts.fill_null("")):
                yield _remove_spans(texts[start:stop], batch_spans[start:stop])

    spans_col = get_unused_column_name(docs, "_spans")
    docs_with_spans = join_results(
        docs, materialize(spans), lambda result: {spans_col: result["spans"]}
    )
    return expand_struct(docs_with_spans, remove_spans_udf("text", spans_col)).drop(
        spans_col
    )


class Segments(NamedTuple):
    """The segments of a batch of texts. ``first`` and ``centre`` index into the word ``hashes``."""

    hashes: np.ndarray
    row: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    centre: np.ndarray
    length: np.ndarray
    start_in_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> Segments:
        hashes, word_counts = hash_words(texts)
        offsets = lengths_to_offsets(word_counts)
        ngram_size = max(window // 3, 1)
        window_starts = ranges(offsets[:-1], np.maximum(word_counts - window + 1, 0))
        ngram_hashes = _ngram_hashes(hashes, ngram_size)
        anchor_positions = _sliding_argmin(ngram_hashes, window - ngram_size + 1).take(
            window_starts
        )
        run_starts = find_run_starts(anchor_positions)
        length = np.diff(run_starts, append=len(anchor_positions)) + window - 1
        first = window_starts[run_starts]
        centre = anchor_positions[run_starts]
        row = np.searchsorted(offsets, first, side="right") - 1
        anchor = ngram_hashes[centre].view(np.int64)
        return cls(hashes, row, anchor, first, centre, length, first - offsets[row])


def _ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash for every ``ngram_size`` consecutive words."""
    covered = 1
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        hashes = mix64(hashes[:-step] + np.uint64(covered)) + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _find_shared_segments(
    texts: DataFrame, window: int, hot_threshold: float
) -> DataFrame:
    """Return each document's distinct segments whose anchor also occurs in another document.

    Each row has the segment's ``text`` and ``symbols``, the number of words before its anchor
    (``lead``), its word offsets in the document (``starts``), and whether its anchor is ``hot``.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            segments = Segments.of(batch["text"], window)
            keys = batch.select(ROW_KEY).take(segments.row)
            pairs = keys.append_column("anchor", pa.array(segments.anchor))
            yield from _aggregate_by_keys(pairs, pairs.column_names).to_batches()

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            segments = Segments.of(batch["text"], window)
            shared_indices = np.flatnonzero(
                np.isin(segments.anchor, batch["anchors"].flatten().to_numpy())
            )
            is_hot = np.isin(segments.anchor, batch["hot_anchors"].flatten().to_numpy())
            words = split_words(batch["text"])
            symbols = segments.hashes.astype(np.uint8) % _NUM_SYMBOLS + ord("0")
            # A text that repeats one word has a segment per word, so build their text in chunks.
            for chunk in np.array_split(
                shared_indices, len(shared_indices) * window // 500_000 + 1
            ):
                word_indices = ranges(segments.first[chunk], segments.length[chunk])
                offsets = lengths_to_offsets(segments.length[chunk])
                word_lists = pa.LargeListArray.from_arrays(
                    offsets, words.take(word_indices)
                )
                columns = {
                    **{name: batch[name].take(segments.row[chunk]) for name in ROW_KEY},
                    "anchor": segments.anchor[chunk],
                    "lead": segments.centre[chunk] - segments.first[chunk],
                    "text": pc.binary_join(word_lists, " "),
                    "symbols": binary_array(symbols.take(word_indices), offsets).cast(
                        pa.string()
                    ),
                    "hot": is_hot[chunk],
                }
                occurrences = pa.record_batch(
                    {**columns, "start": segments.start_in_text[chunk]}
                )
                for grouped in _aggregate_by_keys(
                    occurrences, list(columns), ("start", "list")
                ).to_batches():
                    yield grouped.rename_columns({"start_list": "starts"})

    anchors = materialize(
        texts.mapInArrow(extract_anchors, f"{ROW_KEY_SCHEMA}, anchor long")
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            expr("min(id) < max(id) AS shared"),
            (count("*") > hot_threshold).alias("hot"),
        )
        .filter("shared")
    )
    anchors_per_doc = (
        join_lookup(anchors, shared_anchors, ["anchor"], spread_by="id")
        .groupBy(*ROW_KEY)
        .agg(
            collect_set("anchor").alias("anchors"),
            expr("collect_set(anchor) FILTER (WHERE hot) AS hot_anchors"),
        )
    )
    schema = (
        f"{ROW_KEY_SCHEMA}, anchor long, lead long, text string, symbols string, hot boolean, "
        "starts array<long>"
    )
    return texts.join(materialize(anchors_per_doc), ROW_KEY).mapInArrow(
        extract_segments, schema
    )


def _aggregate_by_keys(
    rows: pa.RecordBatch | pa.Table, keys: list[str], *aggregates: tuple
) -> pa.Table:
    return pa.table(rows).group_by(keys, use_threads=False).aggregate(list(aggregates))


def _find_passages_in_shard(stretches: pa.Table, window: int) -> pa.Table:
    """Return the ``owner``, ``text`` and ``symbols`` of passages found in multiple documents."""
    distinct = _aggregate_by_keys(
        stretches, ["text", "symbols"], ("id", "min"), ("id", "max")
    )
    distinct = distinct.sort_by("id_min")
    min_ids = distinct["id_min"].to_numpy()
    max_ids = distinct["id_max"].to_numpy()
    hashes, word_counts = hash_words(distinct["text"].combine_chunks())
    offsets = lengths_to_offsets(word_counts)
    window_counts = word_counts - window + 1
    window_starts = ranges(offsets[:-1], window_counts)
    window_hashes = _ngram_hashes(hashes, window).take(window_starts)
    order = np.argsort(window_hashes)
    run_starts = find_run_starts(window_hashes[order])
    segment_indices = np.repeat(np.arange(len(distinct)), window_counts)[order]

    # Segments are sorted by minimum id, so a window's first occurrence belongs to its owner.
    owner_segments = np.minimum.reduceat(segment_indices, run_starts)
    duplicate_windows = pa.table(
        {
            "stretch": owner_segments,
            "holders": np.add.reduceat(
                mix64(segment_indices.view(np.uint64) + np.uint64(1)), run_starts
            ),
            "at": np.minimum.reduceat(window_starts[order], run_starts)
            - offsets[owner_segments],
        }
    ).filter(
        min_ids[owner_segments]
        < np.maximum.reduceat(max_ids[segment_indices], run_starts)
    )
    extents = _aggregate_by_keys(
        duplicate_windows, ["stretch", "holders"], ("at", "min"), ("at", "max")
    )
    sources = distinct.take(extents["stretch"])
    spans = list(
        map(slice, extents["at_min"].to_numpy(), extents["at_max"].to_numpy() + window)
    )
    texts = [
        " ".join(text.split(" ")[span])
        for text, span in zip(sources["text"].to_numpy(), spans)
    ]
    symbols = [
        sequence[span] for sequence, span in zip(sources["symbols"].to_numpy(), spans)
    ]
    return pa.table({"owner": sources["id_min"], "text": texts, "symbols": symbols})


def _find_passages_by_shuffle(stretches: DataFrame, window: int) -> DataFrame:
    """Like ``_find_passages_in_shard``, but keeps ``anchor`` and handles anchors of any size."""
    distinct = materialize(
        stretches.groupBy("anchor", "lead", "text", "symbols")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .withColumn("stretch", xxhash64("text"))
    )
    extents = (
        distinct.withColumn("words", split("text", " "))
        .withColumn("at", explode_range(size("words") - window + 1))
        .groupBy("anchor", xxhash64(F.slice("words", col("at") + 1, window)))
        .agg(
            F.min("first_id").alias("owner"),
            F.max("last_id").alias("last_id"),
            min_by("stretch", "first_id").alias("stretch"),
            bit_xor("stretch").alias("holders"),
            F.min(col("at") - col("lead")).alias("shift"),
        )
        .filter("owner < last_id")
        .groupBy("anchor", "holders", "owner")
        .agg(
            F.min("stretch").alias("stretch"),
            F.min("shift").alias("low"),
            F.max("shift").alias("high"),
        )
    )
    slice_args = f"int(lead + low + 1), int(high - low + {window})"
    return extents.join(distinct, ["anchor", "stretch"]).selectExpr(
        "anchor",
        "owner",
        f"array_join(slice(split(text, ' '), {slice_args}), ' ') AS text",
        f"substr(symbols, {slice_args}) AS symbols",
    )


def _match_in_tiles(
    passages: DataFrame, stretches: DataFrame, shard_rows: int
) -> DataFrame:
    """Run ``_match_passages`` for hot anchors, in groups of bounded size.

    An oversized shard has its passages split into ``parts`` and its segments into ``lanes``. Each
    side is replicated so that every part is matched against every lane.
    """
    shard = hash_bucket(2 * passages.count() // shard_rows + 1, "anchor").alias("shard")
    passages = passages.select("*", shard)
    stretches = stretches.select("*", shard)

    def count_splits(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("shard").agg(ceil(count("*") / shard_rows).alias(alias))

    split_counts = count_splits(passages, "parts").join(
        count_splits(stretches, "lanes"), "shard"
    )
    split_counts = broadcast_if_small(materialize(split_counts))

    def group_by_tile(df: DataFrame, part: Column, lane: Column) -> GroupedData:
        tiled = (
            df.join(split_counts, "shard")
            .withColumn("part", part)
            .withColumn("lane", lane)
        )
        return tiled.drop("parts", "lanes").groupBy("shard", "part", "lane")

    num_parts = col("parts")
    num_lanes = col("lanes")
    passage_groups = group_by_tile(
        passages, hash_bucket(num_parts, "text"), explode_range(num_lanes)
    )
    segment_groups = group_by_tile(
        stretches, explode_range(num_parts), hash_bucket(num_lanes, *ROW_KEY, "anchor")
    )
    return passage_groups.cogroup(segment_groups).applyInArrow(
        _match_passages, _SPAN_SCHEMA
    )


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Return the ``start`` and ``stop`` of word spans that match passages owned by a smaller id."""
    automaton = ahocorasick.Automaton()
    for owner, text, symbols in _rows(passages, "owner", "text", "symbols"):
        automaton.add_word(
            symbols, (*automaton.get(symbols, ()), (owner, f" {text} ", len(symbols)))
        )
    automaton.make_automaton()

    @cache
    def find_matches(text: str, symbols: str) -> list[tuple[int, int, int]]:
        padded = f" {text} "
        return [
            (owner, padded.count(" ", 0, char_offset), num_words)
            for _, candidates in (automaton.iter(symbols) if len(passages) else ())
            for owner, passage, num_words in candidates
            if (char_offset := padded.find(passage)) >= 0
        ]

    spans = []
    segment_rows = _rows(stretches, "id", "starts", "text", "symbols")
    for row, (doc_id, starts, *segment) in enumerate(segment_rows):
        matches = [
            (offset, offset + num_words)
            for owner, offset, num_words in find_matches(*segment)
            if owner < doc_id
        ]
        if matches:
            # All passages in a segment overlap at its anchor, so they merge into one span.
            span_start, span_stop = min(span[0] for span in matches), max(
                span[1] for span in matches
            )
            spans += [
                (row, start + span_start, start + span_stop)
                for start in starts.tolist()
            ]
    rows, starts, stops = np.array(spans, np.int64).reshape(-1, 3).T
    keys = stretches.select(ROW_KEY).take(rows).columns
    return pa.table([*keys, starts, stops], [*ROW_KEY, "start", "stop"])


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_numpy().tolist() for name in columns))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    cleaned_texts = []
    n_words = []
    n_removed = []
    removed_spans = []
    for text, doc_spans in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        merged: list[tuple[int, int]] = []
        for start, stop in sorted(doc_spans or []):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(stop, merged[-1][1])
            else:
                merged.append((start, stop))
        n_words.append(len(text.split()) if text else 0)
        n_removed.append(sum(stop - start for start, stop in merged))
        removed_spans.append(merged)
        if merged:
            words = _WORD_AND_SPACE_PATTERN.findall(text)
            for start, stop in reversed(merged):
                del words[start:stop]
            text = b"".join(words)
        cleaned_texts.append(text)
    columns = [
        pa.array(cleaned_texts, pa.string()),
        pa.array(n_words),
        pa.array(n_removed),
    ]
    names = ["text", "n_words", "n_removed", "removed_spans"]
    return pa.StructArray.from_arrays(
        [*columns, pa.array(removed_spans, _SPANS_TYPE)], names
    )
