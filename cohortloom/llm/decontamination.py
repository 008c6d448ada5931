"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, 2002), using the DataFrame API.

A seed is the hash of the words at a mask's 1 positions, so it is unaffected by substitutions at the
0 positions. Documents and benchmark items are joined on their seeds, and each candidate match is
then verified by comparing the surrounding words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortloom.llm.frames import (
    ROW_KEY,
    join_results,
    broadcast_if_small,
    hash_bucket,
    explode_range,
    select_keyed_texts,
    materialize,
    setting,
    text_or_empty,
)

# Each seed row includes its surrounding word hashes, so this is about 50 MB per broadcast.
SEEDS_PER_PASS = 200_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Padding values for positions beyond either end of a text. They differ so padding never matches.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if ``window`` aligned words match with up to ``substitutions`` mismatches.

    A position beyond the end of a text counts as a substitution. An item too short for that rule
    must match in full, and one with fewer than ``min_words`` is ignored because it could match by
    chance. The masks must be lossless: wherever the substitutions occur, some mask avoids them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")
    min_words: int = 8

    def __post_init__(self):
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {mismatches}")
        if self.min_words < min(map(len, self.masks)):
            raise ValueError("an item of min_words must be able to hold a mask")

    @property
    def reach(self) -> int:
        """The maximum number of words by which a window can start before its seed."""
        return self.window - min(map(len, self.masks))


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    seeds_per_pass: int = SEEDS_PER_PASS,
) -> DataFrame:
    """Return one row per overlapping document (``ROW_KEY``) and benchmark item (``item_id``).

    ``matched_words`` of the item's ``item_words`` match between the document's zero-based positions
    ``first_word`` and ``last_word``. The corpus is never shuffled: the benchmark seeds are
    broadcast in chunks of about ``seeds_per_pass``, and the corpus is scanned once per chunk.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    item_seeds = _materialize_with_jvm_lowercase(
        _generate_seeds(items, rule, _ITEM_EDGE)
        .filter(col("words") >= rule.min_words)
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("words", "at", "around")}
        )
    )
    num_passes = max(1, math.ceil(item_seeds.count() / seeds_per_pass))
    bucket = hash_bucket(num_passes, "item_id", "item_at", "seed")
    doc_seeds = _generate_seeds(select_keyed_texts(docs), rule, _DOCUMENT_EDGE)
    hits_by_pass = (
        doc_seeds.join(broadcast(item_seeds.filter(bucket == pass_index)), "seed")
        for pass_index in range(num_passes)
    )
    matches = [
        _materialize_with_jvm_lowercase(_find_matching_words(hits, rule))
        for hits in hits_by_pass
    ]
    return (
        reduce(DataFrame.unionByName, matches)
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            count_distinct("item_word").alias("matched_words"),
            F.max("item_words").cast("long").alias("item_words"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``contaminated``, the sorted overlapping ``item_ids`` and their total ``matched_words``.

    Words are lowercased runs of letters, marks and digits, so punctuation and whitespace are
    ignored. Null and empty texts never match, on either side. Null ids are reported like any other,
    duplicate items count once, and duplicate documents get the same result. Other columns pass
    through; an output column overwrites one of the same name. An empty benchmark flags no
    documents, and empty ``docs`` produce an empty result.
    """
    per_document = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_list(struct("item_id")))["item_id"].alias("item_ids"),
            F.sum("matched_words").alias("matched_words"),
        )
    )
    return join_results(
        docs,
        per_document,
        lambda overlap: {
            "contaminated": overlap.isNotNull(),
            "item_ids": coalesce(overlap["item_ids"], array()),
            "matched_words": coalesce(overlap["matched_words"], lit(0)),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return, unchanged, the rows of ``docs`` that ``flag_contaminated`` would not flag."""
    contaminated_keys = materialize(
        find_overlaps(docs, benchmark, rule).select(*ROW_KEY).distinct()
    )
    return join_results(docs, broadcast_if_small(contaminated_keys), how="left_anti")


def _materialize_with_jvm_lowercase(df: DataFrame) -> DataFrame:
    """Materialize using JVM case mappings; ICU's take many seconds to initialize per executor."""
    with setting(df.sparkSession, "spark.sql.icu.caseMappings.enabled", "false"):
        return materialize(df)


def _generate_seeds(texts: DataFrame, rule: OverlapRule, pad_value: int) -> DataFrame:
    """Emit a row per word and mask: ``seed``, start position ``at``, context hashes ``around``."""
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    padded = concat(
        array_repeat(lit(pad_value).cast("long"), rule.reach),
        transform(words, lambda word: xxhash64(word)),
        array_repeat(lit(pad_value).cast("long"), rule.window),
    )
    hashes, position = col("hashes"), col("at")
    seeds = [
        xxhash64(
            lit(mask_index),
            *(
                hashes[position + (rule.reach + offset)]
                for offset, bit in enumerate(mask)
                if bit == "1"
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    return (
        texts.withColumn("hashes", padded)
        .withColumn("words", size(hashes) - (rule.reach + rule.window))
        .withColumn("at", explode_range(greatest("words", lit(1))))
        .withColumn("seed", explode(array(*seeds)))
        .withColumn("around", F.slice(hashes, position + 1, rule.reach + rule.window))
        .drop("text", "hashes")
    )


def _find_matching_words(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the item words that a document matches in any window that satisfies ``rule``."""
    shift = col("shift")
    matching_positions = F.filter(
        sequence(shift, shift + (rule.window - 1)),
        lambda position: col("around")[position] == col("item_around")[position],
    )
    min_matches = least(lit(rule.window - rule.substitutions), col("item_words"))
    offset = col("place") - rule.reach
    return (
        hits.withColumn("shift", explode_range(rule.reach + 1))
        .withColumn(
            "place",
            explode(when(size(matching_positions) >= min_matches, matching_positions)),
        )
        .groupBy(
            *ROW_KEY,
            "item_id",
            "item_words",
            (col("item_at") + offset).alias("item_word"),
        )
        .agg(
            F.min(col("at") + offset).alias("first_word"),
            F.max(col("at") + offset).alias("last_word"),
        )
    )
