import random
from collections import Counter

import pytest

from cohortloom.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    collect_row_counts,
    split_words,
)


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    first_doc_by_ngram, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, remaining_words, len(words), len(removed_positions)] += 1
    return results


def run_dedup(spark, rows: list[tuple], **options) -> Counter:
    deduplicated_df = drop_repeated_passages(documents(spark, rows), **options)
    result_rows = collect_row_counts(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed"
    ).elements()
    return Counter(
        (doc_id, tuple(split_words(text)), *counts)
        for doc_id, text, *counts in result_rows
    )


@pytest.mark.parametrize(
    ("window", "shard_rows"), [(1, 1000), (7, 4), (13, 1000), (13, 60)]
)
def test_random_repeats_match_brute_force_with_and_without_hot_keys(
    spark, as_if_huge, window, shard_rows
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "ab"], k=rng.randint(0, 90)))) for n in range(80)
    ]
    assert run_dedup(
        spark, rows, window=window, shard_rows=shard_rows
    ) == brute_force_dedup(rows, window)


def test_overlapping_excerpts_and_edge_cases_match_brute_force(spark):
    rng = random.Random(5)
    source_words = generate_text(1, 400).split()
    rows = make_edge_case_rows() + [
        (50, "ha " * 500),
        (51, "ha " * 49),
        (52, "x " + "ha " * 3000),
    ]
    for doc_id in range(30):
        excerpt = source_words[rng.randrange(350) :][: rng.choice([49, 50, 51, 120])]
        rows.append(
            (
                doc_id,
                "\t".join(
                    [
                        generate_text(100 + doc_id, 30),
                        *excerpt,
                        generate_text(doc_id, 3, "cc"),
                    ]
                ),
            )
        )
    assert run_dedup(spark, rows) == brute_force_dedup(rows, 50)


def test_preserves_whitespace_around_removed_spans(spark):
    rows = [(1, "a b c"), (2, "Title\n\na  b\tc\nEnd.\n"), (3, " A b c ")]
    deduplicated_df = drop_repeated_passages(documents(spark, rows), window=3).orderBy(
        "doc_id"
    )
    actual = [
        (row.text, list(map(tuple, row.removed_spans)))
        for row in deduplicated_df.collect()
    ]
    assert actual == [("a b c", []), ("Title\n\nEnd.\n", [(1, 4)]), (" A b c ", [])]


def test_handles_empty_input(spark):
    assert not run_dedup(spark, [])
