import random
from itertools import combinations

import pytest

from cohortloom.llm import queries
from cohortloom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)


def make_benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def matched_words(doc: list[str], item: list[str]) -> int:
    """Count matching item words in 13-word windows with at least 11 matches, over all alignments."""
    matched = set()
    for shift in range(-len(item), len(doc)):
        match_positions = [
            pos
            for pos in range(len(item))
            if 0 <= pos + shift < len(doc) and item[pos] == doc[pos + shift]
        ]
        for start in range(len(match_positions) - 10):
            if match_positions[start + 10] - match_positions[start] < 13:
                matched.update(match_positions[start : start + 11])
    return len(matched)


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13, "bb").split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    # Deliberately corrupted copies of the benchmark item.
    rows = [
        (
            doc_id,
            " ".join(
                ["lead"] + ["x" if pos in positions else item[pos] for pos in range(13)]
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows), make_benchmark(spark, [(1, " ".join(item))])
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert sorted(collect_row_counts(flagged_df, "doc_id", "contaminated")) == expected


def test_random_overlaps_match_brute_force_across_multiple_passes(spark):
    rng = random.Random(2)
    docs, items = (
        [rng.choices("abc", k=rng.randint(11, 40)) for _ in range(n)] for n in (40, 12)
    )
    table_rows = (
        [(row_id, " ".join(words)) for row_id, words in enumerate(texts)]
        for texts in (docs, items)
    )
    overlaps_df = find_overlaps(
        documents(spark, next(table_rows)),
        make_benchmark(spark, next(table_rows)),
        seeds_per_pass=300,
    )
    expected = {
        (doc_id, item_id): count
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (count := matched_words(doc, item))
    }
    assert len(expected) > 10
    assert {
        (row.id, row.item_id): row.matched_words for row in overlaps_df.collect()
    } == expected


def test_handles_edge_case_rows_and_short_items(spark):
    tail = " ".join(generate_text(902, 30_000).split()[-20:])
    items = [
        (1, ", ".join(generate_text(900, 20).split())),
        (None, tail),
        (3, None),
        (4, ""),
    ]
    items += [
        (5, generate_text(5, 8)),
        (5, generate_text(5, 8)),
        (6, generate_text(6, 7)),
    ]
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (5, generate_text(5, 30)),
            (6, generate_text(6, 30)),
            (7, generate_text(5, 7)),
        ],
    )
    flagged_df = flag_contaminated(docs, make_benchmark(spark, items)).filter(
        "contaminated"
    )
    actual = sorted(
        ((row.doc_id, row.item_ids, row.matched_words) for row in flagged_df.collect()),
        key=str,
    )
    expected = [(doc_id, [1], 20) for doc_id in (9005, 9005, None, 2**62)]
    assert actual == sorted([*expected, (9004, [None], 20), (5, [5], 8)], key=str)
    clean_counts = collect_row_counts(
        drop_contaminated(docs, make_benchmark(spark, items)), "doc_id"
    )
    assert (
        clean_counts.total() == docs.count() - 6
        and clean_counts[9005,] == 1
        and clean_counts[None,] == 2
    )


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    result_df = flag_contaminated(documents(spark, rows), make_benchmark(spark, []))
    assert collect_row_counts(result_df, "contaminated", "matched_words") == {
        (False, 0): 1
    }
    assert (
        flag_contaminated(documents(spark, []), make_benchmark(spark, rows)).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("111111",))


def test_flags_sample_documents_containing_benchmark_text(spark, sample_dir):
    docs, items = (
        queries.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= len(exact_match_ids) + 3
    )
