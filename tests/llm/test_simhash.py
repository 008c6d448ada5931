import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from cohortloom.llm import queries, simhash
from cohortloom.llm.components import connected_components
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    collect_row_counts,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def find_component_minimums(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, int]:
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {value: min(component) for value, component in components.items()}


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprinted = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    minimums = find_component_minimums({value for _, value in fingerprinted})
    canonical_ids = {}
    fingerprinted.sort(key=lambda row: rank(row[0]))
    return [
        (doc_id, value, canonical_ids.setdefault(minimums[value], doc_id))
        for doc_id, value in fingerprinted
    ]


def make_near_duplicates() -> list[tuple]:
    words = generate_text(1, 300).split()
    rows = [(100, "one"), (101, "one TWO"), (102, "One\ttwo")]
    for doc_id in range(40):
        words[doc_id * 7] = "edit"
        rows.append((doc_id, " ".join(words)))
    return rows + make_edge_case_rows()


def test_groups_match_brute_force_with_edge_case_rows(spark):
    rows = make_near_duplicates()
    groups = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == Counter(brute_force_dedup(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = make_near_duplicates()
    expected = {
        (doc_id, value)
        for doc_id, value, canonical_id in brute_force_dedup(rows)
        if doc_id == canonical_id
    }
    deduplicated = collect_row_counts(
        simhash.drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    actual = Counter(
        (doc_id, reference_fingerprint(text))
        for doc_id, text in deduplicated.elements()
    )
    assert actual == Counter(expected)


@pytest.mark.parametrize("distance", [1, 3])
def test_dense_grid_cells_preserve_connectivity(spark, as_if_huge, distance):
    rng, fingerprints = random.Random(4), set()
    for centre in (0, -1, 0x0123456789ABCDEF):
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))
            )
            fingerprints.add((centre ^ flip_mask + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    components_df = connected_components(
        simhash.find_spanning_edges(fingerprints_df, distance, cell_points=10)
    )
    expected = {
        node: root
        for node, root in find_component_minimums(fingerprints, distance).items()
        if node != root
    }
    assert dict(components_df.collect()) == expected


@pytest.mark.parametrize("points", [1, 10**7, 10**11])
def test_any_three_axes_are_excluded_by_some_grid_mask(points):
    masks = simhash.build_grid_masks(points, max_distance=3)
    for axes in combinations(range(32), 3):
        changed_bits = sum(3 << 2 * axis for axis in axes)
        assert any(not mask & changed_bits for mask in masks)


def test_finds_components_spanning_many_edge_groups(spark, as_if_huge):
    chain = random.Random(6).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)]
    edges += [(999, n) for n in range(100, 300)]
    components_df = connected_components(
        spark.createDataFrame(edges, ["high", "low"]), links_per_group=20
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in brute_force_dedup(rows)
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected
