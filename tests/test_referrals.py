"""Test referral jobs on deep and cyclic graphs against a naive Python traversal."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from cohortloom.operators import referral_trees, referrals
from cohortloom.sources.tables import Tables
from tests.support import assert_same_rows, collect_rows, write_tables


def build_cyclic_graph() -> dict[int, int | None]:
    """Build a referrer map with a 300-node chain, cycles of 1 to 130 nodes and attached subtrees."""
    rng = Random(5)
    ids = rng.sample(range(-1000, 1000), 800)
    referrers = {ids[0]: None, ids[1]: 5000}
    referrers |= {ids[n]: ids[n - 1] for n in range(2, 300)}
    for length in (1, 2, 4, 5, 16, 17, 130):
        cycle = ids[len(referrers) : len(referrers) + length]
        referrers |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    for n in range(len(referrers), len(ids)):
        referrers[ids[n]] = rng.choice([ids[n - 1], rng.choice(ids[:n])])
    return referrers


GRAPH = build_cyclic_graph()


def walk_ancestors(customer: int) -> list[int]:
    path = {}
    while customer in GRAPH and customer not in path:
        path[customer] = None
        customer = GRAPH[customer]
    return list(path)


ANCESTOR_PATHS = {customer: walk_ancestors(customer) for customer in GRAPH}


@pytest.fixture(scope="module")
def customers(spark, tmp_path_factory):
    rows = [(customer, referrer, "2025-01-01") for customer, referrer in GRAPH.items()]
    input_dir = write_tables(tmp_path_factory.mktemp("graph"), shop_customers=rows)
    return Tables.in_folder(spark, input_dir).customers


def test_finds_roots_at_any_depth(customers):
    expected = [
        (
            (customer, None, None, True)
            if GRAPH[path[-1]] in path
            else (customer, path[-1], len(path) - 1, False)
        )
        for customer, path in ANCESTOR_PATHS.items()
    ]
    assert_same_rows(referral_trees.find_roots(customers), expected)


def test_finds_cycles_of_any_length(customers):
    expected = [
        (customer, min(path), len(path))
        for customer, path in ANCESTOR_PATHS.items()
        if GRAPH[path[-1]] == customer
    ]
    assert_same_rows(referral_trees.find_cycles(customers), expected)


def test_downlines_count_each_customer_once(customers, as_if_huge):
    sales_df = customers.selectExpr(
        "id AS customer_id", "CAST(abs(id) AS decimal(14,2)) AS revenue"
    )
    descendants = defaultdict(dict)
    for customer, path in ANCESTOR_PATHS.items():
        for depth, ancestor in enumerate(path[1:], start=1):
            descendants[ancestor][customer] = depth
    expected = [
        (
            n,
            len(descendants[n]),
            max(descendants[n].values(), default=0),
            sum(map(abs, descendants[n])),
        )
        for n in GRAPH
    ]
    assert_same_rows(
        referral_trees.compute_downline_value(customers, sales_df), expected
    )


@pytest.mark.parametrize("max_depth", [0, 1, 6])
def test_closure_stops_at_max_depth(customers, max_depth):
    expected = []
    for customer in GRAPH:
        ancestor = customer
        for depth in range(max_depth + 1):
            if ancestor in GRAPH:
                expected.append((ancestor, customer, depth))
                ancestor = GRAPH[ancestor]
    assert_same_rows(referrals.build_referral_closure(customers, max_depth), expected)


def test_self_referral_counts_once_per_depth(make_tables):
    self_referrer_df = make_tables(shop_customers=[(1, 1, "2025-01-01")]).customers
    assert collect_rows(referrals.compute_referral_influence(self_referrer_df)) == [
        (1, 1, 3)
    ]
