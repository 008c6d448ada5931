"""Tests that compare sketches and statistical estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from cohortloom import model
from cohortloom.operators import journeys, lift, sketches
from cohortloom.plans import campaigns, catalog, cohorts, customers
from cohortloom.sources.tables import Tables
from tests.support import assert_same_rows, connect_duckdb, collect_rows


def run_exact_query(folder: str, dependencies: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(
            catalog.prepend_shared_sql(f"-- uses: {dependencies}\n{sql}")
        ).fetchall()


def assert_close_counts(estimated_rows: list[tuple], exact_rows: list[tuple]) -> None:
    """Assert that the last column is within 5% or 2 of the exact count and all other columns match."""
    estimates, counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert len(estimated_rows) == len(exact_rows) and estimates.keys() == counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in counts.items()
    )


@pytest.fixture
def crowded_events(spark):
    """Return events for three campaigns that reach all, half and a third of 120,000 customers."""
    return (
        spark.range(120_000)
        .selectExpr("id AS customer_id", "explode(array(1, 2, 3)) AS step")
        .filter("customer_id % step = 0")
        .selectExpr(
            "customer_id",
            "make_timestamp_ntz(2025, step, 1, 0, 0, 0) AS happened_at",
            "to_json(struct(step AS campaign)) AS payload",
        )
    )


def test_approx_retention_is_close_to_exact_counts(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        "all_time_members",
        """SELECT cohort_month, date_diff('month', cohort_month, created_at), count(*),
                  count(DISTINCT customer_id)
           FROM shop_orders JOIN all_time_members USING (customer_id)
           WHERE status = 'paid' GROUP BY ALL""",
    )
    assert_close_counts(
        collect_rows(cohorts.cohort_retention_approx(spark, data_dir)), exact_rows
    )


def test_sketches_stay_accurate_and_compact_at_high_cardinality(crowded_events):
    sketches_df = sketches.build_reach_sketches(crowded_events)
    assert max(len(row.customers) for row in sketches_df.collect()) < 20_000
    assert_close_counts(
        collect_rows(
            sketches.build_reach_report(sketches_df).filter("level != 'month'"),
            "campaign",
            "reach",
        ),
        [("1", 120_000), ("2", 60_000), ("3", 40_000), (None, 120_000)],
    )
    assert_close_counts(
        collect_rows(sketches.estimate_audience_overlap(crowded_events)),
        [("1", "2", 60_000), ("1", "3", 40_000), ("2", "3", 20_000)],
    )


def test_finds_heavy_hitter_when_cardinality_exceeds_candidate_limit(spark):
    events = spark.range(100_000).selectExpr("IF(id % 1000 = 7, -1, id) AS customer_id")
    assert collect_rows(sketches.find_heavy_hitters(events)) == [(-1, 100)]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    ltv_by_cohort = dict(
        run_exact_query(
            data_dir,
            "buyers, all_time_members",
            """SELECT cohort_month, list(monetary ORDER BY monetary)
               FROM buyers JOIN all_time_members USING (customer_id) GROUP BY 1""",
        )
    )
    quantiles_df = customers.customer_ltv_quantiles_approx(spark, data_dir)
    for cohort, buyer_count, *estimates in quantiles_df.collect():
        sorted_ltv = ltv_by_cohort.pop(cohort)
        assert buyer_count == len(sorted_ltv)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(sorted_ltv, estimate) + 1,
                bisect_right(sorted_ltv, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * buyer_count) <= 0.005 * buyer_count + 1
                for rank in ranks
            )
    assert not ltv_by_cohort


def reference_removal_effects(folder: str) -> list[tuple]:
    paths = run_exact_query(
        folder,
        "touches",
        """SELECT list(campaign ORDER BY happened_at, id), bought_at IS NOT NULL
           FROM touches LEFT JOIN (SELECT customer_id, min(created_at) AS bought_at FROM shop_orders
                                   WHERE status = 'paid' GROUP BY 1) USING (customer_id)
           WHERE bought_at IS NULL OR happened_at <= bought_at
           GROUP BY customer_id, bought_at""",
    )
    start, transitions = None, defaultdict(Counter)
    for path, converted in paths:
        for source, target in pairwise([start, *path, converted]):
            transitions[source][target] += 1
    states = list(transitions)
    probabilities = np.array(
        [
            [transitions[a][b] / transitions[a].total() for b in [*states, True]]
            for a in states
        ]
    )

    def compute_conversion_probability(removed_index: int | None) -> float:
        transient_matrix = probabilities[:, :-1] * (
            np.arange(len(states)) != removed_index
        )
        return np.linalg.solve(
            np.eye(len(states)) - transient_matrix, probabilities[:, -1]
        )[0]

    baseline = compute_conversion_probability(None)
    after_removal = {
        state: compute_conversion_probability(n)
        for n, state in enumerate(states)
        if state is not start
    }
    return [
        (state, baseline, probability, 1 - probability / baseline)
        for state, probability in after_removal.items()
    ]


def test_removal_effect_is_null_without_conversions(make_tables):
    tables = make_tables(shop_events=[(1, 1, "2025-01-01", '{"campaign":"A"}')])
    effects = journeys.compute_removal_effects(
        journeys.count_journey_steps(tables.events, tables.orders)
    )
    assert collect_rows(effects) == [("A", 0.0, 0.0, None)]


def test_lift_recovers_true_effect_despite_confounder(make_tables):
    """Highly active customers spend 200 more and see both campaigns more often; only one has an effect."""
    rng, events, order_items = Random(3), [], []
    for customer_id in range(2000):
        is_active = customer_id % 2
        exposures = [
            name
            for name in ("works", "idle")
            if rng.random() < (0.7 if is_active else 0.2)
        ]
        payloads = [f'{{"campaign":"{name}"}}' for name in [*exposures, "everyone"]]
        events += [(customer_id, "2025-02-01", payload) for payload in payloads]
        events += [
            (customer_id, f"2025-01-1{day}", "{}") for day in range(6 * is_active)
        ]
        spend = (
            100 + 200 * is_active + 30 * ("works" in exposures) + rng.randint(-20, 20)
        )
        order_items.append((customer_id, 1, 1, spend, None))
    tables = make_tables(
        shop_customers=[(n, None, "2025-01-01") for n in range(2000)],
        shop_products=[(1, "1")],
        shop_orders=[(n, n, "paid", "2025-06-01") for n in range(2000)],
        shop_order_items=order_items,
        shop_events=[(n, *event) for n, event in enumerate(events)],
    )

    estimates = {
        row.campaign: row for row in lift.estimate_campaign_lift(tables).collect()
    }

    for name, true_effect in (("works", 30), ("idle", 0)):
        assert 0 < estimates[name].std_error < 2
        assert abs(estimates[name].lift - true_effect) < 3 * estimates[name].std_error
    assert (estimates["everyone"].matched, estimates["everyone"].lift) == (0, None)
    assert (
        estimates["works"].lift_over_average > 0 > estimates["idle"].lift_over_average
    )


@pytest.mark.parametrize(("sent_on", "effect"), [("2026-06-01", 0), ("2025-05-30", 30)])
def test_lift_counts_only_sales_after_exposure(make_tables, sent_on, effect):
    """Half of the high spenders receive the campaign and spend 30 more in June 2025 than the other half."""
    purchases = [(n, "2025-02-01", 500 if n % 2 else 100) for n in range(40)]
    purchases += [
        (n, "2025-06-01", 20 + 40 * (n % 2) + 30 * (n % 4 == 1)) for n in range(40)
    ]
    tables = make_tables(
        shop_customers=[(n, None, "2025-01-01") for n in range(40)],
        shop_products=[(1, "1")],
        shop_orders=[
            (n, customer_id, "paid", day)
            for n, (customer_id, day, _) in enumerate(purchases)
        ],
        shop_order_items=[
            (n, 1, 1, price, None) for n, (_, _, price) in enumerate(purchases)
        ],
        shop_events=[(n, n, sent_on, '{"campaign":"A"}') for n in range(1, 40, 4)],
    )
    assert_same_rows(
        lift.estimate_campaign_lift(tables).select("matched", "lift"), [(10, effect)]
    )


def test_randomly_assigned_campaigns_show_no_lift(spark, sample_dir):
    tables = Tables.in_folder(spark, sample_dir)
    placebo_expr = "IF(pmod(hash(id), 400) < 20, to_json(struct(pmod(hash(id), 20) AS campaign)), '{}')"
    events = tables.events.selectExpr(
        "id", "customer_id", "happened_at", f"{placebo_expr} AS payload"
    )
    estimates = lift.estimate_campaign_lift(
        tables.with_table(model.EVENTS, events)
    ).collect()
    assert (
        abs(np.mean([row.lift / row.std_error for row in estimates]))
        < 3 / len(estimates) ** 0.5
    )
