"""Tests for the ML models, evaluated on held-out sales."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from cohortloom.operators import predictions, sales
from cohortloom.plans import catalog, customers
from cohortloom.plans.customers import CUTOFF
from cohortloom.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

BEFORE_CUTOFF_SQL = "created_at < DATE '2026-01-01'"


def per_buyer_sql(columns: str) -> str:
    """Build SQL that aggregates sales per customer, for customers with a sale before the cutoff."""
    return catalog.prepend_shared_sql(
        f"""-- uses: sales
        SELECT customer_id, {columns} FROM sales GROUP BY 1 HAVING bool_or({BEFORE_CUTOFF_SQL})"""
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_repeat_purchase_returns_features_label_and_valid_probability(spark, data_dir):
    result_df = customers.repeat_purchase_model(spark, data_dir)
    expected_sql = per_buyer_sql(
        f"""count(*) FILTER ({BEFORE_CUTOFF_SQL}) AS freq,
            (DATE '2026-01-01' - max(created_at::date) FILTER ({BEFORE_CUTOFF_SQL}))::int AS recency_days,
            bool_or(NOT {BEFORE_CUTOFF_SQL} AND created_at < DATE '2026-04-01') AS bought"""
    )
    assert_matches_sql(result_df.drop("probability"), data_dir, expected_sql)
    assert all(0 <= row.probability <= 1 for row in result_df.collect())


def test_repeat_purchase_meets_recency_baseline_auc_and_is_calibrated(
    spark, sample_dir
):
    buyers_pdf = customers.repeat_purchase_model(spark, sample_dir).toPandas()
    recency_auc = area_under_curve(-buyers_pdf.recency_days, buyers_pdf.bought)
    assert area_under_curve(buyers_pdf.probability, buyers_pdf.bought) >= recency_auc
    assert (
        (buyers_pdf.probability - buyers_pdf.bought) ** 2
    ).mean() <= 0.85 * buyers_pdf.bought.var(ddof=0)


def test_forecast_returns_observed_revenue_and_finite_prediction(spark, data_dir):
    result_df = customers.customer_value_forecast(spark, data_dir)
    expected_sql = per_buyer_sql(
        f"""(sum(revenue) FILTER ({BEFORE_CUTOFF_SQL}))::decimal(14, 2) AS past_revenue,
            sum(if(NOT {BEFORE_CUTOFF_SQL} AND created_at < DATE '2026-07-01', revenue, 0))::decimal(14, 2)
            AS actual_revenue"""
    )
    assert_matches_sql(result_df.drop("predicted_revenue"), data_dir, expected_sql)
    assert all(0 <= row.predicted_revenue < float("inf") for row in result_df.collect())


def test_forecast_beats_naive_six_month_baseline(spark, sample_dir):
    baseline_expr = f"sum(if({BEFORE_CUTOFF_SQL} AND created_at >= DATE '2025-07-01', revenue, 0)) AS repeated"
    with connect_duckdb(sample_dir) as connection:
        baseline_pdf = connection.sql(per_buyer_sql(baseline_expr)).df()
    buyers_pdf = (
        customers.customer_value_forecast(spark, sample_dir)
        .toPandas()
        .merge(baseline_pdf)
    )
    actual_revenue = buyers_pdf.actual_revenue.astype(float)
    mae = (
        buyers_pdf[["predicted_revenue", "repeated"]]
        .sub(actual_revenue, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_revenue < mae.repeated
    assert 0.6 < buyers_pdf.predicted_revenue.sum() / actual_revenue.sum() < 1.5


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (predictions.repeat_purchase, "probability"),
        (predictions.value_forecast, "predicted_revenue"),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, model, prediction
):
    sales_df = sales.build_sales(Tables.in_folder(spark, sample_dir))
    with_future_df, without_future_df = (
        model(input_df, CUTOFF, date(2026, 4, 1)).select("customer_id", prediction)
        for input_df in (sales_df, sales_df.where(BEFORE_CUTOFF_SQL))
    )
    assert_same_rows(with_future_df, collect_rows(without_future_df))


def test_rfm_segments_are_compact_clusters(spark, sample_dir):
    result_df = customers.rfm_segments(spark, sample_dir)
    expected_sql = """-- uses: buyers
        SELECT customer_id,
               (max(recency_date::date) OVER () - recency_date::date)::int AS recency_days,
               freq, monetary FROM buyers"""
    assert_matches_sql(
        result_df.drop("segment"), sample_dir, catalog.prepend_shared_sql(expected_sql)
    )

    buyers_pdf = result_df.toPandas()
    features = np.log1p(buyers_pdf[["recency_days", "freq", "monetary"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(buyers_pdf)), buyers_pdf.segment].sum()
        <= 0.35 * features.size
    )


@pytest.mark.parametrize("prices", [["5"], ["5", "5", "5"], ["5", "5", "0"]])
def test_models_handle_small_low_variance_datasets(make_tables, prices):
    tables = make_tables(
        shop_products=[(1, "1")],
        shop_orders=[(n, n, "paid", "2025-12-31") for n, _ in enumerate(prices)],
        shop_order_items=[(n, 1, 1, price, None) for n, price in enumerate(prices)],
    )
    sales_df = sales.build_sales(tables)
    horizon_end = date(2026, 4, 1)
    assert len(
        set(collect_rows(predictions.segment_buyers(sales_df), "monetary", "segment"))
    ) == len(set(prices))
    assert predictions.repeat_purchase(
        sales_df, CUTOFF, horizon_end
    ).dropna().count() == len(prices)
    assert predictions.value_forecast(
        sales_df, CUTOFF, horizon_end
    ).dropna().count() == len(prices)


@pytest.mark.parametrize("returners_began", ["2025-05-01", "2025-10-02"])
def test_models_learn_repeat_rate_per_group_of_identical_buyers(
    make_tables, returners_began
):
    """Half of 80 buyers purchase again. The groups' features are identical or fully separable."""
    purchases = [(n, returners_began if n % 2 else "2025-05-01") for n in range(80)]
    purchases += [(n, "2025-11-01") for n in range(1, 80, 2)]
    # The new buyer's features at the cutoff match the repeat buyers' features one horizon earlier.
    purchases.append(
        (99, str(date.fromisoformat(returners_began) + timedelta(days=90)))
    )
    tables = make_tables(
        shop_products=[(1, "1")],
        shop_orders=[
            (n, customer_id, "paid", order_date)
            for n, (customer_id, order_date) in enumerate(purchases)
        ],
        shop_order_items=[(n, 1, 1, "10", None) for n in range(len(purchases))],
    )
    expected_rate = 0.5 if returners_began == "2025-05-01" else 1.0

    def predict_for_new_buyer(model):
        prediction_rows = model(
            sales.build_sales(tables), CUTOFF, date(2026, 4, 1)
        ).collect()
        assert all(np.isfinite(row[-1]) for row in prediction_rows)
        return max(prediction_rows)[-1]

    assert predict_for_new_buyer(predictions.repeat_purchase) == pytest.approx(
        expected_rate, abs=0.05
    )
    assert predict_for_new_buyer(predictions.value_forecast) == pytest.approx(
        10 * expected_rate, abs=0.5
    )


def test_models_train_on_history_shorter_than_horizon(make_tables):
    """2,000 buyers first order in the 85 days before the cutoff. Half reorder about weekly, half never."""
    rng, purchases = np.random.default_rng(4), []
    for customer_id in range(2000):
        gap_days = rng.exponential(7, 40 * (customer_id % 2))
        day_offsets = np.cumsum([-rng.integers(1, 86), *gap_days]) // 1
        purchases += [
            (customer_id, str(CUTOFF + timedelta(offset)))
            for offset in day_offsets[day_offsets < 90].tolist()
        ]
    tables = make_tables(
        shop_products=[(1, "1")],
        shop_orders=[
            (n, customer_id, "paid", order_date)
            for n, (customer_id, order_date) in enumerate(purchases)
        ],
        shop_order_items=[(n, 1, 1, "10", None) for n in range(len(purchases))],
    )
    sales_df = sales.build_sales(tables)
    horizon_end = date(2026, 4, 1)

    buyers_pdf = predictions.repeat_purchase(sales_df, CUTOFF, horizon_end).toPandas()
    recency_auc = area_under_curve(-buyers_pdf.recency_days, buyers_pdf.bought)
    assert (
        area_under_curve(buyers_pdf.probability, buyers_pdf.bought) >= recency_auc > 0.8
    )
    assert (
        (buyers_pdf.probability - buyers_pdf.bought) ** 2
    ).mean() <= 0.85 * buyers_pdf.bought.var(ddof=0)
    forecast_pdf = predictions.value_forecast(sales_df, CUTOFF, horizon_end).toPandas()
    assert (
        0.6
        < forecast_pdf.predicted_revenue.sum()
        / float(forecast_pdf.actual_revenue.sum())
        < 1.5
    )
