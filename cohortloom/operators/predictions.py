"""Buyer models: segmentation, repeat purchase probability and revenue forecasting.

Both predictive models share one design. Features are computed from sales alone at two snapshots per
buyer: the cutoff, and one horizon earlier (a half, quarter or eighth of a horizon for newer
buyers). The earlier snapshot's label is fully observed by the cutoff. The model is trained on that
snapshot, with the observation window as exposure, and then scores the cutoff snapshot. Sales on or
after the cutoff are used only to populate the actual-outcome columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    stddev_pop,
)

from cohortloom.functions.money import MONEY_TYPE
from cohortloom.operators import rfm
from cohortloom.sources.scratch import checkpoint

# A sale's weight in a buyer's recent activity decays by a factor of e over this many days.
_DECAY_DAYS = 180

# Observation window lengths for training labels, as fractions of the horizon.
_OBSERVATION_FRACTIONS = (1, 1 / 2, 1 / 4, 1 / 8)

_SEGMENT_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 300

# Every feature is bounded or log-scaled, so a single outlier account can't distort the fit.
_FEATURES = {
    "log_recency": "ln(1 + recency_days)",
    "root_recency": "sqrt(recency_days / 365)",
    "log_tenure": "ln(1 + tenure_days)",
    "rarity": "1 / freq",
    "quietness": "1 / (1 + activity)",
    "log_overdue": "ln(1 + least(recency_days * freq / (tenure_days - recency_days + 30), 99))",
}

# Strength of the L2 penalty towards the prior weights. A few dozen buyers outweigh the prior.
_PRIOR_PRECISION = 0.5


class _GlmFamily(NamedTuple):
    """A GLM family: SQL expressions over the linear predictor ``score``, and prior weights."""

    cumulant: str
    mean: str
    variance: str
    prior: Mapping[str, float]


_BINOMIAL = _GlmFamily(
    cumulant="greatest(score, 0) + log1p(exp(-abs(score)))",
    mean="1 / (1 + exp(-score))",
    variance="mean * (1 - mean)",
    prior={"intercept": 1.5, "log_recency": -0.5},
)
_POISSON = _GlmFamily(
    cumulant="exp(score)", mean="exp(score)", variance="mean", prior={}
)


def segment_buyers(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyers with k-means on their log-transformed, standardised RFM values."""
    totals = checkpoint(rfm.compute_buyer_totals(sales))
    last_sale_date = totals.agg(F.max(col("recency_date").cast("date"))).first()[0]
    rfm_columns = ["recency_days", "freq", "monetary"]
    buyers = totals.withColumn(
        "recency_days", datediff(lit(last_sale_date).cast("date"), "recency_date")
    ).select("customer_id", *rfm_columns)
    if last_sale_date is None:
        return buyers.withColumn("segment", lit(0))

    log_values = [
        expr(f"log1p(greatest(CAST({name} AS double), 0))") for name in rfm_columns
    ]
    means, stddevs, buyer_count = buyers.agg(
        array(*map(avg, log_values)), array(*map(stddev_pop, log_values)), count("*")
    ).first()
    scaled_columns = {
        f"scaled_{name}": (log_value - mean) / stddev
        for name, log_value, mean, stddev in zip(
            rfm_columns, log_values, means, stddevs
        )
        if stddev > 1e-12
    }
    if not scaled_columns:
        return buyers.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    features = assembler.transform(buyers.withColumns(scaled_columns))
    k_means = KMeans(
        k=num_segments, maxIter=_MAX_ITERATIONS, tol=0.01, predictionCol="segment"
    )
    models = [k_means.setSeed(seed).fit(features) for seed in _SEGMENT_SEEDS]
    converged = [model for model in models if model.summary.numIter < _MAX_ITERATIONS]
    if not converged:
        raise ArithmeticError(
            f"the segments still move after {_MAX_ITERATIONS} iterations"
        )
    best_model = min(converged, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(*buyers.columns, "segment")


def repeat_purchase(sales: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Predict each buyer's probability of a purchase in ``[cutoff, horizon_end)``."""
    training, scoring = _build_feature_sets(sales, cutoff, horizon_end)
    probability = _fit_glm(
        training, _BINOMIAL, label="int(next_sales > 0)", exposure="watched"
    )
    return scoring.select(
        "customer_id",
        "freq",
        "recency_days",
        expr("next_sales > 0").alias("bought"),
        probability.alias("probability"),
    )


def value_forecast(sales: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Forecast each buyer's expected revenue in ``[cutoff, horizon_end)``.

    A Poisson regression predicts the number of sales from recent activity. That count is multiplied
    by the buyer's mean sale value, shrunk towards the global mean for buyers with few sales.
    """
    training, scoring = _build_feature_sets(sales, cutoff, horizon_end)
    exposure = (
        f"watched * (activity + 0.1) * {(horizon_end - cutoff).days / _DECAY_DAYS}D"
    )
    sale_count = _fit_glm(training, _POISSON, label="next_sales", exposure=exposure)
    global_mean = scoring.agg(expr("CAST(sum(revenue) AS double) / sum(freq)")).scalar()
    sale_value = (col("revenue").cast("double") + global_mean) / (col("freq") + 1)
    return scoring.select(
        "customer_id",
        col("revenue").cast(MONEY_TYPE).alias("past_revenue"),
        col("next_revenue").cast(MONEY_TYPE).alias("actual_revenue"),
        greatest(sale_count * sale_value, lit(0.0)).alias("predicted_revenue"),
    )


def _build_feature_sets(
    sales: DataFrame, cutoff: date, horizon_end: date
) -> tuple[DataFrame, DataFrame]:
    """Return the training set (each buyer's earliest snapshot) and scoring set (at the cutoff)."""
    if horizon_end <= cutoff:
        raise ValueError("the horizon must end after the cutoff")
    horizon = horizon_end - cutoff
    starts = {
        cutoff - timedelta(math.ceil(frac * horizon.days))
        for frac in _OBSERVATION_FRACTIONS
    }
    snapshot_sales = (
        sales.withColumn("as_of", explode(lit([*sorted(starts), cutoff])))
        .withColumn("age", datediff("as_of", "created_at"))
        .withColumn("days", datediff(lit(cutoff), "as_of"))
        .filter(f"-age < IF(days = 0, {horizon.days}, days)")
    )
    aggregations = {
        "freq": "count_if(age > 0)",
        "revenue": "sum(IF(age > 0, revenue, 0))",
        "recency_days": "min(age) FILTER (WHERE age > 0)",
        "tenure_days": "max(age)",
        # Sum as decimals so that predictions don't depend on row order.
        "activity": f"""CAST(sum(CAST(IF(age > 0, exp(-age / {_DECAY_DAYS}), 0) AS decimal(8,7)))
                             AS double)""",
        "next_sales": "count_if(age <= 0)",
        "next_revenue": "sum(IF(age <= 0, revenue, 0))",
    }
    buyers = checkpoint(
        snapshot_sales.groupBy(
            "customer_id", (col("days") / horizon.days).alias("watched")
        )
        .agg(*(expr(sql).alias(name) for name, sql in aggregations.items()))
        .filter("freq > 0")
        .withColumn("longest", expr("max(watched) OVER (PARTITION BY customer_id)"))
        .filter("watched IN (0, longest)")
    )
    return buyers.filter("watched > 0"), buyers.filter("watched = 0").withColumn(
        "watched", lit(1)
    )


def _fit_glm(
    training: DataFrame, family: _GlmFamily, label: str, exposure: str
) -> Column:
    """Fit a GLM of ``label`` by Newton's method and return its prediction as a column expression.

    Each iteration of the maximum a posteriori fit is one aggregation over the buyers. Spark ML can
    only regularise weights towards 0, whereas an informative prior (inactive buyers tend to churn)
    lets the same model work with any training set size.
    """
    terms = {"intercept": "1D", **_FEATURES}
    prior = np.array([family.prior.get(name, 0.0) for name in terms])
    triu = np.triu_indices(len(terms))
    names = np.array(list(terms))
    agg_exprs = [
        f"sum(label * score - ({family.cumulant}))",
        *(f"sum((label - mean) * {name})" for name in names),
        *(
            f"sum({family.variance} * {a} * {b})"
            for a, b in zip(names[triu[0]], names[triu[1]])
        ),
    ]

    def score_sql(weights: np.ndarray) -> str:
        products = (
            f"{weight!r}D * ({term})"
            for weight, term in zip(weights.tolist(), terms.values())
        )
        return f"(ln({exposure}) + {' + '.join(products)})"

    columns = [
        f"{label} AS label",
        *(f"{term} AS {name}" for name, term in terms.items()),
    ]
    weights, step, best_objective = prior, np.zeros(len(terms)), -math.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        scored = training.selectExpr(
            *columns, f"{score_sql(candidate)} AS score", f"{family.mean} AS mean"
        )
        log_likelihood, *derivatives = (
            x or 0.0 for x in scored.selectExpr(*agg_exprs).first()
        )
        objective = (
            log_likelihood - _PRIOR_PRECISION * ((candidate - prior) ** 2).sum() / 2
        )
        if not objective >= best_objective - 1e-9 * abs(objective) or math.isinf(
            objective
        ):
            step /= 2
            continue
        neg_hessian = np.zeros((len(terms), len(terms)))
        neg_hessian[triu] = neg_hessian.T[triu] = derivatives[len(terms) :]
        gradient = derivatives[: len(terms)] - _PRIOR_PRECISION * (candidate - prior)
        step = np.linalg.solve(
            neg_hessian + _PRIOR_PRECISION * np.eye(len(terms)), gradient
        )
        weights, best_objective = candidate, objective
        if np.abs(step).max() < 1e-3:
            return expr(family.mean.replace("score", score_sql(weights + step)))
    raise ArithmeticError(f"the model still moves after {_MAX_ITERATIONS} iterations")
