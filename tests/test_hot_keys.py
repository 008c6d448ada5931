"""Data skew tests.

A hot key holding a third of all rows must be spread across partitions, even with adaptive query
execution (AQE) and automatic broadcast joins disabled.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, spark_partition_id

from cohortloom import model
from cohortloom.operators import admission, constraints, referral_trees, referrals
from cohortloom.operators.skew import SLICE_ROWS_SETTING
from tests.support import spark_settings

ROW_COUNT = 6000


@pytest.fixture(autouse=True)
def unaided(spark):
    settings = {
        SLICE_ROWS_SETTING: 50,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with spark_settings(spark, settings):
        yield


def assert_evenly_spread(df: DataFrame) -> None:
    partition_sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count_if(F.hash("*") != 0))
        .collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.parametrize("hot_customer", [1, None])
def test_event_validation_handles_skewed_foreign_key(make_tables, hot_customer):
    tables = make_tables(
        shop_customers=[(n, None, "2025-01-01") for n in range(ROW_COUNT)],
        inbox_events=[
            (n, 1, "2026-07-01", n if n % 3 else hot_customer, None, True, "{}")
            for n in range(ROW_COUNT)
        ],
    )
    assert_evenly_spread(admission.validate_events(tables.inbox_events, tables))


def test_key_lookup_handles_null_key_skew(spark):
    requests_df = spark.range(ROW_COUNT).selectExpr(
        "id AS request_id", "IF(id % 3 = 0, NULL, id) AS id"
    )
    assert_evenly_spread(
        constraints.with_key_exists_flag(
            requests_df, model.CUSTOMERS, spark.range(ROW_COUNT)
        )
    )


def test_referral_traversal_handles_skewed_referrer(spark, computed):
    referrer_expr = "CASE WHEN id = 0 THEN NULL WHEN id % 3 = 0 THEN 1 ELSE id DIV 2 END AS referrer_id"
    customers_df = spark.range(ROW_COUNT).selectExpr("id", referrer_expr)
    assert_evenly_spread(referrals.build_referral_closure(customers_df))
    referral_trees.find_roots(customers_df)
    assert_evenly_spread(computed[0])
