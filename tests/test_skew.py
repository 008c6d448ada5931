"""Test that splitting hot keys changes the partitioning without affecting results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortloom.operators import skew
from tests.support import assert_same_rows, collect_rows, spark_settings

SLICE_ROWS = 200


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame in which key 0 holds a third of the rows.

    Most of that key's rows share one timestamp, and one has a far-future outlier timestamp.
    """
    settings = {skew.SLICE_ROWS_SETTING: SLICE_ROWS, "spark.sql.shuffle.partitions": 64}
    with spark_settings(spark, settings):
        yield spark.range(9000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN -7 ELSE id % 499 + 1 END AS key",
            "CASE WHEN id = 0 THEN 9000000000000 WHEN id % 4 > 0 THEN 5 ELSE id % 11 END AS at",
            "id",
            "pmod(hash(id), 1000) AS value",
            "IF(id % 997 = 0, id, NULL) AS rare",
        )


def test_only_keys_exceeding_slice_size_are_hot(rows):
    hot_keys, slice_rows = skew.find_hot_keys(rows, col("key"))
    assert (hot_keys.keys(), slice_rows) == ({0, -7}, SLICE_ROWS)


def test_key_within_average_partition_size_is_not_split(rows, monkeypatch):
    monkeypatch.setattr(skew, "shuffle_width", lambda spark: 8)
    assert skew.find_hot_keys(rows, col("key"))[0].keys() == {0}


def test_slice_size_grows_to_respect_max_slices(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 5)
    hot_keys, slice_rows = skew.find_hot_keys(rows, col("key"))
    assert (hot_keys.keys(), slice_rows) == ({0}, pytest.approx(9000 / 5, rel=0.1))


def test_slices_stay_below_twice_the_target_size(rows):
    sliced_df = skew.KeyedOrder(rows, "key", ["at", "id"]).with_slices(rows)
    assert (
        sliced_df.groupBy("key", skew.SLICE).count().agg(F.max("count")).first()[0]
        < 2 * SLICE_ROWS
    )


@pytest.mark.parametrize("kept", ["true", "id NOT BETWEEN 2000 AND 7000"])
def test_scan_matches_window_functions_even_with_empty_slices(rows, kept):
    actual_df = skew.KeyedOrder(rows, "key", ["at", "id"]).scan(
        rows.filter(kept),
        following=skew.next_value("value"),
        preceding=skew.previous_value("value"),
        latest=skew.latest_value("rare"),
        total=skew.running_sum(col("value")),
        least=skew.running_min("value"),
        greatest=skew.max_before("value"),
    )
    window_spec = "PARTITION BY key ORDER BY at, id"
    expected_df = rows.filter(kept).selectExpr(
        "*",
        f"lead(value) OVER ({window_spec})",
        f"lag(value) OVER ({window_spec})",
        f"last(rare, true) OVER ({window_spec})",
        f"sum(value) OVER ({window_spec})",
        f"min(value) OVER ({window_spec})",
        f"max(value) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup_df = rows.filter("key BETWEEN 0 AND 100").groupBy("key").count()
    assert_same_rows(
        skew.join_lookup(rows, lookup_df, ["key"], "id", how),
        collect_rows(rows.join(lookup_df, "key", how)),
    )
