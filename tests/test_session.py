"""Test that explicit Spark configuration takes precedence over the session defaults."""

from __future__ import annotations

from cohortloom.session import build_session


def test_defaults_apply_only_to_unset_config_keys(spark):
    session = build_session()
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
