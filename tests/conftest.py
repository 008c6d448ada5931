"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from cohortloom.operators.skew import SLICE_ROWS_SETTING
from cohortloom.session import build_session
from cohortloom.sources.tables import Tables
from cohortloom.sources.warehouse import Warehouse
from tests import awkward_shop
from tests.support import spark_settings, write_tables

# Simulate a large table with a few hundred rows: split hot keys and disable auto-broadcast joins.
# The session time zone observes daylight saving time, which must never affect results.
LARGE_SCALE_SETTINGS = {
    SLICE_ROWS_SETTING: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_shop.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with spark_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample data with default settings, then edge-case data with large-scale settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds ``Tables`` from rows keyed by table name; other tables are empty."""

    def build_tables(**rows_by_table) -> Tables:
        tables_dir = write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
        return Tables.in_folder(spark, tables_dir)

    return build_tables


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def computed(spark, monkeypatch) -> list:
    """Capture every DataFrame checkpointed or written during the test, to expose intermediate plans."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def spy_checkpoint(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_checkpoint(df, *args, **kwargs)

    def spy_parquet(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured_dfs
