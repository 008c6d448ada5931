"""Tests for the Spark SQL views and functions created by ``sql_interface.register``."""

from __future__ import annotations

from datetime import date

import pytest

from cohortloom import sql_interface
from cohortloom.plans import cohorts
from cohortloom.sources.warehouse import Replace
from tests.support import collect_rows


@pytest.mark.parametrize(
    "window",
    [(date(2025, 1, 1), date(2025, 12, 31)), (date(2025, 1, 31), date(2026, 2, 14))],
)
def test_sql_table_function_matches_dataframe_report(spark, data_dir, window):
    sql_interface.register(spark, data_dir)
    sql_df = spark.sql("SELECT * FROM ltv_by_cohort(?, ?)", list(window))
    report_df = cohorts.ltv_by_cohort(spark, data_dir, *window)
    assert sql_df.dtypes == report_df.dtypes
    assert collect_rows(sql_df) == collect_rows(report_df)


def test_registers_views_only_for_existing_warehouse_tables(spark, warehouse):
    warehouse.publish(Replace("numbers", spark.range(3)))
    session = spark.newSession()
    sql_interface.register(session, warehouse.folder.path)
    assert collect_rows(session.sql("SELECT sum(id) FROM numbers")) == [(3,)]
    assert not session.catalog.tableExists("shop_orders")
