"""End-to-end tests for the batch pipeline and its CLI."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortloom import cli, model
from cohortloom.jobs import full_run, overview
from cohortloom.plans import catalog, loading, orders
from tests.support import assert_same_rows, collect_rows, write_tables

EXPECTED_RESULTS = """
    campaign_history ltv_by_cohort ltv_all_time_elapsed ltv_all_time_calendar materialize_overview
    overview_subtotals events_for_customer session_scoped_events person_profile top_skills
    ranked_skills project_durations projects_by_domain projects_by_stack
""".split()


def test_interrupted_run_reports_failed_stage_and_can_be_rerun(
    spark, tmp_path, warehouse, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "tables", shop_orders=[(1, 1, "paid", "2025-01-01")]
    )

    def run_pipeline():
        return loading.full_run(
            spark, input_dir, warehouse.folder.path, rule_set="calendar"
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(full_run.report, "cohort_reports", raise_interrupted)
        with pytest.raises(full_run.StageFailedError, match="cohort reports"):
            run_pipeline()
    assert warehouse.table_names() == sorted(
        table.name for table in model.STORED_TABLES
    )

    row_counts = dict(collect_rows(run_pipeline(), "output_name", "row_count"))
    assert len(row_counts) == 11
    nonzero_counts = {name: count for name, count in row_counts.items() if count}
    assert nonzero_counts == {"shop_orders": 1, "ltv_all_time_calendar": 1}


def test_schema_mismatch_fails_load_stage(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    pq.write_table(pa.table({"id": [1]}), Path(input_dir, "shop_products.parquet"))
    with pytest.raises(
        full_run.StageFailedError, match="'load' failed: shop_products.cost is missing"
    ):
        loading.full_run(spark, input_dir)


def test_rejects_unknown_rule_set_before_writing(spark, empty_dir, warehouse):
    with pytest.raises(ValueError, match="unknown rule set 'fiscal'"):
        loading.full_run(spark, empty_dir, warehouse.folder.path, rule_set="fiscal")
    assert warehouse.table_names() == []


def test_sequential_loads_accumulate_in_shared_warehouse(spark, tmp_path, warehouse):
    received_at = "2025-05-05"
    order_json = '{"id":9,"customer_id":1,"status":"paid","created_at":"2025-05-05"}'
    input_dir = write_tables(
        tmp_path / "tables",
        inbox_records=[
            (1, received_at, "shop_orders", order_json),
            (2, received_at, "shop_customers", '{"id":1}'),
            (3, received_at, "shop_products", '{"id":4,"cost":"2"}'),
        ],
        inbox_order_items=[(1, 1, received_at, 9, 4, 3, "5", None, True)],
        inbox_events=[(1, 1, received_at, 1, None, True, '{"campaign":"May"}')],
    )
    warehouse_dir = warehouse.folder.path

    for job_name in ("retail_model_load", "order_items_batch_append", "event_ingest"):
        cli.main(["run", job_name, input_dir, "--output-dir", warehouse_dir])
    cli.main(["run", "refresh_overview", warehouse_dir, "--output-dir", warehouse_dir])

    assert collect_rows(overview.read(warehouse), "campaign", "revenue", "margin") == [
        ("May", 15, 9)
    ]


def test_cli_lists_all_queries(capsys):
    cli.main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(catalog.get_named_queries())


def test_cli_passes_typed_options_and_saves_result(spark, tmp_path):
    order_rows = [(1, 1, "paid", "2024-05-01"), (2, 1, "paid", "2025-02-01")]
    input_dir = write_tables(tmp_path / "tables", shop_orders=order_rows)
    output_dir = str(tmp_path / "saved")
    ranges = '{"spring": ["2024-03-01", "2024-06-01"]}'

    cli.main(
        [
            "run",
            "partition_by_range",
            input_dir,
            "--ranges",
            ranges,
            "--save",
            output_dir,
        ]
    )

    partitioned_df = spark.read.parquet(output_dir).select("id", "partition_name")
    assert_same_rows(partitioned_df, [(1, "spring"), (2, None)])


def test_cli_runs_sql_over_tables_and_queries(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, shop_orders=[(1, 7, "held", "2025-02-03")])
    statement = "SELECT cohort_month, status FROM first_orders JOIN shop_orders USING (customer_id)"
    cli.main(["sql", input_dir, statement, "--using", "first_orders"])
    assert "2025-02-01|  held" in capsys.readouterr().out


def test_cli_exits_with_error_message_on_invalid_option(spark, empty_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "events_for_customer", empty_dir, "--scope", "guest"])
    assert "the scope must be a customer id" in capsys.readouterr().err
