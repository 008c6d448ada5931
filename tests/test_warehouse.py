"""Test that warehouse writes are atomic and that readers get snapshot isolation."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from cohortloom.sources import scratch
from cohortloom.sources import warehouse as warehouse_module
from cohortloom.sources.warehouse import (
    Append,
    ConcurrentWrite,
    Layout,
    Replace,
    Upsert,
    Warehouse,
)
from tests.support import assert_same_rows, collect_rows


def make_key_value_df(spark, values):
    return spark.sql(
        f"SELECT CAST(k AS string) AS k, v FROM VALUES {values} AS t(k, v)"
    )


def test_failed_write_commits_no_changes(spark, warehouse):
    warehouse.publish(Replace("kept", spark.range(1)))
    failing_df = spark.range(1).filter(assert_true(col("id") > 0).isNull())

    with pytest.raises(Exception, match="is not true"):
        warehouse.publish(
            Append("kept", spark.range(5)),
            Replace("new", failing_df),
            progress={"job": 3},
        )

    reopened = Warehouse(spark, warehouse.folder.path)
    assert reopened.table_names() == ["kept"]
    assert collect_rows(reopened.read("kept")) == [(0,)]
    assert reopened.progress("job") == -1


def test_reader_snapshot_is_isolated_from_later_writes(spark, warehouse):
    warehouse.publish(Replace("t", spark.range(1)))
    snapshot_df = warehouse.read("t")
    warehouse.publish(Replace("t", spark.range(5, 6)))
    assert (collect_rows(snapshot_df), collect_rows(warehouse.read("t"))) == (
        [(0,)],
        [(5,)],
    )


@pytest.mark.parametrize(
    "layout", [Layout(), Layout("k"), Layout(order=["k"], sequence="v")]
)
def test_upsert_keeps_latest_row_per_key(spark, warehouse, layout):
    initial_batch = "('a/%=', 0), ('b', 0), (NULL, 0), ('', 0)"
    batches = [initial_batch, "('a/%=', 1), ('c', 1)", "(NULL, 4)", "('c', 3)"]
    expected = {}
    for batch in batches:
        warehouse.publish(
            Upsert("t", make_key_value_df(spark, batch), ["k"], layout=layout)
        )
        expected |= dict(collect_rows(make_key_value_df(spark, batch)))
        assert_same_rows(warehouse.read("t"), expected.items())
    assert Warehouse(spark, warehouse.folder.path).highest("t") == (
        4 if layout.sequence else 0
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.publish(
        Replace("t", make_key_value_df(spark, "('a', 1), ('b', 2)"), Layout("k"))
    )
    warehouse.publish(Upsert("t", make_key_value_df(spark, "('b', 3)"), ["k"]))

    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "_partition=b"
    ]
    assert collect_rows(
        warehouse.read_near("t", make_key_value_df(spark, "('b', 0), ('z', 0)"))
    ) == [("b", 3)]


def test_repeated_appends_keep_folder_count_bounded(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 3)
    for i in range(8):
        warehouse.publish(Append("t", spark.range(i, i + 1, 1, 1)))
        assert (
            len({Path(file).parent for file in warehouse.read("t").inputFiles()}) <= 3
        )
    assert_same_rows(warehouse.read("t"), [(i,) for i in range(8)])


def test_compaction_preserves_rows_and_marks_old_folders_unused(spark, warehouse):
    warehouse.publish(
        Replace("t", make_key_value_df(spark, "('a', 1), ('b', 2)"), Layout("k"))
    )
    warehouse.publish(
        Append("t", make_key_value_df(spark, "('b', 3)").select("v", "k"))
    )
    assert warehouse.unused_folders() == []

    warehouse.compact("t")

    assert_same_rows(warehouse.read("t"), [("a", 1), ("b", 2), ("b", 3)])
    assert [Path(folder).is_dir() for folder in warehouse.unused_folders()] == [
        True,
        True,
    ]


def test_create_missing_skips_existing_tables(spark, warehouse):
    warehouse.publish(Replace("old", spark.range(2)))
    warehouse.create_missing({"old": "id bigint", "new": "price decimal(12,4)"})
    assert warehouse.read("old").count() == 2
    assert warehouse.read("new").dtypes == [("price", "decimal(12,4)")]
    assert warehouse.read("new").isEmpty()


def test_publish_from_stale_snapshot_raises_concurrent_write(spark, warehouse):
    assert not warehouse.has("t")
    Warehouse(spark, warehouse.folder.path).publish(Append("t", spark.range(1)))

    with pytest.raises(ConcurrentWrite):
        warehouse.publish(Append("t", spark.range(1)))

    assert Warehouse(spark, warehouse.folder.path).read("t").count() == 1


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table absent"):
        warehouse.read("absent")


def test_cluster_never_falls_back_to_local_scratch_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
