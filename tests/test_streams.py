"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortloom import model
from cohortloom.plans import catalog
from tests.support import to_arrow_table, write_tables

NUM_PARTS = 3
STREAMED_TABLES = {
    "event_ingest_stream": [model.INBOX_EVENTS],
    "campaign_history_stream": [model.EVENTS],
    "first_touch_stream": [model.EVENTS],
    "campaign_daily_activity_stream": [model.EVENTS],
    "customer_rfm_stream": [model.ORDERS],
    "cohort_revenue_stream": [model.ORDERS],
    "order_payment_match_stream": [model.ORDERS, model.PAYMENTS],
    "referral_influence_stream": [model.CUSTOMERS],
}


class IncrementalFeed:
    """A copy of a dataset whose streamed tables are delivered incrementally and out of order."""

    def __init__(
        self, source_dir: str, target_dir: Path, streamed_tables: list[model.Table]
    ):
        self.whole, self.folder = source_dir, target_dir
        self.names = [f"{table.name}.parquet" for table in streamed_tables]
        shutil.copytree(
            source_dir, target_dir, ignore=shutil.ignore_patterns(*self.names)
        )

    def deliver(self, part_index: int) -> None:
        for name in self.names:
            rows = pq.read_table(Path(self.whole, name))
            (self.folder / name).mkdir(exist_ok=True)
            batch = rows.take(list(range(part_index, len(rows), NUM_PARTS)))
            pq.write_table(batch, self.folder / name / f"{part_index}.parquet")


LARGE_ID_OFFSET = 1 << 22
TOUCH_PAYLOAD = '{"campaign":"A"}'


@pytest.mark.parametrize(
    ("name", "stored", "new", "partitions"),
    [
        (
            "campaign_history_stream",
            [
                (n, n % 5 * LARGE_ID_OFFSET, "2025-01-01", TOUCH_PAYLOAD)
                for n in range(500)
            ],
            (500, 3 * LARGE_ID_OFFSET, "2025-01-02", TOUCH_PAYLOAD),
            {"current-3"},
        ),
        (
            "cohort_revenue_stream",
            [(n, n % 5 * LARGE_ID_OFFSET, "paid", "2025-01-01") for n in range(500)],
            (500, 3 * LARGE_ID_OFFSET, "paid", "2025-01-02"),
            {"3"},
        ),
        (
            "referral_influence_stream",
            [
                (n * LARGE_ID_OFFSET, LARGE_ID_OFFSET if n == 2 else None, "2025-01-01")
                for n in range(5)
            ],
            (3 * LARGE_ID_OFFSET + 1, 2 * LARGE_ID_OFFSET, "2025-01-02"),
            {"1", "2", "3"},
        ),
    ],
    ids=["history", "totals", "referrals"],
)
def test_small_batch_reads_only_affected_state_partitions(
    spark, tmp_path, computed, name, stored, new, partitions
):
    (table,) = STREAMED_TABLES[name]
    feed = IncrementalFeed(
        write_tables(tmp_path / "empty"), tmp_path / "tables", [table]
    )
    (table_dir := feed.folder / f"{table.name}.parquet").mkdir()
    for batch_id, rows in enumerate([stored, [new]]):
        computed.clear()
        pq.write_table(to_arrow_table(table, rows), table_dir / f"{batch_id}.parquet")
        catalog.get_named_queries()[name](
            spark, str(feed.folder), str(tmp_path / "warehouse")
        )

    scanned_dirs = {
        Path(file).parent.name for df in computed for file in df.inputFiles()
    }
    assert {
        name.split("=")[1] for name in scanned_dirs if name.startswith("_partition")
    } == partitions
