"""Run streaming queries that apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortloom.sources.warehouse import Change, Layout, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: its input stream, target tables and per-micro-batch changes.

    Each batch's changes are committed atomically with its batch id. When Spark replays the last
    batch after a restart, the id shows whether it was already applied. The Spark checkpoint is
    stored inside the warehouse so that the two can't be separated by accident.

    Attributes:
        schemas: Schemas of the tables to create if they don't exist.
        changes: Returns the changes to commit for a micro-batch.
        result: Reads the job's result from the warehouse.
        layouts: Partitioning of the target tables, so a batch touches only affected partitions.
        output_mode: ``update`` if ``rows`` is a streaming aggregate.
        prepare: Reduces a micro-batch to the input of ``changes``, which is then cached. Use None
            to pass the batch through uncached when ``changes`` reads it only once.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    schemas: Mapping[str, str]
    changes: Callable[[DataFrame], Sequence[Change]]
    result: Callable[[], DataFrame]
    layouts: Mapping[str, Layout] = field(default_factory=dict)
    output_mode: str = "append"
    prepare: Callable[[DataFrame], DataFrame] | None = lambda batch_df: batch_df

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``.

        Without an interval, the query processes all available data and then stops.
        """
        self.warehouse.create_missing(self.schemas, self.layouts)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.warehouse.folder.child(f"_streams/{self.name}"),
            )
            .foreachBatch(self._apply)
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the stored result."""
        self.start(interval).awaitTermination()
        return self.result()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.warehouse.progress(self.name):
            # Consume the replayed batch: an aggregation commits its state only when fully executed.
            batch_df.write.format("noop").mode("append").save()
        elif self.prepare is None:
            self._publish(batch_df, batch_id)
        else:
            prepared_df = self.prepare(batch_df).persist()
            try:
                if prepared_df.count() > 0:
                    self._publish(prepared_df, batch_id)
            finally:
                prepared_df.unpersist()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.publish(*self.changes(batch_df), progress={self.name: batch_id})
