"""Cross-document line deduplication, backed by an LSM-style index of sorted runs of line hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    percentile_approx,
    sequence,
    size,
    split,
    transform,
    when,
)

from cohortloom.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    let,
    materialize,
    text_or_empty,
)
from cohortloom.llm.tasks import limit_arrow_batch_size, slice_batches
from cohortloom.sources.files import Folder
from cohortloom.sources.scratch import new_scratch_path

# The two halves of a 128-bit line hash. A 64-bit hash would collide at a trillion lines.
_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high long, low long, id long"


class SortedRun(NamedTuple):
    """A run of the hashes added by batches ``first`` to ``last``. Fields form its folder name."""

    first: int
    last: int
    level: int
    buckets: int
    tag: int

    @property
    def name(self) -> str:
        return "-".join(map(str, ["run", *self]))


class LineIndex:
    """Persistent index that maps each line hash to the id of the document that owns the line.

    Runs are stored as Parquet, bucketed and sorted by hash, so a batch can be sort-merge joined
    against a run without shuffling the run. When a level reaches ``fanout`` runs, they are
    compacted into one run at the next level, which keeps the run count logarithmic. Runs are
    immutable and visible only once committed, so a later job can reopen ``folder`` and resume, even
    after a crash. Concurrent writers are not supported. ``buckets`` applies only to a new index and
    defaults to ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        self.runs = _list_active_runs(Folder(spark, folder))
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = self.runs[0].buckets if self.runs else buckets

    def add_batch(self, line_hashes: DataFrame) -> None:
        """Append a run of the hashes not yet indexed, each with its minimum ``id``."""
        new_hashes = (
            line_hashes.groupBy(*_HASH_COLUMNS)
            .agg(F.min("id").alias("id"))
            .repartition(self._buckets, *_HASH_COLUMNS)
        )
        for run in self.runs:
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        batch_id = self.runs[-1].last + 1 if self.runs else 0
        self.runs.append(self._write(new_hashes, batch_id, batch_id, level=0))
        self._compact()

    def owners(self) -> DataFrame:
        """Return every hash with its owner's ``id``. Requires at least one added batch."""
        return self._read_all(self.runs)

    def _compact(self) -> None:
        while len(latest_runs := self.runs[-self._fanout :]) == self._fanout:
            if latest_runs[0].level != latest_runs[-1].level:
                return
            merged = self._read_all(latest_runs).repartition(
                self._buckets, *_HASH_COLUMNS
            )
            run = self._write(
                merged,
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
            )
            self.runs[-self._fanout :] = [run]

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> SortedRun:
        run = SortedRun(
            first_batch, last_batch, level, self._buckets, uuid.uuid4().int >> 64
        )
        writer = df.write.bucketBy(run.buckets, *_HASH_COLUMNS).sortBy(*_HASH_COLUMNS)
        with self._passing_table() as table:
            writer.saveAsTable(table, "parquet", path=f"{self._folder}/{run.name}")
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS"
        )
        with self._passing_table() as table:
            statement = (
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec}"
            )
            self._spark.sql(
                statement + " LOCATION {path}", path=f"{self._folder}/{run.name}"
            )
            return self._spark.table(table)

    def _read_all(self, runs: list[SortedRun]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._read, runs))

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark stores bucketing metadata only in the catalog. Dropping an external table leaves its
        files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_chars: int = 10,
    batches: int = 4,
) -> DataFrame:
    """Remove lines owned by another document from ``text``; add ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than ``min_chars`` code points are always kept. Documents are indexed in
    ``batches`` ascending id ranges, so a line is owned by the smallest id that contains it, unless
    the supplied ``index`` already has it from an earlier job. The owner keeps all its occurrences
    of the line, and rerunning on the same documents is idempotent.

    A null or empty text counts as one empty line and is left unchanged. Null ids have the lowest
    priority, and rows that share an id are not deduplicated against each other. Other columns pass
    through; output columns overwrite existing ones of the same name. Empty input gives an empty
    result.
    """
    spark = docs.sparkSession
    index = index or LineIndex(spark, new_scratch_path(spark, "lines"))
    line_hashes = materialize(_compute_line_hashes(docs, min_chars))
    for batch_filter in _split_id_ranges(line_hashes, batches):
        index.add_batch(line_hashes.filter(batch_filter))
    # Including the id in the join key avoids skew from lines shared by millions of documents.
    duplicate_lines = (
        line_hashes.join(index.owners(), [*_HASH_COLUMNS, "id"], "left_anti")
        .groupBy(*ROW_KEY)
        .agg(collect_set("line").alias("lines"))
    )
    all_lines = split(text_or_empty(), "\n")
    return join_results(
        docs,
        duplicate_lines,
        lambda result: {
            "text": coalesce(
                when(result.isNotNull(), _remove_lines(all_lines, result["lines"])),
                col("text"),
            ),
            "n_lines": size(all_lines).cast("long"),
            "n_dropped": coalesce(array_size(result["lines"]), lit(0)).cast("long"),
        },
    )


def _compute_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            positions, hashes = [], []
            for row_idx, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                # On bytes, lower() and strip() are ASCII-only, as line normalization requires.
                for line_idx, line in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if (
                        len(line) >= 4 * min_chars
                        or len(line.decode(errors="replace")) >= min_chars
                    ):
                        positions.append((row_idx, line_idx))
                        hashes.append(xxhash.xxh3_128_digest(line))
            row_indices, line_indices = np.array(positions, np.int32).reshape(-1, 2).T
            high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
            keys = batch.select(ROW_KEY).take(row_indices).columns
            yield pa.record_batch(
                [*keys, line_indices, high, low], [*ROW_KEY, "line", *_HASH_COLUMNS]
            )

    schema = f"{ROW_KEY_SCHEMA}, line int, high long, low long"
    return limit_arrow_batch_size(select_keyed_texts(docs)).mapInArrow(
        hash_lines, schema
    )


def _split_id_ranges(line_hashes: DataFrame, num_ranges: int) -> list[Column]:
    """Return filters for at most ``num_ranges`` ascending id ranges with similar row counts."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    split_points = (
        line_hashes.agg(percentile_approx("id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    bounds = sorted({-(2**63) - 1, *(split_points or []), 2**63 - 1})
    return [col("id").between(lower + 1, upper) for lower, upper in pairwise(bounds)]


def _remove_lines(all_lines: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(all_lines, join_remaining_lines)


def _list_active_runs(folder: Folder) -> list[SortedRun]:
    """Return the committed runs not superseded by a compaction, oldest first."""
    names = [name for name in folder.names(".") if name.startswith("run-")]
    runs = [SortedRun(*map(int, name.split("-")[1:])) for name in names]
    active_runs: list[SortedRun] = []
    for run in sorted(runs, key=lambda run: (run.first, -run.last)):
        if (not active_runs or run.first > active_runs[-1].last) and folder.is_file(
            f"{run.name}/_SUCCESS"
        ):
            active_runs.append(run)
    return active_runs
