"""A directory of Parquet tables with atomic multi-table commits.

Spark writes each change to a new subdirectory. A small versioned JSON manifest then lists the
subdirectories in each partition of each table, and readers use the latest manifest. Files are never
overwritten or deleted, so an interrupted job leaves every table unchanged, and a DataFrame keeps
reading the snapshot it was created from. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from cohortloom.sources import scratch
from cohortloom.sources.files import Folder

# A partition is compacted once appends have spread it over more than this many directories.
MAX_FOLDERS = 24

_VERSIONS = "_versions"
_DRAFTS = "_drafts"
_DATA = "tables"
_WRITE, _PARTITION = "_write", "_partition"


class ConcurrentWrite(RuntimeError):
    """Raised when another writer committed first. None of the failed commit is visible."""


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. It is stored with the table and applies to all later changes.

    Attributes:
        partition: SQL expression for a row's partition name.
        order: Sort columns. The files of each write cover non-overlapping ranges of them.
        sequence: Numeric SQL expression whose high-water mark is stored to avoid a table scan.
        ranges: The value range of each partition, used by readers for partition pruning.
    """

    partition: str = ""
    order: Sequence[str] = ()
    sequence: str = ""
    ranges: Sequence[Sequence[str]] = ()

    @property
    def partition_name(self) -> Column:
        return expr(f"coalesce(nullif(CAST({self.partition} AS string), ''), 'none')")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` for writing. Partitioned layouts require the partition column."""
        keys = [*[_PARTITION] * bool(self.partition), *self.order]
        if self.order:
            return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        return rows.hint("rebalance", *keys) if keys else rows


PLAIN = Layout()


def id_range_partition_sql(column: str) -> str:
    """Return SQL that partitions ids into ranges of about four million, modulo 1,024 partitions."""
    return f"pmod(shiftright({column}, 22), 1024)"


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``. Set ``arranged`` to skip the shuffle before writing."""

    table: str
    rows: DataFrame
    layout: Layout = PLAIN
    arranged: bool = False


@dataclass(frozen=True)
class Append:
    """Append ``rows``, whose keys must be new. ``layout`` applies only when creating the table."""

    table: str
    rows: DataFrame
    layout: Layout = PLAIN
    arranged: bool = False


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, which must be unique by ``key``, replacing existing rows with the same key.

    Only the partitions in ``within`` are scanned for matches and rewritten. The default is the
    partitions of ``rows``, which is correct whenever the key determines the partition.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    within: Collection[str] | None = None
    layout: Layout = PLAIN


@dataclass(frozen=True)
class Drop:
    """Drop a table if it exists, without deleting its data files."""

    table: str


Change = Replace | Append | Upsert | Drop


@dataclass(frozen=True)
class _TableManifest:
    """A table's directories by partition. An unpartitioned table has one partition named ''."""

    schema: str
    layout: Layout = PLAIN
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    highest: int = 0

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        selected = self.folders if partitions is None else set(partitions)
        return sorted(
            folder for name in selected for folder in self.folders.get(name, ())
        )

    def without(self, partitions: Collection[str]) -> _TableManifest:
        remaining = {
            name: self.folders[name] for name in self.folders.keys() - partitions
        }
        return replace(self, folders=remaining)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    tables: Mapping[str, _TableManifest] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)


class Warehouse:
    """A snapshot of the tables under ``path``, taken on first use, plus this instance's commits.

    Reads are therefore consistent, and a commit fails if another writer has committed since. Create
    a new instance to see other jobs' commits. The directory is created on the first write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table_names(self) -> list[str]:
        return sorted(self._version.tables)

    def has(self, table: str) -> bool:
        return table in self._version.tables

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally only the given partitions. This is always a plain scan."""
        return self._scan(table, self._contents(table), partitions)

    def partitions(self, table: str) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self._contents(table).folders)

    def partitions_of(self, table: str, rows: DataFrame) -> list[str]:
        """Return the existing partitions for ``rows``, which must have the partitioning columns."""
        return _find_affected_partitions(self._contents(table), rows)

    def read_near(self, table: str, rows: DataFrame) -> DataFrame:
        """Read only the partitions needed to look up the keys in ``rows`` (``partitions_of``)."""
        return self.read(table, self.partitions_of(table, rows))

    def layout(self, table: str) -> Layout:
        return self._contents(table).layout

    def highest(self, table: str) -> int:
        """Return the high-water mark of the layout's ``sequence`` expression, at least 0."""
        return self._contents(table).highest

    def file_pattern(self, table: str) -> str:
        """Return a glob pattern matching the table's current directories."""
        names = (
            re.sub(r"[,}]", r"\\\g<0>", name)
            for name in self._contents(table).folders_of()
        )
        return self.folder.child(f"{_DATA}/{table}/{{{','.join(names)}}}")

    def progress(self, job: str) -> int:
        """Return the last progress marker committed by ``job``, or -1 if there is none."""
        return self._version.progress.get(job, -1)

    def create_missing(
        self, schemas: Mapping[str, str], layouts: Mapping[str, Layout] | None = None
    ) -> None:
        """Create an empty table for each entry in ``schemas`` that doesn't already exist."""
        missing = {
            name: _TableManifest(schema, (layouts or {}).get(name, PLAIN))
            for name, schema in schemas.items()
            if not self.has(name)
        }
        if missing:
            self._commit(missing, {})

    def publish(
        self, *changes: Change, progress: Mapping[str, int] | None = None
    ) -> None:
        """Write changes to distinct tables in parallel, then commit them atomically."""
        if len({change.table for change in changes}) < len(changes):
            raise ValueError("a table can take only one change at a time")
        base_version = self._version
        with ThreadPoolExecutor() as pool:
            futures = {
                change.table: pool.submit(
                    inheritable_thread_target(self.spark)(self._write),
                    change,
                    base_version,
                )
                for change in changes
            }
        self._commit(
            {name: future.result() for name, future in futures.items()}, progress or {}
        )

    def side_by_side(self, *stages: Callable[[Warehouse], object]) -> None:
        """Run stages concurrently. No stage may read data that an earlier stage modifies.

        Each stage receives a snapshot of the warehouse. Stages commit in the order given, and a
        failed stage prevents all later ones from committing, as if they ran sequentially.
        """
        with ThreadPoolExecutor() as pool:
            futures: list[Future] = []
            for stage in stages:
                view = _StageView(self, tuple(futures))
                futures.append(
                    pool.submit(inheritable_thread_target(self.spark)(stage), view)
                )
        for future in futures:
            future.result()

    def compact(self, table: str) -> None:
        """Rewrite each partition that spans multiple directories into a single directory."""
        self._commit(
            {table: self._gathered(table, self._contents(table), most_folders=1)}, {}
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by old versions and interrupted jobs.

        They are safe to delete once no job or reader is active.
        """
        unused = []
        for table in self.folder.names(_DATA):
            root = f"{_DATA}/{table}"
            used = set(self._contents(table).folders_of() if self.has(table) else ())
            for write_dir in set(self.folder.names(root)) - used:
                subdirs = {
                    f"{write_dir}/{name}"
                    for name in self._partition_folders(f"{root}/{write_dir}")
                }
                unreferenced = subdirs - used if subdirs & used else [write_dir]
                unused += [f"{root}/{name}" for name in unreferenced]
        return sorted(map(self.folder.child, unused))

    def _write(self, change: Change, base_version: _Version) -> _TableManifest | None:
        if isinstance(change, Drop):
            return None
        table = change.table
        manifest = base_version.tables.get(change.table)
        if manifest is None or isinstance(change, Replace):
            manifest = _TableManifest(_schema_ddl(change.rows), change.layout)
        df = change.rows.selectExpr(*_build_cast_exprs(manifest.schema, "`{}`"))
        arranged = not isinstance(change, Upsert) and change.arranged
        if isinstance(change, Upsert) and manifest.folders_of(change.within):
            df = scratch.checkpoint(df)
            partitions = (
                _find_affected_partitions(manifest, df)
                if change.within is None
                else change.within
            )
            existing_df = self._scan(table, manifest, partitions)
            join_condition = [
                existing_df[column].eqNullSafe(df[column]) for column in change.key
            ]
            df, manifest = existing_df.join(df, join_condition, "left_anti").union(
                df
            ), manifest.without(partitions)
        return self._gathered(
            table, self._added(table, manifest, df, arranged), MAX_FOLDERS
        )

    def _added(
        self, table: str, old: _TableManifest, rows: DataFrame, arranged: bool = False
    ) -> _TableManifest:
        layout = old.layout
        write_dir = f"{_WRITE}={uuid.uuid4().hex}"
        write_path = f"{_DATA}/{table}/{write_dir}"
        partition_cols = {_PARTITION: layout.partition_name} if layout.partition else {}
        rows = (
            rows.withColumns(partition_cols)
            if arranged
            else layout.arrange(rows.withColumns(partition_cols))
        )
        rows.write.partitionBy(*partition_cols).parquet(self.folder.child(write_path))

        new_folders = {} if partition_cols else {"": [write_dir]}
        for folder in self._partition_folders(write_path) if partition_cols else ():
            new_folders[unquote(folder.partition("=")[2])] = [f"{write_dir}/{folder}"]
        max_sequence = old.highest
        if layout.sequence and new_folders:
            written_df = self._scan(table, replace(old, folders=new_folders))
            max_sequence = max(
                max_sequence,
                written_df.agg(expr(f"max({layout.sequence})")).first()[0] or 0,
            )
        merged = {
            part: [*old.folders.get(part, ()), *folders]
            for part, folders in new_folders.items()
        }
        return replace(old, folders={**old.folders, **merged}, highest=max_sequence)

    def _gathered(
        self, table: str, manifest: _TableManifest, most_folders: int
    ) -> _TableManifest:
        fragmented = [
            name
            for name, folders in manifest.folders.items()
            if len(folders) > most_folders
        ]
        if not fragmented:
            return manifest
        return self._added(
            table, manifest.without(fragmented), self._scan(table, manifest, fragmented)
        )

    def _partition_folders(self, write_path: str) -> list[str]:
        return [
            name
            for name in self.folder.names(write_path)
            if name.startswith(f"{_PARTITION}=")
        ]

    def _contents(self, table: str) -> _TableManifest:
        tables = self._version.tables
        if table not in tables:
            raise LookupError(f"{self.folder.path} has no table {table}")
        return tables[table]

    def _scan(
        self,
        table: str,
        manifest: _TableManifest,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        root = self.folder.child(f"{_DATA}/{table}")
        paths = [f"{root}/{folder}" for folder in manifest.folders_of(partitions)]
        if not paths:
            return empty_table(self.spark, manifest.schema)
        if not manifest.layout.partition:
            return self.spark.read.schema(manifest.schema).parquet(*paths)
        reader = self.spark.read.schema(
            f"{manifest.schema}, {_WRITE} string, {_PARTITION} string"
        )
        df = reader.option("basePath", root).parquet(*paths)
        if partitions is not None:
            df = df.filter(col(_PARTITION).isin(list(partitions)))
        return df.drop(_WRITE, _PARTITION)

    @cached_property
    def _version(self) -> _Version:
        latest_file = self.folder.last_match(f"{_VERSIONS}/*.json")
        if latest_file is None:
            return _Version()
        metadata = json.loads(self.folder.read_text(f"{_VERSIONS}/{latest_file}"))
        tables = {
            name: _TableManifest(**{**manifest, "layout": Layout(**manifest["layout"])})
            for name, manifest in metadata["tables"].items()
        }
        return _Version(metadata["number"], tables, metadata["progress"])

    def _commit(
        self, updates: Mapping[str, _TableManifest | None], progress: Mapping[str, int]
    ) -> None:
        current = self._version
        tables = {
            name: manifest
            for name, manifest in {**current.tables, **updates}.items()
            if manifest
        }
        new_version = _Version(
            current.number + 1, tables, {**current.progress, **progress}
        )
        staging_path = f"{_DRAFTS}/{uuid.uuid4().hex}.json"
        self.folder.create_text(staging_path, json.dumps(asdict(new_version), indent=1))
        if not self.folder.rename_if_free(
            staging_path, f"{_VERSIONS}/{new_version.number:08d}.json"
        ):
            raise ConcurrentWrite(
                f"version {new_version.number} of {self.folder.path} is already taken"
            )
        self._version = new_version


class _StageView(Warehouse):
    """A stage's view of a warehouse. It writes immediately but commits after earlier stages."""

    def __init__(self, parent: Warehouse, predecessors: Sequence[Future]):
        super().__init__(parent.spark, parent.folder.path)
        self._shared = parent
        self._earlier = predecessors
        self._version = parent._version

    def _commit(
        self, updates: Mapping[str, _TableManifest | None], progress: Mapping[str, int]
    ) -> None:
        for future in self._earlier:
            future.result()
        for table in updates:
            if self._shared._version.tables.get(table) != self._version.tables.get(
                table
            ):
                raise ConcurrentWrite(
                    f"an earlier stage changed {table} in {self.folder.path}"
                )
        self._shared._commit(updates, progress)
        self._version = self._shared._version


def open_warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    """Open the warehouse at ``path``, defaulting to a new one in the shared scratch directory."""
    if not path:
        path = scratch.new_scratch_path(spark, "warehouse")
        logging.getLogger(__name__).info(
            "no output folder was given; storing tables in %s", path
        )
    return Warehouse(spark, path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.range(1).selectExpr(*_build_cast_exprs(schema, "NULL")).limit(0)


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {type_name}" for name, type_name in rows.dtypes)


def _build_cast_exprs(schema: str, source: str) -> list[str]:
    """Build a SQL cast for each column in ``schema``, formatting ``source`` with its name."""
    return [
        f"CAST({source.format(column.name)} AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in StructType.fromDDL(schema)
    ]


def _find_affected_partitions(manifest: _TableManifest, rows: DataFrame) -> list[str]:
    if len(manifest.folders) <= 1:
        return list(manifest.folders)
    names = rows.select(manifest.layout.partition_name).distinct().collect()
    return [name for (name,) in names if name in manifest.folders]
