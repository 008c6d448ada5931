"""Batch and streaming readers that load the model's tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom import model
from cohortloom.functions.dates import DateWindow
from cohortloom.model import Table
from cohortloom.sources.files import Folder
from cohortloom.sources.warehouse import Warehouse


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table's files or has a different type."""


def read_table(
    spark: SparkSession, folder: str, table: Table, verify: bool = False
) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be a single file or a directory.

    Spark reads missing columns as null. If ``verify`` is set, the file schema is first validated
    against the declared schema, at the cost of one small Spark job.
    """
    path = f"{folder}/{table.name}.parquet"
    if verify:
        _verify_types(
            table, dict(spark.read.option("mergeSchema", True).parquet(path).dtypes)
        )
    return spark.read.schema(table.schema).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly added files from ``<folder>/<table>.parquet``."""
    name = f"{table.name}.parquet"
    # The file source requires a directory or a glob, so wrap a single file name in a glob.
    source = f"{{{name}}}" if Folder(spark, folder).is_file(name) else name
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(f"{folder}/{source}")


def _verify_types(table: Table, actual: Mapping[str, str]) -> None:
    mismatches = [
        f"{table.name}.{field.name} is {actual.get(field.name, 'missing')}, expected {field.type}"
        for field in table.fields
        if actual.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def _table_property(table: Table) -> property:
    return property(lambda tables: tables[table], doc=f"The rows of ``{table.name}``.")


class Tables:
    """Access to the model's tables from one source. Each is loaded lazily on first access."""

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, verify: bool = False
    ) -> Tables:
        """Load tables from a plain Parquet directory using ``read_table``."""
        return cls(lambda table: read_table(spark, folder, table, verify))

    @classmethod
    def in_legacy_export(cls, spark: SparkSession, folder: str) -> Tables:
        """Load tables from the ``legacy_rows`` export, mapping e.g. shop_orders to legacy_orders."""
        export_df = read_table(spark, folder, model.LEGACY_ROWS)

        def load_table(table: Table) -> DataFrame:
            legacy_name = (
                f"legacy_{table.name.removeprefix('shop_').removeprefix('person_')}"
            )
            return export_df.filter(col("table_name") == legacy_name).select(
                *table.columns
            )

        return cls(load_table)

    @classmethod
    def in_warehouse(
        cls, warehouse: Warehouse, otherwise: Tables | None = None
    ) -> Tables:
        """Load tables from a warehouse, falling back to ``otherwise`` for missing ones."""

        def load_table(table: Table) -> DataFrame:
            if otherwise is not None and not warehouse.has(table.name):
                return otherwise[table]
            return warehouse.read(table.name)

        return cls(load_table)

    def with_table(self, target_table: Table, df: DataFrame) -> Tables:
        """Return a copy with ``target_table`` overridden by ``df``."""
        return Tables(lambda table: df if table == target_table else self[table])

    def __getitem__(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._open_table(table)
        return self._opened[table.name]

    customers = _table_property(model.CUSTOMERS)
    products = _table_property(model.PRODUCTS)
    orders = _table_property(model.ORDERS)
    order_items = _table_property(model.ORDER_ITEMS)
    payments = _table_property(model.PAYMENTS)
    events = _table_property(model.EVENTS)
    persons = _table_property(model.PERSONS)
    skills = _table_property(model.SKILLS)
    projects = _table_property(model.PROJECTS)
    inbox_events = _table_property(model.INBOX_EVENTS)
    inbox_order_items = _table_property(model.INBOX_ORDER_ITEMS)
    inbox_records = _table_property(model.INBOX_RECORDS)


def open_tables(spark: SparkSession, folder: str, verify: bool = False) -> Tables:
    """Open the tables in a warehouse or a plain directory of ``<table>.parquet`` files."""
    return Tables.in_warehouse(
        Warehouse(spark, folder), Tables.in_folder(spark, folder, verify)
    )


def open_origin(spark: SparkSession, folder: str, origin: str) -> Tables:
    """Open a directory's ``stored`` tables or its ``legacy`` export, depending on ``origin``."""
    loaders = {"stored": open_tables, "legacy": Tables.in_legacy_export}
    if origin not in loaders:
        raise ValueError(
            f"unknown origin {origin!r}; choose one of {', '.join(loaders)}"
        )
    return loaders[origin](spark, folder)


def read_window(warehouse: Warehouse, table: str, window: DateWindow) -> DataFrame:
    """Read the orders in a date window, pruning partitions whose range doesn't overlap it."""
    ranges = warehouse.layout(table).ranges
    overlapping_partitions = [
        name
        for name, *bounds in ranges
        if window.overlaps(*map(datetime.fromisoformat, bounds))
    ]
    pruned_df = warehouse.read(table, overlapping_partitions if ranges else None)
    return pruned_df.filter(window.contains(col("created_at")))


def open_orders_in_window(
    spark: SparkSession, folder: str, window: DateWindow
) -> DataFrame:
    """Read a window's orders from a warehouse or plain directory, pruning where possible."""
    warehouse = Warehouse(spark, folder)
    if warehouse.has(model.ORDERS.name):
        return read_window(warehouse, model.ORDERS.name, window)
    return read_table(spark, folder, model.ORDERS).filter(
        window.contains(col("created_at"))
    )


def file_pattern(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the path or glob for a table's files in a warehouse or plain directory."""
    warehouse = Warehouse(spark, folder)
    if warehouse.has(table.name):
        return warehouse.file_pattern(table.name)
    return f"{folder}/{table.name}.parquet"
