"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortloom import model
from cohortloom.model import Table

INPUT_TABLES = (
    *model.STORED_TABLES,
    model.INBOX_EVENTS,
    model.INBOX_ORDER_ITEMS,
    model.INBOX_RECORDS,
    model.LEGACY_ROWS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FROM_TEXT = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
_DUCKDB_TO_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema order. Dates, timestamps and decimals may be strings."""
    rows = list(rows)
    columns = {}
    for position, field in enumerate(table.fields):
        values = [row[position] for row in rows]
        if field.type.startswith("decimal"):
            arrow_type = pa.decimal128(*map(int, field.type[8:-1].split(",")))
            values = [None if value is None else Decimal(value) for value in values]
        else:
            arrow_type = _ARROW_TYPES[field.type]
            parse = _FROM_TEXT.get(field.type, str)
            values = [
                parse(value) if isinstance(value, str) else value for value in values
            ]
        columns[field.name] = pa.array(values, arrow_type)
    return pa.table(columns)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = rows_by_table.pop(table.name, [])
        pq.write_table(to_arrow_table(table, rows), folder / f"{table.name}.parquet")
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def read_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table.name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving the DataFrame's row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(column_type).lower() for column_type in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                (_DUCKDB_TO_SPARK_TYPES.get(t, t) for t in duckdb_types),
            )
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
