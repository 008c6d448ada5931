"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from cohortloom.sources.scratch import new_scratch_path

# Composite key that identifies a row without shuffling its text: the id, plus a hash of the text
# to distinguish rows that share an id.
ROW_KEY = ["id", "digest"]
ROW_KEY_SCHEMA = "id long, digest long"

MAX_BROADCAST_ROWS = 500_000

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key_columns() -> list[Column]:
    """Return the non-null ``ROW_KEY`` column expressions. A null id sorts last."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("digest"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's ``ROW_KEY``, non-null ``text`` and any ``extra_cols``."""
    return docs.select(*row_key_columns(), text_or_empty().alias("text"), *extra_cols)


def get_unused_column_name(df: DataFrame, name: str = "_result") -> str:
    """Return a column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, evaluating the struct once."""
    name = get_unused_column_name(df)
    with_struct = df.withColumn(name, struct)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]] = lambda result: {},
    how: str = "left",
) -> DataFrame:
    """Join ``results``, which has at most one row per ``ROW_KEY``, back to ``docs``.

    ``derive_columns`` receives a document's result as a struct (null if unmatched) and returns the
    columns to set. No other ``results`` column is output, so none can collide with ``docs``.
    """
    name, *keys = (
        get_unused_column_name(docs, f"_{field}") for field in ["result", *ROW_KEY]
    )
    result = col(name)
    # Precompute the join keys so that the text is pruned before the shuffle if nothing reads it.
    keyed = docs.withColumns(dict(zip(keys, row_key_columns())))
    join_condition = [col(key) == result[field] for key, field in zip(keys, ROW_KEY)]
    joined = keyed.join(results.select(F.struct("*").alias(name)), join_condition, how)
    return joined.withColumns(dict(derive_columns(result))).drop(name, *keys)


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``ROW_KEY`` in ``keys_df``, shuffling the texts only once."""
    count_col, *keys = (
        get_unused_column_name(docs, f"_{field}") for field in ["number", *ROW_KEY]
    )
    key_window = Window.partitionBy(*keys).orderBy(*keys)
    return (
        docs.withColumns(dict(zip(keys, row_key_columns())))
        .join(keys_df.select(*ROW_KEY).toDF(*keys), keys, "left_semi")
        .withColumn(count_col, F.count("*").over(key_window.rowsBetween(-1, 0)))
        .filter(col(count_col) == 1)
        .drop(count_col, *keys)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to shared scratch Parquet and read it back, so it survives executor loss.

    The upstream shuffle files are never read again, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has few enough rows. Expects narrow, materialized data."""
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer in ``[0, count)``. ``count`` must be positive."""
    return explode(sequence(lit(0), lit(count).cast("int") - 1))


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket in ``[0, num_buckets)``, deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
