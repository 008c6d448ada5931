"""Row-level filtering of the event log to a single customer.

The filter is pushed down to the Parquet scan. It prevents applications from showing the wrong
rows, but is not a security boundary against anyone with direct read access to the files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

SCOPED_VIEW = "scoped_events"
VISIBLE_COLUMNS = ("id", "happened_at", "payload")

# The shared guest account, and the scopes a run uses to exercise the scoped view.
GUEST_SCOPE = "1"
CHECKED_SCOPES = (None, GUEST_SCOPE, "123", None)

_SCOPE_VARIABLE = "current_customer_id"


class InvalidScopeError(ValueError):
    """Raised when the customer scope is missing or is not a 64-bit integer."""


def parse_scope(scope: str | None) -> int:
    """Parse a scope string into a customer id."""
    digits = "" if scope is None else str(scope).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", digits) or not -(2**63) <= int(digits) < 2**63:
        raise InvalidScopeError(f"the scope must be a customer id, not {scope!r}")
    return int(digits)


def events_for_customer(events: DataFrame, scope: str | None) -> DataFrame:
    """Return the events of the customer in ``scope``. Raises if the scope is missing or invalid."""
    return events.filter(col("customer_id") == parse_scope(scope)).select(
        *VISIBLE_COLUMNS
    )


def create_scoped_view(
    spark: SparkSession, events_path: str, name: str = SCOPED_VIEW
) -> None:
    """Create a temporary view of the events of the customer last selected with ``set_scope``.

    The view reads the Parquet files at ``events_path`` directly, so the unfiltered log is never
    registered in the catalog. The scope is a SQL session variable that is initially unset. A
    DataFrame keeps the scope it was created with, so query the view again after changing it.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain view name")
    try:
        spark.sql(f"DECLARE VARIABLE {_SCOPE_VARIABLE} BIGINT")
    except AnalysisException as error:
        if error.getCondition() != "VARIABLE_ALREADY_EXISTS":
            raise
    spark.sql(f"""CREATE OR REPLACE TEMPORARY VIEW {name} AS
            SELECT {", ".join(VISIBLE_COLUMNS)} FROM parquet.`{events_path.replace("`", "``")}`
            WHERE customer_id = session.{_SCOPE_VARIABLE}""")


def set_scope(spark: SparkSession, scope: str | None) -> None:
    """Set the session's customer scope. None clears it, so the view returns no rows."""
    customer_id = "NULL" if scope is None else parse_scope(scope)
    spark.sql(f"SET VARIABLE {_SCOPE_VARIABLE} = {customer_id}")


def read_for_each_scope(
    spark: SparkSession, events_path: str, scopes: Sequence[str | None] = CHECKED_SCOPES
) -> DataFrame:
    """Read the scoped view once per scope and union the results, with a 1-based ``read_no``."""
    create_scoped_view(spark, events_path)
    result_df = None
    for read_no, scope in enumerate(scopes, start=1):
        set_scope(spark, scope)
        scoped_df = spark.table(SCOPED_VIEW).select(lit(read_no).alias("read_no"), "*")
        result_df = scoped_df if result_df is None else result_df.unionByName(scoped_df)
    return result_df
