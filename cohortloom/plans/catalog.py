"""Discover named queries and load the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from cohortloom.plans import (
    campaigns,
    cohorts,
    customers,
    loading,
    orders,
    profiles,
    quality,
    referrals,
    streams,
)

QUERY_MODULES = (
    cohorts,
    orders,
    customers,
    campaigns,
    referrals,
    profiles,
    quality,
    loading,
    streams,
)

_SQL_DIR = files("cohortloom.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query_name: str) -> str | None:
    """Return a query's unoptimized DuckDB reference SQL, or None if it has no SQL equivalent."""
    sql_path = _SQL_DIR / f"{query_name}.sql"
    return (
        prepend_shared_sql(sql_path.read_text("utf-8")) if sql_path.is_file() else None
    )


def prepend_shared_sql(statement: str) -> str:
    """Prepend the shared subqueries listed in a statement's ``-- uses:`` comments as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            subquery = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
            collect_dependencies(subquery)
            ctes[name] = subquery

    collect_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
