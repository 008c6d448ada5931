"""Command-line interface to list or run named queries, run SQL, and maintain a warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from cohortloom import sql_interface
from cohortloom.plans import catalog
from cohortloom.session import build_session
from cohortloom.sources.warehouse import ConcurrentWrite, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input or a write conflict, print the error and exit with 1."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortloom").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, ConcurrentWrite) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )

    query_parsers = subparsers.add_parser(
        "run", help="run a named query"
    ).add_subparsers(required=True, metavar="QUERY")
    for name, query in catalog.get_named_queries().items():
        _add_query_arguments(
            query_parsers.add_parser(name, description=inspect.getdoc(query)), query
        )

    sql_parser = subparsers.add_parser(
        "sql", help="run Spark SQL over tables and named queries"
    )
    _add_io_arguments(sql_parser)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--using",
        nargs="+",
        default=[],
        choices=catalog.get_named_queries(),
        metavar="QUERY",
        help="named queries that the statement reads as views",
    )
    sql_parser.set_defaults(command=_run_sql)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a warehouse table into one folder"
    )
    compact_parser.add_argument("warehouse")
    compact_parser.add_argument("table")
    compact_parser.set_defaults(command=_compact)

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders a warehouse no longer needs"
    )
    unused_parser.add_argument("warehouse")
    unused_parser.set_defaults(command=_list_unused_folders)
    return parser


def _add_io_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir", help="a folder of <table>.parquet, or a warehouse")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result here; PATH must be new"
    )
    parser.add_argument("--format", default="parquet", help="the format for --save")
    parser.add_argument(
        "--rows", type=int, default=20, help="the rows to print without --save"
    )


def _add_query_arguments(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Expose each optional query parameter as a CLI option of the same name."""
    _add_io_arguments(parser)
    type_hints = typing.get_type_hints(query)
    for name, parameter in _get_optional_parameters(query).items():
        default = json.dumps(parameter.default, default=_json_default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_get_option_parser(type_hints[name]),
            default=parameter.default,
            help=f"default: {default}",
        )
    parser.set_defaults(command=_run_query, query=query)


def _get_optional_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _json_default(value: object) -> object:
    return dict(value) if isinstance(value, Mapping) else str(value)


def _get_option_parser(target_type: type) -> Callable[[str], object]:
    """Return an argparse converter that parses collections as JSON and dates and times as ISO."""

    def value(text: str) -> object:
        is_collection = typing.get_origin(target_type) in (Sequence, Mapping)
        return _convert_value(json.loads(text) if is_collection else text, target_type)

    return value


def _convert_value(raw: object, target_type: type) -> object:
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if origin is UnionType:
        return _convert_value(
            raw, next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Sequence and isinstance(raw, list):
        return [_convert_value(item, type_args[0]) for item in raw]
    if origin is Mapping and isinstance(raw, dict):
        return {key: _convert_value(item, type_args[1]) for key, item in raw.items()}
    if origin is not None:
        raise ValueError(
            f"expected a JSON {'array' if origin is Sequence else 'object'}"
        )
    return (
        target_type.fromisoformat(raw)
        if target_type in (date, datetime)
        else target_type(raw)
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog.get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    parameters = {
        name: getattr(options, name) for name in _get_optional_parameters(options.query)
    }
    _output_result(
        options.query(build_session(), options.data_dir, **parameters), options
    )


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session()
    queries = catalog.get_named_queries()
    sql_interface.register(spark, options.data_dir)
    for name in options.using:
        queries[name](spark, options.data_dir).createOrReplaceTempView(name)
    _output_result(spark.sql(options.statement), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.format(options.format).option("header", True).save(options.save)
    else:
        result.show(options.rows, truncate=60)


def _compact(options: argparse.Namespace) -> None:
    Warehouse(build_session(), options.warehouse).compact(options.table)


def _list_unused_folders(options: argparse.Namespace) -> None:
    for folder in Warehouse(build_session(), options.warehouse).unused_folders():
        print(folder)
