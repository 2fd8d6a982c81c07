"""Command-line interface with one subcommand per query and options derived from its signature."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

import lendscope
from lendscope.catalog import QueryFunction, discover_queries
from lendscope.session import build_session

OPTION_HELP = {
    "output_dir": "folder for the job's tables; name it again to resume or update them",
    "csv_dir": "read the delivered CSV files from this folder instead of their table of lines",
    "labels": "a JSON object from names to their short labels",
    "states": "use only the loans of these states",
}

# How to parse an option, by parameter type. Unlisted types are parsed as strings.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    Mapping: {"type": json.loads},
    Sequence: {"nargs": "*"},
}


def build_parser(
    queries: Mapping[str, QueryFunction], package: ModuleType
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        package.__name__, description=package.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), query
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, QueryFunction] | None = None,
    package: ModuleType = lendscope,
) -> None:
    """Run one of ``queries`` (the loan queries by default) and show or save its result."""
    options = vars(
        build_parser(queries or discover_queries(), package).parse_args(argv)
    )
    query, output_path, num_rows = (
        options.pop(name) for name in ("query", "save", "show")
    )
    result_df = query(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _add_arguments(parser: argparse.ArgumentParser, query: QueryFunction) -> None:
    parser.set_defaults(query=query)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    for name, parameter in inspect.signature(query).parameters.items():
        default = parameter.default
        if default is not inspect.Parameter.empty:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help=OPTION_HELP.get(name, "default: %(default)s"),
                **_get_argparse_kwargs(parameter.annotation),
            )


def _get_argparse_kwargs(annotation: object) -> Mapping[str, object]:
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    return ARGPARSE_KWARGS_BY_TYPE.get(get_origin(annotation) or annotation, {})
