"""Command-line interface with one subcommand per public function in :mod:`martwright.commands`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from martwright import commands
from martwright.catalog import QUERIES, get_public_functions
from martwright.reporting import log
from martwright.session import build_session
from martwright.sinks.audits import CheckError
from martwright.sinks.table import MissingTableError
from martwright.sinks.warehouse import Warehouse

# Maps a parameter's type annotation to its argparse settings.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "list[str]": {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a required check fails or a table is missing."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is _list_queries:
        return command()

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(), options.pop("warehouse"), options.pop("buckets")
    )
    try:
        command(warehouse, **options)
    except (CheckError, MissingTableError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    list_parser = subparsers.add_parser(
        "list-queries", help="Name and describe every query."
    )
    list_parser.set_defaults(command=_list_queries)
    for name, command in get_public_functions(commands).items():
        doc = inspect.getdoc(command)
        summary = doc.partition("\n")[0]
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=doc
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument(
        "--buckets", type=int, help="partitions of new tables updated by key"
    )
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=None if required else f"default: {parameter.default}",
            **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
        )


def _list_queries() -> int:
    for name, query in sorted(QUERIES.items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0
