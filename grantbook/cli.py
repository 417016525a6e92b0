"""Command-line interface for running a query or job by name, or SQL against a catalog."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from grantbook import session
from grantbook.jobs import (
    archive,
    direct,
    feed,
    journal,
    reporting,
    snapshot,
    upkeep,
    workflows,
)
from grantbook.operators.changes import queries as changes
from grantbook.operators.integrity import queries as integrity
from grantbook.operators.learning import queries as learning
from grantbook.operators.lookups import queries as lookups
from grantbook.operators.networks import queries as networks
from grantbook.operators.reports import queries as reports
from grantbook.operators.reports.views import register_views
from grantbook.operators.reviews import queries as reviews
from grantbook.sources.catalog import Catalog
from grantbook.streaming import audit, comments, grants, settings

_MODULES = (
    *(reports, lookups, integrity, changes, reviews, networks, learning),
    *(snapshot, reporting, workflows, journal, direct, upkeep, feed, archive),
    *(grants, settings, comments, audit),
)

_CONVERTERS = {"int": int, "datetime": datetime.fromisoformat}

Commands = Mapping[str, Callable[..., DataFrame]]


def discover_entry_points(*modules: ModuleType) -> Commands:
    """Find public functions in ``modules`` whose first parameters are ``spark`` and ``folder``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


ENTRY_POINTS = discover_entry_points(*_MODULES)


def sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run a SQL statement against the catalog's tables, views and lookup functions."""
    register_views(Catalog.open(spark, folder))
    return spark.sql(statement)


def build_parser(functions: Commands | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, deriving arguments from its signature."""
    parser = argparse.ArgumentParser(prog="grantbook", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in (functions or {**ENTRY_POINTS, "sql": sql}).items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            converter = _CONVERTERS.get(
                parameter.annotation.removesuffix(" | None"), str
            )
            if parameter.default is inspect.Parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option, type=converter, default=parameter.default
                )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None, functions: Commands | None = None) -> None:
    args = vars(build_parser(functions).parse_args(argv))
    function, save_path, num_rows = (
        args.pop(name) for name in ("function", "save", "show")
    )
    spark = (
        SparkSession.getActiveSession()
        or session.create_session_builder(function.__name__).getOrCreate()
    )
    result = function(spark, **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
