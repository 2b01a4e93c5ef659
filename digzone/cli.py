"""Command-line interface: ``python -m digzone JOB TABLES --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from typing import get_args, get_type_hints
from urllib.parse import parse_qsl

from digzone.jobs import JOBS
from digzone.session import build_session
from digzone.settings import Settings
from digzone.sources.catalog import JdbcTable, Locations
from digzone.sources.snapshots import SnapshotTable
from digzone.streaming.runner import StreamOptions

# Read credentials from environment variables to keep them out of process listings.
JDBC_ENV_VARS = {"user": "DIGZONE_JDBC_USER", "password": "DIGZONE_JDBC_PASSWORD"}

PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and publish its result to ``--output``, or show the first rows if that is unset."""
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("digzone").setLevel(logging.INFO)
    args = vars(_build_parser().parse_args(argv))
    job = JOBS[args["job"]]
    output = args.get("output")
    args["source"] = Locations(args["tables"], dict(args.get("table", [])))
    args["settings"], args["options"] = _build_dataclass(
        Settings, args
    ), _build_dataclass(StreamOptions, args)

    spark = build_session(args.get("master"))
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark, **{name: value for name, value in args.items() if name in job_params}
    )
    if not output:
        result_df.show(truncate=40)
    elif "output" not in job_params:
        SnapshotTable(spark, output).replace(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="digzone")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        command.add_argument(
            "tables", help="the folder that holds each table as NAME.parquet"
        )
        command.add_argument("--output", help="the folder to publish the result in")
        command.add_argument(
            "--master", help="the Spark master, if not run by spark-submit"
        )
        command.add_argument(
            "--table",
            action="append",
            type=_parse_location,
            metavar="NAME=LOCATION",
            help="read a table from another path, or from a database as JDBC_URL#TABLE; options of"
            " Spark's JDBC source may follow, as in"
            " ?partitionColumn=id&lowerBound=0&upperBound=9000&numPartitions=8",
        )
        _add_options(command.add_argument_group("settings"), Settings)
        _add_options(command, job)
        if "options" in inspect.signature(job).parameters:
            _add_options(command.add_argument_group("stream options"), StreamOptions)
    return parser


def _add_options(group, target: Callable) -> None:
    """Add a CLI option for each job parameter or dataclass field whose type is in ``PARSERS``."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        arg_type, *_ = get_args(hints[name]) or [hints[name]]
        if arg_type in PARSERS and name not in ("source", "output"):
            help_text = (
                None if parameter.default is None else f"default: {parameter.default}"
            )
            group.add_argument(
                f"--{name.replace('_', '-')}", type=PARSERS[arg_type], help=help_text
            )


def _build_dataclass(cls: type, args: dict):
    return cls(
        **{field.name: args[field.name] for field in fields(cls) if field.name in args}
    )


def _parse_location(text: str) -> tuple[str, str | JdbcTable]:
    name, _, location = text.partition("=")
    url, _, table = location.rpartition("#")
    if not location or location.startswith("jdbc:") and not url:
        raise argparse.ArgumentTypeError("expected NAME=PATH or NAME=JDBC_URL#TABLE")
    if not location.startswith("jdbc:"):
        return name, location
    credentials = {
        key: os.environ[var] for key, var in JDBC_ENV_VARS.items() if var in os.environ
    }
    table, _, options = table.partition("?")
    return name, JdbcTable(
        url, table, dict(parse_qsl(options, strict_parsing=True)) | credentials
    )
