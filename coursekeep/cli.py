"""Command-line interface: one subcommand per job, plus data lake maintenance commands."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from coursekeep.jobs import discover_jobs
from coursekeep.session import build_session
from coursekeep.sources.lake import Lake

_ARG_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark_conf = dict(option.split("=", 1) for option in args.conf)
    args.run(build_session(args.master, spark_conf), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coursekeep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        command.set_defaults(run=handler)
        return command

    for name, job in sorted(discover_jobs().items()):
        _add_job_arguments(add_command(name, partial(_run_job, job), job.__doc__), job)
    for name, handler in {
        "show": _show_tables,
        "folders": _list_table_folders,
        "unused": _list_unused_folders,
    }.items():
        command = add_command(name, handler, handler.__doc__)
        command.add_argument("lake")
        if handler is not _list_unused_folders:
            command.add_argument(
                "tables", nargs="*", help="all tables if none is named"
            )
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_job_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    """Add the common job arguments and an option for each keyword-only parameter of the job."""
    command.add_argument(
        "input_dir", help="the folder that holds TABLE.parquet for each table"
    )
    command.add_argument(
        "--lake", required=True, help="the folder that jobs keep current"
    )
    command.add_argument("--out", help="a new folder for the result as Parquet")
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        option_type = option.annotation
        if isinstance(option_type, UnionType):
            (option_type,) = set(get_args(option_type)) - {NoneType}
        if option_type is bool:
            command.add_argument(flag, action="store_true")
        elif get_origin(option_type) is Sequence:
            command.add_argument(
                flag, nargs="+", type=_ARG_PARSERS[get_args(option_type)[0]]
            )
        else:
            default = datetime.now(UTC) if option.name == "now" else option.default
            required = default is option.empty
            command.add_argument(
                flag, type=_ARG_PARSERS[option_type], default=default, required=required
            )


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, given: argparse.Namespace
) -> None:
    options = {
        option.name: getattr(given, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, given.input_dir, given.lake, **options)
    if given.out:
        result_df.write.parquet(given.out)
    else:
        result_df.show(given.rows, truncate=80)


def _show_tables(spark: SparkSession, given: argparse.Namespace) -> None:
    """Print the first rows of a lake's tables."""
    lake = Lake(spark, given.lake)
    for name in given.tables or lake.table_names:
        print(name)
        lake.read(name).drop("raw_payload").show(given.rows, truncate=80)


def _list_table_folders(spark: SparkSession, given: argparse.Namespace) -> None:
    """List the data folders of a lake's tables so that other engines can read them."""
    lake = Lake(spark, given.lake)
    for name in given.tables or lake.table_names:
        for folder in lake.folders(name):
            print(folder)


def _list_unused_folders(spark: SparkSession, given: argparse.Namespace) -> None:
    """List lake folders that no table references; they can be deleted when no job is running."""
    for folder in Lake(spark, given.lake).unused_folders():
        print(folder)
