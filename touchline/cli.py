"""Command-line interface: ``touchline JOB --data DIR [--out DIR] [options]``.

Each job function is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from touchline.errors import TouchlineError
from touchline.jobs import JOBS
from touchline.plans import audits, publishing
from touchline.reporting import log
from touchline.session import build_session

EXIT_BLOCKED = 1
EXIT_UNUSABLE = 2

# Per-job predicates that check whether the result blocks publishing the season.
_IS_BLOCKED: dict[Callable, Callable[[DataFrame], bool]] = {
    audits.quality_gate: lambda df: bool(audits.report_blocking_failures(df)),
    publishing.refresh_and_publish: lambda df: not df.filter(
        "status = 'failed'"
    ).isEmpty(),
    publishing.repair_and_publish: lambda df: df.filter("published").isEmpty(),
}


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON if possible and keeping it as a string otherwise."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_option_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        p
        for p in parameters
        if p.kind is p.KEYWORD_ONLY or dataclasses.is_dataclass(function)
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for option in _get_option_parameters(function):
        flag = "--" + option.name.replace("_", "-")
        option_type = option.annotation
        if isinstance(option_type, UnionType):
            (option_type,) = set(get_args(option_type)) - {NoneType}
        if dataclasses.is_dataclass(option_type):
            _add_options(parser, option_type)
        elif option_type is bool:
            parser.add_argument(flag, action="store_true")
        elif get_origin(option_type) is Sequence:
            parser.add_argument(
                flag, nargs="+", default=option.default, help="default: %(default)s"
            )
        elif get_origin(option_type) is Mapping:
            parser.add_argument(
                flag, nargs="+", type=_parse_setting, default=[], metavar="NAME=VALUE"
            )
        elif option.default is option.empty:
            parser.add_argument(flag, type=option_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=option_type,
                default=option.default,
                help="default: %(default)s",
            )


def _get_option_values(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    return {
        option.name: (
            option.annotation(**_get_option_values(option.annotation, args))
            if dataclasses.is_dataclass(option.annotation)
            else getattr(args, option.name)
        )
        for option in _get_option_parameters(function)
    }


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="the store to read"
    )
    if "out_dir" in inspect.signature(job).parameters:
        parser.add_argument(
            "--out",
            required=True,
            metavar="DIR",
            help="the store to write, which may be the same",
        )
    parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the result to this new Parquet folder instead",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=40,
        help="rows of the result to print (default: %(default)s)",
    )
    parser.add_argument(
        "--master", help="Spark master, if it is not set by spark-submit"
    )
    _add_options(parser, job)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football scouting analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 1 if a blocking quality rule fails, 2 if an input or setting is invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = JOBS[args.job]
    store_dirs = [args.data, args.out] if "out" in args else [args.data]
    try:
        result = job(
            build_session(args.master), *store_dirs, **_get_option_values(job, args)
        )
    except TouchlineError as error:
        log.error("%s", error)
        return EXIT_UNUSABLE
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    return EXIT_BLOCKED if job in _IS_BLOCKED and _IS_BLOCKED[job](result) else 0
