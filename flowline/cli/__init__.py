"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from flowline.cli.options import add_command
from flowline.cli.services import SERVICES
from flowline.errors import EmptyInputError, ValidationError
from flowline.registry import JOBS
from flowline.session import build_session

log = logging.getLogger(__name__)

# Distinct from the exit codes for a crash (1) and a usage error (2) so schedulers can skip retries.
EXIT_REJECTED = 3
EXIT_EMPTY = 4

COMMANDS = {**JOBS, **SERVICES}


def build_parser(
    functions: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `functions`."""
    parser = argparse.ArgumentParser(
        prog="flowline",
        description="Batch and streaming pipelines for shop orders and sensor fleets.",
        epilog=f"Exit status {EXIT_REJECTED} means a rejected batch, {EXIT_EMPTY} an empty one.",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in functions.items():
        add_command(subparsers, name, function)
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] = COMMANDS
) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser(functions).parse_args(argv))
    function, master, save_path = (
        options.pop(name) for name in ("function", "master", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"flowline {function.__name__}", master)
    try:
        result = function(spark, **options)
    except ValidationError as error:
        log.error("%s", error)
        return EXIT_REJECTED
    except EmptyInputError as error:
        log.error("%s", error)
        return EXIT_EMPTY
    if isinstance(result, DataFrame):
        if save_path is None:
            result.show(truncate=40)
        else:
            result.write.parquet(save_path)
    return 0
