"""Command-line interface. Arguments and help text are generated from the functions in ``commands``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from threadloom.commands import COMMANDS
from threadloom.session import build_session
from threadloom.sources.scratch import scratch_scope
from threadloom.sources.tables import prepare_output_paths, write_table

_SHOWN_ROWS = 50

# Commands that declare a parameter with this name receive a SparkSession.
_SESSION = "spark"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate results."""
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    save_as = arguments.pop("save_as", None)
    if _SESSION not in inspect.signature(run).parameters:
        run(**arguments)
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("threadloom").setLevel(logging.INFO)

    spark = build_session()
    with scratch_scope(spark):
        if save_as:
            prepare_output_paths(spark, save_as)
            write_table(run(spark, **arguments), save_as)
        elif (result := run(spark, **arguments)) is not None:
            result.show(_SHOWN_ROWS, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "threadloom", description="Spark jobs for archives of forum comments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for run in COMMANDS:
        docstring = inspect.getdoc(run)
        name = run.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            run,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, run: Callable) -> None:
    """Add a command's required parameters as positional arguments and those with defaults as options."""
    signature = inspect.signature(run)
    for parameter in signature.parameters.values():
        if parameter.name == _SESSION:
            continue
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            is_list = typing.get_origin(parameter.annotation) is list
            parser.add_argument(
                parameter.name, type=arg_type, nargs="+" if is_list else None
            )
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option, type=arg_type, default=parameter.default, help=help_text
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-as",
            metavar="PATH",
            help="store the whole result instead of showing its start",
        )
    parser.set_defaults(run=run)
