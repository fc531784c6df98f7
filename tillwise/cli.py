"""Command-line interface. Each job and report is a subcommand with options generated from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import TillwiseError
from tillwise.plans import (
    directory,
    end_to_end,
    exploration,
    features,
    history,
    ingest,
    lifecycle,
    migrations,
    modelling,
    monitoring,
    personas,
    quality,
    refresh,
    replay,
    targeting,
    value,
)
from tillwise.session import build_session
from tillwise.sources.models import get_model_paths
from tillwise.sources.storage import own_staging
from tillwise.sources.tables import Inputs, export_csv, write_table
from tillwise.streaming import contacts, counts, health, intake, profiles

Commands = Mapping[str, Callable[..., DataFrame]]

PREPARATION_MODULES = (ingest, quality, features, refresh, history)
MODEL_MODULES = (modelling, lifecycle, monitoring)
ANALYSIS_MODULES = (
    exploration,
    personas,
    replay,
    migrations,
    directory,
    targeting,
    value,
    end_to_end,
)
STREAMING_MODULES = (intake, profiles, contacts, counts, health)
COMMANDS: Commands = {
    name: getattr(module, name)
    for module in (
        *PREPARATION_MODULES,
        *MODEL_MODULES,
        *ANALYSIS_MODULES,
        *STREAMING_MODULES,
    )
    for name in module.__all__
}
# Commands that operate on another command's published output instead of the input tables.
LOOKUP_COMMANDS = frozenset(
    {
        "look_up_card",
        "look_up_deliveries",
        "look_up_directory",
        "look_up_monthly_totals",
        "look_up_retention",
        "withdraw_delivery",
    }
)


def main(argv: Sequence[str] | None = None, commands: Commands = COMMANDS) -> int:
    """Run a command and return its exit code: 1 for invalid input or a failed audit, otherwise 0."""
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with own_staging(spark):
            result_df = _run_command(spark, commands[args.command], args)
            if args.export_csv:
                export_csv(result_df, args.export_csv, args.command)
            if args.show:
                result_df.show(args.show, truncate=40)
            return int("all_ok" in result_df.columns and not result_df.first().all_ok)
    except TillwiseError as error:
        print(f"tillwise {args.command}: {error}", file=sys.stderr)
        return 1


def build_parser(commands: Commands = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job or report."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Segmentation analytics for loyalty-card data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the folder of input tables"
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="NAME=PATH",
            help="read this input table from another path; may be repeated",
        )
        subparser.add_argument(
            "--model",
            metavar="FOLDER",
            help="a saved model to use instead of the one in --data",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="where to publish; without it, results are only shown",
        )
        subparser.add_argument(
            "--export-csv", metavar="FOLDER", help="also write the result there as CSV"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="the Spark master, when not run through spark-submit"
        )
        for parameter in _get_command_parameters(command):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _run_command(
    spark: SparkSession, command: Callable[..., DataFrame], args: argparse.Namespace
) -> DataFrame:
    options = {
        parameter.name: _get_option_value(parameter, args)
        for parameter in _get_command_parameters(command)
    }
    source = Inputs(
        args.data,
        (get_model_paths(args.model) if args.model else {}) | dict(args.table),
    )
    if "output_dir" in inspect.signature(command).parameters:
        return command(spark, source, output_dir=args.output, **options)
    report_df = command(spark, source, **options)
    return (
        write_table(report_df, args.output, args.command) if args.output else report_df
    )


def _get_command_parameters(
    command: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    parameters = inspect.signature(command).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "source", "output_dir")
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    option_type = (get_args(annotation) or (annotation,))[0]
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(option_type) is Mapping:
        parser.add_argument(
            flag, type=_parse_key_value, nargs="*", metavar="NAME=VALUE"
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=option_type, required=True)
    else:
        parser.add_argument(
            flag,
            type=date.fromisoformat if option_type is date else option_type,
            nargs="*" if get_origin(annotation) is tuple else None,
            default=default,
            help="default: %(default)s",
        )


def _get_option_value(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    """Return a parameter's parsed value, rebuilding a settings dataclass from its per-field options."""

    def get_arg(name: str) -> Any:
        arg = getattr(args, name)
        if not isinstance(arg, list):
            return arg
        return dict(arg) if arg and isinstance(arg[0], tuple) else tuple(arg)

    if is_dataclass(parameter.default):
        return type(parameter.default)(
            *(get_arg(field.name) for field in fields(parameter.default))
        )
    return get_arg(parameter.name)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, raw_value = text.partition("=")
    if not raw_value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, raw_value
