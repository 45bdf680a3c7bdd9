"""Command-line interface with one subcommand per function registered in ``brewline.commands``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from brewline.commands import COMMANDS, is_stage_path
from brewline.operators.messages import SCHEMA_IDS_SETTING
from brewline.session import get_spark_session
from brewline.sources.serving import restore_orders_table
from brewline.sources.workspace import temporary_results


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Required command parameters become positional arguments and the rest become options."""
    parser = argparse.ArgumentParser(
        prog="brewline", description="Order data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        summary = doc.split("\n")[0]
        _add_arguments(
            subparsers.add_parser(
                _to_kebab_case(command.__name__), help=summary, description=doc
            ),
            command,
        )
    return parser


def run(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = get_spark_session()
    if schema_ids := arguments.pop("schema_id"):
        spark.conf.set(SCHEMA_IDS_SETTING, ",".join(map(str, schema_ids)))
    if "table" in arguments and not is_stage_path(arguments["table"]):
        restore_orders_table(spark, arguments["table"])
    with temporary_results(spark):
        command(spark, **arguments)


def main() -> None:
    """Configure logging and run the CLI."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("brewline").setLevel(logging.INFO)
    run()


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    parser.set_defaults(command=command)
    parser.add_argument(
        "--schema-id",
        type=int,
        action="append",
        help="the order schema's id; repeat to accept more",
    )
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        option = f"--{_to_kebab_case(parameter.name)}"
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
