"""The `scoreyard` CLI, with a subcommand for each job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from scoreyard.cli import batch, lookups, streams
from scoreyard.models import ModelError
from scoreyard.operators.preparation import SchemaMismatch
from scoreyard.session import build_session
from scoreyard.streaming.subscriptions import CheckpointMismatchError
from scoreyard.training.examples import NoTrainingRowsError

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *lookups.COMMANDS)

# Errors caused by invalid input. Their messages are self-explanatory, so no traceback is logged.
_INPUT_ERRORS = (
    AnalysisException,
    CheckpointMismatchError,
    FileNotFoundError,
    ModelError,
    NoTrainingRowsError,
    SchemaMismatch,
)
_EXIT_INTERRUPTED = 130

logger = logging.getLogger("scoreyard")


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        "scoreyard", description="Train models and serve them with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            epilog=command.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(f"scoreyard {args.command}"), args)
    except _INPUT_ERRORS as error:
        logger.error("%s", error)
        return 1
    except KeyboardInterrupt:
        return _EXIT_INTERRUPTED
    return 0
