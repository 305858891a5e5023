"""Shared CLI options and helpers for declaring subcommands."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from scoreyard.streaming.brokers import Broker, open_broker

Handler = Callable[[SparkSession, Namespace], None]


class Option(NamedTuple):
    """The arguments of one `ArgumentParser.add_argument` call."""

    flag: str
    settings: dict[str, Any]


class Command(NamedTuple):
    """A subcommand whose help text shows the handler's docstring, the options and the `epilog`."""

    name: str
    run: Handler
    options: Sequence[Option]
    epilog: str


def command(*options: Option, epilog: str = "") -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler and its options in a subcommand of the same name."""
    return lambda handler: Command(
        handler.__name__.replace("_", "-"), handler, options, epilog
    )


def kind(choices: Iterable[str], help_text: str, **kwargs: Any) -> Option:
    """Define the positional `kind` argument, which selects what a command operates on."""
    return Option("kind", {"choices": list(choices), "help": help_text, **kwargs})


def required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required command-line flag."""
    return Option(flag, {"required": True, "help": help_text, **kwargs})


def optional_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an optional command-line flag."""
    return Option(flag, {"help": help_text, **kwargs})


def key_value_option(flag: str, help_text: str) -> Option:
    """Define an optional, repeatable flag that takes a `NAME=VALUE` pair."""
    return optional_option(
        flag, help_text, action="append", default=[], type=_pair, metavar="NAME=VALUE"
    )


def create_broker(args: Namespace, address: str) -> Broker:
    """Create a `Broker` for `address` with the command's consumer group and broker options."""
    return open_broker(address, getattr(args, "group", None), dict(args.broker_option))


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


INPUT = required_option("--input", "file, folder or glob to read")
HISTORY = required_option(
    "--history", "table from `load`, or Parquet with the same columns"
)
MODEL = required_option(
    "--model", "the model's slot: a folder with a version for each save"
)
TABLE = required_option("--table", "folder of the table")
OUTPUT = required_option(
    "--output", "folder for the parsed and the quarantined records"
)
TOPIC = required_option("--topic", "name of the topic")
LIMIT = optional_option("--limit", "number of rows to print", type=int, default=20)
BROKER = (
    required_option("--broker", "kafka://HOST:PORT,... or the folder of a message log"),
    key_value_option(
        "--broker-option", "an option for Spark's Kafka connector or file stream source"
    ),
)
OUTPUT_BROKER = required_option(
    "--output-broker", "where results go, written like --broker"
)
OUTPUT_TOPIC = required_option(
    "--output-topic", "topic for results; dead letters go to <topic>.rejected"
)
