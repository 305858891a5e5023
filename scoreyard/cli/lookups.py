"""Commands for inspecting a table or topic, even while a stream is writing to it."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from scoreyard.cli.options import (
    BROKER,
    LIMIT,
    OUTPUT_BROKER,
    OUTPUT_TOPIC,
    TABLE,
    TOPIC,
    create_broker,
    command,
    kind,
    optional_option,
    key_value_option,
    required_option,
)
from scoreyard.jobs import energy, patients, reviews, trips
from scoreyard.layouts import TRIP
from scoreyard.operators.lookup import limit_by_key, filter_matching_rows
from scoreyard.plans.catalogue import PLANS
from scoreyard.reports.topics import audit_delivery
from scoreyard.storage.tables import read_table, write_table
from scoreyard.streaming.live_tables import read_outcome, read_totals
from scoreyard.streaming.moving_centres import read_assignments
from scoreyard.streaming.serving import REJECTED_SUFFIX

_READERS = {
    "table": read_table,
    "zoned-trips": read_outcome,
    "rejected-trips": partial(read_outcome, outcome="rejected"),
    "predictions": read_outcome,
    "followed-trips": partial(read_assignments, layout=TRIP),
    "hourly-counts": partial(read_totals, key=trips.HOURLY_COUNTS_KEY),
    "positive-rates": partial(read_totals, key=patients.POSITIVE_RATES_KEY),
    "site-forecasts": lambda spark, path: energy.forecast_table(spark, path).read(),
    "daily-errors": partial(read_totals, key=energy.DAILY_ERRORS_KEY),
    "scored-days": energy.read_scored_days,
    "reviews": lambda spark, path: reviews.review_table(spark, path).read(),
    "rejected-reviews": lambda spark, path: reviews.rejected_reviews_table(
        spark, path
    ).read(),
}
_REVIEW_REPORTS = {
    "by-product": reviews.sentiment_by_product,
    "by-stars": reviews.sentiment_by_stars,
}
_CELL_WIDTH = 120


@command(
    kind(_READERS, "what the table holds; `table` for one from a batch job"),
    TABLE,
    LIMIT,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Preview the rows of a table."""
    _READERS[args.kind](spark, args.table).show(args.limit, _CELL_WIDTH)


@command(*BROKER, TOPIC, LIMIT)
def peek(spark: SparkSession, args: Namespace) -> None:
    """Preview the messages in a topic."""
    messages = create_broker(args, args.broker).read(spark, [args.topic])
    decoded = messages.select(
        "partition_no", "msg_offset", col("payload").cast("string")
    )
    decoded.show(args.limit, truncate=False)


@command(
    TABLE,
    key_value_option("--equal", "a column and the value that it must have"),
    key_value_option("--like", "a column and the SQL LIKE pattern that it must match"),
    optional_option("--fields", "the columns to print", nargs="+", default=["*"]),
    optional_option("--limit", "number of reviews to print", type=int, default=5),
)
def find_reviews(spark: SparkSession, args: Namespace) -> None:
    """Print the first matching reviews in the review table, ordered by key."""
    table = reviews.review_table(spark, args.table).read()
    matches = filter_matching_rows(table, dict(args.equal), dict(args.like))
    first_matches = limit_by_key(matches, "review_key", args.limit).orderBy(
        "review_key"
    )
    first_matches.select(*args.fields).show(args.limit, _CELL_WIDTH)


@command(kind(_REVIEW_REPORTS, "how to group the reviews"), TABLE, LIMIT)
def report_reviews(spark: SparkSession, args: Namespace) -> None:
    """Print a sentiment summary for the largest groups in the review table."""
    report = _REVIEW_REPORTS[args.kind](reviews.review_table(spark, args.table).read())
    report.orderBy(desc("n_reviews")).show(args.limit, _CELL_WIDTH)


@command(*BROKER, TOPIC, OUTPUT_BROKER, OUTPUT_TOPIC, LIMIT)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Print how many of a topic's messages were scored, rejected, missed or duplicated."""
    received = create_broker(args, args.broker).read(spark, [args.topic])
    output_topics = [args.output_topic, args.output_topic + REJECTED_SUFFIX]
    published = create_broker(args, args.output_broker).read(spark, output_topics)
    audit_delivery(received, published).orderBy(desc("n_missing")).show(args.limit)


@command(
    kind(PLANS, "one of the plans below", metavar="PLAN"),
    required_option("--tables", "folder with the stored tables and released models"),
    optional_option("--table", "folder to store the result in"),
    LIMIT,
    epilog="\n".join(f"{name}\n    {plan.__doc__}" for name, plan in PLANS.items()),
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named plan on a directory of tables, and print or save its result."""
    result = PLANS[args.kind](spark, args.tables)
    if args.table:
        write_table(result, args.table)
    else:
        result.show(args.limit, _CELL_WIDTH)


COMMANDS = (show, peek, find_reviews, report_reviews, audit, run)
