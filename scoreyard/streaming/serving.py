"""Stateless message processing: validate, score, enrich and publish.

Each input message produces one output message, either a result or a dead letter, routed by its
`topic` column. A single query can therefore parse each message once and commit both outputs
together, without a shuffle. The same functions work on streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreyard.functions.text import to_json_object
from scoreyard.layouts import Layout
from scoreyard.models import Model, ModelError
from scoreyard.operators.preparation import filter_finite_rows
from scoreyard.operators.quarantine import (
    OnInvalid,
    handle_invalid,
    is_accepted,
    flag_invalid_records,
)
from scoreyard.sources.json_records import parse_json
from scoreyard.streaming.brokers import Broker, Start
from scoreyard.streaming.subscriptions import Subscription

REJECTED_SUFFIX = ".rejected"
VALID_SUFFIX = ".valid"

_POSITION_COLUMNS = ("msg_id", "partition_no", "msg_offset", "sent_at")


@dataclass(frozen=True, eq=False)
class Scorer:
    """Scoring configuration for a topic: input layout, supported model types and output format.

    `result` maps each key of the output JSON to an expression over the layout's columns and the
    model's outputs. `headers` defines extra string headers. `start` is the default starting
    position of the first run. A `confidential` scorer drops message keys, and its dead letters
    carry the source position but no payload. Results that fail `only_if` are not published.
    """

    layout: Layout
    model_types: tuple[type[Model], ...]
    result: Mapping[str, Column]
    start: Start = "latest"
    confidential: bool = False
    headers: Mapping[str, Column] = field(default_factory=dict)
    only_if: Column | None = None


def field_values(layout: Layout, without: Sequence[str] = ()) -> dict[str, Column]:
    """Map source field names to their columns, in layout order, for building a JSON object."""
    if unknown := set(without) - layout.columns.keys():
        raise KeyError(f"the layout has no field {sorted(unknown)}")
    return {
        name: col(column)
        for name, column in layout.columns.items()
        if name not in without
    }


def to_messages(df: DataFrame, layout: Layout, topic: str) -> DataFrame:
    """Serialize the layout's columns in each row to a JSON message that is ready to publish."""
    payload = to_json_object(field_values(layout))
    return df.select(lit(topic).alias("topic"), payload.alias("payload"))


def parse_valid_messages(messages: DataFrame, layout: Layout) -> DataFrame:
    """Parse messages and keep those whose features are all finite."""
    return filter_finite_rows(parse_json(messages, layout), layout.feature_columns)


def score_messages(
    messages: DataFrame,
    scorer: Scorer,
    model: Model,
    on_invalid: OnInvalid = OnInvalid.KEEP,
) -> DataFrame:
    """Parse and score messages, adding validation errors and the model's outputs as columns."""
    if not isinstance(model, scorer.model_types):
        raise ModelError(
            f"this scorer can't serve {model.model_name}, a {model.kind} model"
        )
    flagged_df = flag_invalid_records(
        parse_json(messages, scorer.layout), scorer.layout
    )
    return model.score(_apply_invalid_policy(flagged_df, on_invalid), scorer.layout)


def result_messages(
    messages: DataFrame,
    scorer: Scorer,
    model: Model,
    topic: str,
    on_invalid: OnInvalid = OnInvalid.KEEP,
) -> DataFrame:
    """Build results for `topic`, routing any retained invalid messages to `<topic>.rejected`."""
    scored_df = score_messages(messages, scorer, model, on_invalid)
    if scorer.only_if is not None:
        scored_df = scored_df.filter(~is_accepted() | scorer.only_if)
    key = col("msg_key")
    original_payload = col("payload")
    if scorer.confidential:
        key = lit(None).cast("string")
        original_payload = lit(None)
    result_payload = to_json_object(scorer.result).cast("binary")
    return scored_df.select(
        *_POSITION_COLUMNS,
        key.alias("msg_key"),
        when(is_accepted(), result_payload)
        .otherwise(original_payload)
        .alias("payload"),
        _build_outcome_headers(model_name=lit(model.model_name), **scorer.headers),
        when(is_accepted(), topic).otherwise(topic + REJECTED_SUFFIX).alias("topic"),
    )


def serve(
    spark: SparkSession,
    subscription: Subscription,
    scorer: Scorer,
    model: Model,
    destination: Broker,
    topic: str,
    on_invalid: OnInvalid = OnInvalid.KEEP,
) -> StreamingQuery:
    """Start publishing the output of `result_messages`. The model is fixed until restart."""
    results_df = result_messages(
        subscription.messages(spark), scorer, model, topic, on_invalid
    )
    return subscription.publish(results_df, destination)


def validate_messages(
    messages: DataFrame,
    layouts: Mapping[str, Layout],
    on_invalid: OnInvalid = OnInvalid.KEEP,
) -> DataFrame:
    """Route messages on the layouts' topics, unchanged, to `<topic>.valid` or `<topic>.rejected`.

    Branching by topic would read the stream once per topic. Instead, every message passes through
    each layout's validation in turn, and its payload is parsed only for its own topic's layout.
    """
    topics_by_layout: dict[Layout, list[str]] = {}
    for topic, layout in layouts.items():
        topics_by_layout.setdefault(layout.features_and(), []).append(topic)
    envelope_cols = [*_POSITION_COLUMNS, "msg_key", "payload"]
    validated_df = messages.filter(col("topic").isin(*layouts)).withColumn(
        "fault", lit(None)
    )
    for layout, topics in topics_by_layout.items():
        matches_topic = col("topic").isin(topics)
        input_df = validated_df.withColumn("text", when(matches_topic, col("payload")))
        error = when(matches_topic, struct("reason", "bad_field")).otherwise(
            col("fault")
        )
        flagged_df = flag_invalid_records(parse_json(input_df, layout, "text"), layout)
        validated_df = flagged_df.select(*envelope_cols, "topic", error.alias("fault"))
    suffix = when(is_accepted(), VALID_SUFFIX).otherwise(REJECTED_SUFFIX)
    return _apply_invalid_policy(
        validated_df.select("*", "fault.*"), on_invalid
    ).select(
        *envelope_cols, _build_outcome_headers(), concat("topic", suffix).alias("topic")
    )


def extract_dead_letters(messages: DataFrame) -> DataFrame:
    """Return a job's dead letters with their original `topic` and rejection reason."""
    return messages.filter(col("topic").endswith(REJECTED_SUFFIX)).select(
        *_POSITION_COLUMNS,
        "payload",
        col("headers.source_topic").alias("topic"),
        "headers.reason",
        "headers.bad_field",
    )


def _apply_invalid_policy(flagged_df: DataFrame, on_invalid: OnInvalid) -> DataFrame:
    error = concat_ws(" ", "reason", "bad_field")
    error_msg = format_string(
        "message %d of topic %s is invalid: %s", "msg_id", "topic", error
    )
    return handle_invalid(flagged_df, is_accepted(), on_invalid, error_msg)


def _build_outcome_headers(**accepted_headers: Column) -> Column:
    rejected_headers = _build_headers(reason=col("reason"), bad_field=col("bad_field"))
    return (
        when(is_accepted(), _build_headers(**accepted_headers))
        .otherwise(rejected_headers)
        .alias("headers")
    )


def _build_headers(**entries: Column) -> Column:
    return map_from_arrays(
        lit(["source_topic", *entries]), array("topic", *entries.values())
    )
