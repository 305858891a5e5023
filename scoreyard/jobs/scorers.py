"""Define each topic's scorer and its output, and run one or more scorers in an application."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scoreyard.functions.text import json_vector, format_location
from scoreyard.layouts import TOPIC_LAYOUTS, Layout
from scoreyard.models import ClusterModel, LinearModel, NetworkModel, TreeModel
from scoreyard.models.store import load_model
from scoreyard.operators.quarantine import OnInvalid
from scoreyard.streaming.backlog import process_backlog
from scoreyard.streaming.brokers import open_broker, parse_start
from scoreyard.streaming.serving import Scorer, field_values, result_messages
from scoreyard.streaming.subscriptions import Subscription, await_all, stopping_together

PATIENT_KINDS = ("screenings", "consults")
SCORER_KINDS = ("trips", "energy", *PATIENT_KINDS)

# The fields of a consult that identify its patient.
PATIENT_PII_FIELDS = ("nom_patient", "prenom_patient", "telephone_patient")

_DIAGNOSIS_MODELS = (LinearModel, NetworkModel)


def get_scorer_layout(kind: str) -> Layout:
    """Return the layout for a message kind, which must be one of `SCORER_KINDS`."""
    if kind not in SCORER_KINDS:
        raise ValueError(
            f"the kind of message must be one of {SCORER_KINDS}, not {kind!r}"
        )
    return TOPIC_LAYOUTS[kind]


def build_topic_scorer(kind: str, plain_arrays: bool = False) -> Scorer:
    """Build the scorer for a message kind. Vectors use MLlib's format unless `plain_arrays` is set."""
    layout = get_scorer_layout(kind)
    to_vector = array if plain_arrays else json_vector
    if kind == "trips":
        zone_columns = {
            "features": to_vector(col("lat"), col("lon")),
            "prediction": col("cluster_no"),
        }
        # The pickup time in the JSON payload has only millisecond precision.
        headers = {"pickup_micros": unix_micros("dt").cast("string")}
        result = field_values(layout) | zone_columns
        return Scorer(
            layout, (ClusterModel,), result, start="earliest", headers=headers
        )
    if kind == "energy":
        fields = field_values(layout, without=["lat", "lon", "Energy_consomme"])
        forecast_columns = {"prediction": col("prediction")}
        return Scorer(
            layout,
            (TreeModel,),
            fields | forecast_columns | _timestamp_and_location_columns(),
        )
    diagnosis_columns = {
        "rawPrediction": to_vector(col("raw_0"), col("raw_1")),
        "probability": to_vector(1 - col("probability"), col("probability")),
        "prediction": col("prediction"),
    }
    return Scorer(
        layout,
        _DIAGNOSIS_MODELS,
        field_values(layout) | diagnosis_columns | _timestamp_and_location_columns(),
    )


def build_redacted_scorer(
    kind: str = "consults", withheld: Sequence[str] = PATIENT_PII_FIELDS
) -> Scorer:
    """Build a scorer for patient messages that omits the `withheld` fields from all outputs."""
    if kind not in PATIENT_KINDS:
        raise ValueError(
            f"fields can be withheld from {PATIENT_KINDS}, not from {kind!r}"
        )
    layout = TOPIC_LAYOUTS[kind]
    diagnosis_columns = {
        "probability": col("probability"),
        "prediction": col("prediction"),
    }
    result = field_values(layout, without=withheld) | diagnosis_columns
    return Scorer(layout, _DIAGNOSIS_MODELS, result, confidential=True)


@dataclass(frozen=True)
class Deployment:
    """User configuration for one scorer: its topic, model path, output and checkpoint.

    If set, `max_messages` caps the number of messages per batch; see `process_backlog`.
    """

    kind: str
    broker: str
    topic: str
    model: str
    output_broker: str
    output_topic: str
    checkpoint: str
    group: str | None = None
    start: str | None = None
    interval: str | None = None
    on_invalid: OnInvalid = OnInvalid.KEEP
    withhold: Sequence[str] = ()
    plain_arrays: bool = False
    broker_options: Mapping[str, str] = field(default_factory=dict)
    max_messages: int | None = None

    def launch(
        self, spark: SparkSession, stop_when_caught_up: bool = False
    ) -> StreamingQuery:
        """Load the model and start scoring."""
        if self.withhold:
            scorer = build_redacted_scorer(self.kind, self.withhold)
        else:
            scorer = build_topic_scorer(self.kind, self.plain_arrays)
        subscription = Subscription(
            open_broker(self.broker, self.group, self.broker_options),
            [self.topic],
            self.checkpoint,
            parse_start(self.start) if self.start else scorer.start,
            stop_when_caught_up,
            self.interval,
        )
        model = load_model(spark, self.model)
        output_broker = open_broker(self.output_broker, options=self.broker_options)

        def build_results(messages: DataFrame) -> DataFrame:
            return result_messages(
                messages, scorer, model, self.output_topic, self.on_invalid
            )

        if self.max_messages is None:
            return subscription.publish(
                build_results(subscription.messages(spark)), output_broker
            )
        return process_backlog(
            spark, subscription, build_results, output_broker, self.max_messages
        )


def run_scorers(
    spark: SparkSession,
    deployments: Sequence[Deployment],
    stop_when_caught_up: bool = False,
    beside: Sequence[StreamingQuery] = (),
) -> None:
    """Run the scorers and await them and the `beside` queries. If one fails, stop all and raise."""
    checkpoints = {deployment.checkpoint.rstrip("/") for deployment in deployments}
    if len(checkpoints) < len(deployments):
        raise ValueError("each scorer needs a checkpoint of its own")
    with stopping_together() as queries:
        queries.extend(beside)
        for deployment in deployments:
            queries.append(deployment.launch(spark, stop_when_caught_up))
        await_all(queries)


def _timestamp_and_location_columns() -> dict[str, Column]:
    return {
        "agent_timestamp": current_timestamp(),
        "location": format_location(col("lat"), col("lon")),
    }
