"""Small synthetic test inputs: lines, messages and models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from scoreyard.layouts import ENERGY, MEASURES
from scoreyard.models import (
    ClusterModel,
    LinearModel,
    NetworkModel,
    TreeModel,
    WordModel,
)
from scoreyard.operators.shaping import create_small_df
from scoreyard.streaming.brokers import FolderBroker, Start, Topics
from scoreyard.streaming.subscriptions import Subscription

JULY_FIRST = datetime(2024, 7, 1, tzinfo=UTC)

ZONE_MODEL = ClusterModel(
    "corners", ["lat", "lon"], [[0.0, 0.0], [0.0, 10.0], [10.0, 0.0]]
)
# Predicts malignant when the nine features sum to more than 45.
LOGISTIC_MODEL = LinearModel("sum_over_45", list(MEASURES), [0.125] * 9, -5.625)
NETWORK_MODEL = NetworkModel(
    "tiny", list(MEASURES), [9, 1, 2], [0.125] * 9 + [-5.625, -1, 1, 0.5, -0.5]
)
SENTIMENT_MODEL = WordModel("two_words", ["good", "bad"], [1.0, -2.0], 0.5)
# Predicts 2 kWh when the remaining credit is at most 10, and 4 kWh otherwise.
STUMP_MODEL = TreeModel(
    "stump",
    list(ENERGY.features),
    [0.5],
    [
        dict(tree_no=0, node_no=0, feature_no=2, threshold=10.0, left_no=1, right_no=2),
        dict(tree_no=0, node_no=1, leaf_value=4.0),
        dict(tree_no=0, node_no=2, leaf_value=8.0),
    ],
)

_LOG_SCHEMA = pa.schema(
    {
        "msg_id": pa.int64(),
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "msg_offset": pa.int64(),
        "sent_at": pa.timestamp("us", "UTC"),
        "msg_key": pa.string(),
        "payload": pa.binary(),
    }
)


def collect_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, with timezone-aware timestamps."""
    table = df.select(*columns or "*").toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def values(df: DataFrame, column: Column | str) -> list:
    """Collect a single column as a list."""
    return [value for (value,) in collect_tuples(df, column)]


def make_numbered_lines(
    spark: SparkSession, lines: Sequence[str], file_name: str = "a"
) -> DataFrame:
    """Create a DataFrame representing the numbered lines of a single file."""
    rows = [
        (line_no, file_name, line_no, text) for line_no, text in enumerate(lines, 1)
    ]
    schema = "line_id bigint, file_name string, line_no bigint, line_text string"
    return create_small_df(spark, rows, schema)


def make_patient_message(level: float, **fields: Any) -> dict[str, Any]:
    """Build a patient message with all nine features set to `level`."""
    return dict.fromkeys(MEASURES, level) | fields


def make_meter_message(credit: float, **fields: Any) -> dict[str, Any]:
    """Build a meter message with the given remaining credit."""
    return {"lat": 1.0, "lon": 2.0, "Energy_restante": credit} | fields


class MessageLogFixture:
    """A file-backed message log with a single checkpoint for its consumer."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder / "log"
        self.checkpoint = folder / "checkpoint"
        self.broker = FolderBroker(str(self.folder))
        self.n_sent = 0
        self.folder.mkdir()

    def send(
        self,
        *payloads: dict | bytes | None,
        topic: str = "in",
        partition_no: int = 0,
        day: int = 0,
    ) -> None:
        """Append the messages as one Parquet file. `msg_id` and offset increment from 1."""
        envelope = {
            "topic": topic,
            "partition_no": partition_no,
            "sent_at": JULY_FIRST + timedelta(days=day),
            "msg_key": "sender",
        }
        rows = []
        for payload in payloads:
            self.n_sent += 1
            encoded = (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            )
            position = {"msg_id": self.n_sent, "msg_offset": self.n_sent}
            rows.append(envelope | position | {"payload": encoded})
        table = pa.Table.from_pylist(rows, _LOG_SCHEMA)
        pq.write_table(table, self.folder / f"{self.n_sent}.parquet")

    def subscription(
        self, topics: Topics = ("in",), start: Start = "earliest"
    ) -> Subscription:
        """Create a subscription that stops after processing all available messages."""
        return Subscription(self.broker, topics, str(self.checkpoint), start, True)

    def lose_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
