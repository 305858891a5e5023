"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scoreyard.streaming.brokers import FolderBroker
from tests import odd_rows
from tests.samples import MessageLogFixture


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with a non-UTC time zone and none of the package's own settings.

    The session starts in an empty directory, so its Python workers can't import the package.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    with contextlib.chdir(work_dir):
        session = (
            SparkSession.builder.master("local[*]")
            .config("spark.sql.shuffle.partitions", "8")
            .config("spark.sql.session.timeZone", "Asia/Kathmandu")
            .config("spark.checkpoint.dir", str(work_dir / "shared"))
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.ui.retainedExecutions", "10")
            .config("spark.sql.ui.explainMode", "simple")
            .getOrCreate()
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the path to sample tables large enough to evaluate a trained model."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to multi-file copies of the sample tables with edge-case rows added."""
    return odd_rows.write_with_edge_case_rows(tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which all tables except the released models are empty."""
    return odd_rows.write_empty_tables(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def log(tmp_path: Path) -> MessageLogFixture:
    """Return an empty message log."""
    return MessageLogFixture(tmp_path)


@pytest.fixture
def output(tmp_path: Path) -> FolderBroker:
    """Return a broker for a job to publish its output to."""
    return FolderBroker(str(tmp_path / "output"))
