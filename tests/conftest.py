"""Shared fixtures: one Spark application per test run, and a session with its own schema and directories per test."""

import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quarterhouse.session import create_session
from tests import odd_inputs
from tests.inputs import InputFolder
from tests.support import configure


@pytest.fixture(scope="session")
def new_session(
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[Callable[[], SparkSession]]:
    """Yield a factory for Spark sessions that each publish to a separate schema."""
    base_session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Share one class loader so that sessions can reuse generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield lambda: configure(
        base_session.newSession(), schema=f"test_{uuid.uuid4().hex}"
    )
    base_session.stop()


@pytest.fixture
def spark(new_session: Callable[[], SparkSession], tmp_path: Path) -> SparkSession:
    """Return a session whose landing zone and state persist across the jobs in a test."""
    return configure(
        new_session(), landingRoot=tmp_path / "landing", stateRoot=tmp_path / "state"
    )


@pytest.fixture
def inputs(tmp_path: Path) -> InputFolder:
    """Create empty input tables for the test to populate."""
    return InputFolder(tmp_path / "inputs")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables covering every known edge case in the publishers' data."""
    return InputFolder(tmp_path_factory.mktemp("odd")).add(**odd_inputs.tables())
