"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from fairlot.session import build_session
from tests.samples import build_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a non-UTC time zone to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "fairlot-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that groups span blocks in small inputs, as they do in large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def built_data(tmp_path_factory) -> str:
    return build_data_folder(tmp_path_factory.mktemp("data"))


@pytest.fixture(params=["small_data", "built_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
