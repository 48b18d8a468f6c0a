"""Shared fixtures: a local Spark session and the sample data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.archives import SAMPLE, write_archive_folder
from tests.messy import write_messy_study
from waveloom.session import build_session


def _get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_study(tmp_path_factory.mktemp("messy"), Path(small_data))


@pytest.fixture(scope="session")
def sample_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sample archive to a directory whose name needs escaping in both URIs and glob patterns."""
    return write_archive_folder(
        tmp_path_factory.mktemp("sample") / "raw data [1] 100%", SAMPLE
    )
