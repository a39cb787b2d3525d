"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_tables import write_edge_case_tables
from tillhouse import Warehouse, build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local Spark session in a time zone far from UTC and the business time zone; results must not depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, ties, duplicates and malformed payloads."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def tables(request: pytest.FixtureRequest, data_dir: Path) -> str:
    """Input table directory, parametrized over the sample and edge-case datasets."""
    return (
        request.getfixturevalue("awkward")
        if request.param == "awkward"
        else str(data_dir / request.param)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path, awkward: str) -> Warehouse:
    """Empty warehouse that uses the edge-case tables as its source."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), awkward, period="month", shards=4
    )
