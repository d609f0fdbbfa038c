"""Shared fixtures: a local Spark session and directories of source tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from stayflow import Target, build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks once, to mimic task retries on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The optimizing JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, tmp_path / "target")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Realistic tables with 2,500 listings."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    """Tables ten times the size of ``sample``, large enough to measure model accuracy."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Small tables that consist mostly of nulls, ties, duplicates and orphaned foreign keys."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("messy"), **datasets.generate_messy_tables()
    )


@pytest.fixture(scope="session")
def golden(tmp_path_factory) -> str:
    """Eight listings with hand-calculated expected metrics."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("golden"), **datasets.build_golden_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)
