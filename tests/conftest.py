"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from gleanery.session import build_session
from tests.support.awkward import EDGE_CASE_ROWS
from tests.support.datasets import Dataset

# "awkward" (edge cases) and "empty" are generated by the tests; any other name is a directory under TEST_DATA_DIR.
DATASETS = os.environ.get("TEST_DATASETS", "sf0.01,awkward,empty").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gleanery-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Dataset.of(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def sample():
    return Dataset(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session", params=DATASETS)
def data(request, tmp_path_factory):
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param == "empty":
        return Dataset.of(tmp_path_factory.mktemp("empty"), {})
    return Dataset(Path(os.environ["TEST_DATA_DIR"], request.param))
