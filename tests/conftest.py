"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import append_raw_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a daylight saving time zone to expose any UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", "-Xms3g -XX:+AlwaysPreTouch")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_raw_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_raw_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a data directory, parametrized over the realistic, edge-case and empty datasets."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return append_raw_tables(tmp_path_factory.mktemp("empty"))
