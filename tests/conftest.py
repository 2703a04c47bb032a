"""Shared fixtures: a single Spark session and the data directories used by the query tests."""

import os

import pytest
from pyspark.sql import SparkSession

from tabcluster.session import build_session
from tabcluster.sources.warehouse import Warehouse
from tests import awkward
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session(f"local[{os.environ.get('TEST_CORES', '*')}]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir(os.environ.get("TEST_SCALE", "sf0.001"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"))
