import os
from pathlib import Path

import pytest

from bookmill.session import build_session
from bookmill.sinks.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
