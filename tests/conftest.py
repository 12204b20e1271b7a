import os

import pytest

from coppice.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark():
    # Allow one retry per task to simulate task retries on a cluster.
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Create a directory of tables with nulls, ties, duplicates and orphaned foreign keys."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, data_dir)
    return data_dir


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield
