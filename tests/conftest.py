"""Shared fixtures: one local Spark session and the test-table folders.

The folder that holds the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from compare import data_root
from tarmac.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tarmac-tests-")
    session = build_session(
        "local[8]",
        app_name="tarmac-tests",
        shuffle_partitions=8,
        conf={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tarmac-case-")
