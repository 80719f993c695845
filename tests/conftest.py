"""Shared fixtures: one local Spark session and the folder of stored tables.

The stored tables live below the folder named by the environment variable
``TEST_DATA_DIR`` (holding ``sf0.001``, ``sf0.01`` and ``sf0.1``).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from windtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", app_name="windtally-tests", **conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="windtally-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys, next to the scale folders."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    return folder


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="windtally-test-run-")
