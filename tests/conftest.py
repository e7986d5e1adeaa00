"""Shared fixtures: one local Spark session and the stored table folders.

``TEST_DATA_DIR`` names the folder that holds the table sets ``sf0.001``,
``sf0.01`` and ``sf0.1`` (and the small ``odd`` set with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from uptimekit.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="uptimekit-test-ckpt-")
    session = build_session(
        app_name="uptimekit-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
