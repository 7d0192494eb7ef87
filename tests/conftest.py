"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopflow.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("shopflow-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")
