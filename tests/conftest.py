"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from filingstat.session import build_session


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1, odd) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "filingstat-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="filingstat-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="filingstat-tests-checkpoint-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()
