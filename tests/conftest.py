"""Shared fixtures: one local session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from pegwatch.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one table set below ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "pegwatch-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pegwatch-ckpt-", dir="/tmp"))
    yield session
    session.stop()
