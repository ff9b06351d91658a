"""Shared fixtures: one local Spark session in UTC and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from flowcase.session import build_session, ensure_checkpoint_root
    s = build_session("flowcase-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_root(s, tempfile.mkdtemp(prefix="flowcase-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
