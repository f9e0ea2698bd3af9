"""Shared fixtures: one local session and the folder of test tables.

The session runs in a non-UTC time zone on purpose: every result must be the
same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    """The tables of one scale; ``odd`` is the small copy with nulls and repeats."""
    path = os.path.join(DATA_ROOT, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no tables for {scale} under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ledgerlens-test-")
    session = build_session("local[4]", "ledgerlens-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_out():
    """A new folder for one test's written output."""
    return tempfile.mkdtemp(prefix="ledgerlens-out-")
