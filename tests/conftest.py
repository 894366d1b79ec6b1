"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from daycast.session import build_session


def data_dir(name: str) -> str:
    """A folder under ``TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="daycast-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="daycast-test-ckpt-"))
    session.conf.set("daycast.output.dir", tempfile.mkdtemp(prefix="daycast-test-out-"))
    yield session
    session.stop()
