"""Shared Spark session and test-data location (TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd)."""

from __future__ import annotations

import os
import tempfile

import pytest

from agrolens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="agrolens-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="agrolens-out-")
