"""Shared fixtures: one local session for the suite and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from starloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", shuffle_partitions=4,
                        checkpoint_dir=tempfile.mkdtemp(prefix="starloom-tests-"))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")
