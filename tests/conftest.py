"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is taken
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from collections import Counter

import pytest

from pickpulse.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pickpulse-tests-")
    session = build_session(
        app_name="pickpulse-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return value
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of(df) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5):
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    raise AssertionError(
        f"{sum(actual.values())} rows vs {sum(expected.values())} expected; "
        f"missing {missing}; unexpected {extra}"
    )
