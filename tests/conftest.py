"""Shared fixtures: one local Spark session and the data roots.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-test-")
    session = build_session("local[4]", "tidemark-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return spark.conf.get("spark.checkpoint.dir")


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def root(request):
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")
