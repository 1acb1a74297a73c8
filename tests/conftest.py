"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and `odd`, a small copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salescast-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("salescast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{DATA_DIR}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="salescast-case-")
