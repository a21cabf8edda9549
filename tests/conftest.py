"""Shared fixtures: one local session per test run, and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hookline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="hookline-run-")


# Suffix rules for tests, made up to cover plain, wildcard, exception and punycode rules.
TEST_RULES = [
    ("com", "icann"), ("net", "icann"), ("org", "icann"), ("de", "icann"), ("io", "icann"), ("ly", "icann"),
    ("xyz", "icann"), ("top", "icann"), ("uk", "icann"), ("co.uk", "icann"), ("jp", "icann"),
    ("kawasaki.jp", "icann"), ("*.kawasaki.jp", "icann"), ("!city.kawasaki.jp", "icann"),
    ("*.ck", "icann"), ("!www.ck", "icann"), ("рф", "icann"), ("github.io", "private"),
]


@pytest.fixture(scope="session")
def rules(spark):
    return spark.createDataFrame(TEST_RULES, "rule string, section string")
