"""Shared fixtures: one local Spark session and DuckDB connections over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from mrrkit.session import build_session

RAW_TABLES = ("checkouts", "subscriptions", "app_users", "country_aliases")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mrrkit-test-"))
    yield session


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def tmp_root():
    return tempfile.mkdtemp(prefix="mrrkit-test-out-")
