"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB connection with the raw tables registered as views."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from pulseboard.runtime import build_session
from pulseboard.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="pulseboard-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pulseboard-tests-"))
    yield session


def duck_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in list(RAW_SCHEMAS) + ["events"]:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def bag(rows) -> list:
    """Rows as a sorted bag of normalised tuples (order-insensitive)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
