"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from packwatch.session import build_session

TABLES = [
    "vehicle_frames", "raw_frames", "raw_frames_multi", "soc_history", "temp_history", "vehicle_info",
    "vehicle_locations", "ocv_curves", "model_curves", "model_rules",
]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="packwatch-test-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()
