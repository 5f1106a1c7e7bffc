"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "corpus_lines",
    "adjacency_lines",
    "recommendation_requests",
    "recommendation_snapshots",
    "recommendation_questions",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("lexmesh-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexmesh-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(df) -> Counter:
    """Multiset of a Spark DataFrame's rows, arrays as tuples."""
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, folder: str) -> Counter:
    """Multiset of a DuckDB statement's rows over the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def duck_ordered(sql: str, folder: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
