"""Shared fixtures: one local Spark session and DuckDB views of test tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["access_requests", "log_lines", "scanner_addresses", "monitor_agents",
          "audited_endpoints", "report_runs"]


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("loglens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ck-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new scratch folder per test."""
    return tempfile.mkdtemp(prefix="run-")


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalise(rows):
    """Rows as a multiset with floats rounded, for order-free comparison."""
    from collections import Counter

    def cell(v):
        return round(v, 9) if isinstance(v, float) else v

    return Counter(tuple(cell(v) for v in r) for r in rows)


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_root(request):
    return str(data_dir() / request.param)
