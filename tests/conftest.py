"""Shared fixtures: one local Spark session, table folders, DuckDB views and
an order-insensitive exact comparison of results."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

TABLES = ("feed_polls", "raw_alerts", "alert_store", "lookup_requests", "live_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    scratch = tempfile.mkdtemp(prefix="roadpulse-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roadpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_out(tmp_path):
    return str(tmp_path)


def table_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    return tuple((x[0], repr(x[1:])) for x in row)


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, rel_tol: float = 0.0):
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        if rel_tol:
            assert len(ra) == len(rb)
            for x, y in zip(ra, rb):
                if x[0] == "f" and y[0] == "f":
                    assert math.isclose(x[1], y[1], rel_tol=rel_tol, abs_tol=1e-12), (ra, rb)
                else:
                    assert x == y, (ra, rb)
        else:
            assert ra == rb, f"first differing row:\nspark  {ra}\nduckdb {rb}"
