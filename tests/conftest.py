"""Shared fixtures: a local Spark session, DuckDB over the same tables, and a
multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tessera.session import build_session

TABLES = [
    "piece_sales", "products", "sellers", "log_lines", "feed_lines", "catalog_updates",
    "readings", "marks", "purchases", "regional_sales", "employees", "departments",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_tables_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="tessera-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="tessera-test-checkpoints-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="tessera-test-")


@pytest.fixture(scope="session")
def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    yield con
    con.close()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_rows_match(actual: Iterable[tuple], expected: Iterable[tuple], rel: float = 1e-9) -> None:
    """Compare two multisets of rows; floats compare with a relative tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ {a} {b}"
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i} differs:\n  {a}\n  {b}"


def assert_matches_sql(df: DataFrame, con, sql: str, rel: float = 1e-9) -> None:
    """The Spark result equals the DuckDB result of ``sql`` as a multiset, column by column."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    assert df.columns == names, f"columns differ: {df.columns} != {names}"
    assert_rows_match([tuple(r) for r in df.collect()], expected, rel)
