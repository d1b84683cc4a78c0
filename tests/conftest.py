"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from aerotune.session import build_session

PROJECT_TABLES = ["flight_records", "flight_feed", "airports", "carriers", "route_requests",
                  "song_catalog", "downloads", "song_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="aerotune-test-")
    session = build_session("aerotune-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(os.path.join(state, "rdd"))
    session.conf.set("aerotune.state.dir", state)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return scale_dir("sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality of rows; doubles compared with a relative tolerance."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(df, sql: str, data_dir: str) -> None:
    actual = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    cols = df.columns
    expected = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    rows_equal(actual, expected)
