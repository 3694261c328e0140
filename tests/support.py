"""Test support: a local Spark session, the test table folders, DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["ratings", "movies", "catalog_lines", "rating_drops", "rating_events"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="halfstar-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("halfstar-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{work}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "..", "odd") if not os.path.isdir(os.path.join(data_root(), "odd")) \
        else os.path.join(data_root(), "odd")
    path = os.path.normpath(path)
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((0, "") if x is None else (1, repr(_norm(x))) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, folder: str, sql: str, rel: float = 1e-9, round_keys: int | None = None):
    """The DataFrame and the DuckDB query return the same multiset of rows."""
    names, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))

    def sort_key(row):
        return tuple((0, "") if x is None else
                     (1, repr(round(x, round_keys if round_keys else 6)) if isinstance(x, float)
                      else repr(_norm(x))) for x in row)

    got_sorted = sorted(got, key=sort_key)
    exp_sorted = sorted(expected, key=sort_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
