"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB runner used as an independent statement of what queries return."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ledgerlens.session import build_session

TABLES = ["branches", "customers", "txn_posted", "txn_raw", "core_ledger"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="ledgerlens-test-")
    session = build_session("local[4]", 4, conf={"spark.checkpoint.dir": checkpoint})
    yield session


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")


def duck(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with the bank tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows):
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=_key)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(actual, expected, rel=1e-9):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols)
    a = normalise(a_rows)
    e = normalise(e_rows)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)
