"""Shared fixtures: one local Spark session, the test data folder, and comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from fareflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="fareflow-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("fareflow.store.dir", tempfile.mkdtemp(prefix="fareflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def fresh_store(spark):
    """Point the store at a new empty folder for one test, then restore it."""
    previous = spark.conf.get("fareflow.store.dir")
    spark.conf.set("fareflow.store.dir", tempfile.mkdtemp(prefix="fareflow-store-"))
    yield spark.conf.get("fareflow.store.dir")
    spark.conf.set("fareflow.store.dir", previous)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return str(v).replace("T", " ")
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(pdf) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        vals = []
        for v in rec:
            try:
                import pandas as pd
                if v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v)):
                    vals.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(data_dir: str, sql: str):
    """Run DuckDB ``sql`` with every Parquet table of ``data_dir`` as a view of its name."""
    import duckdb
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con.execute(sql).fetchdf()


def assert_same_rows(spark_df, expected_pdf, columns: bool = True):
    got = spark_df.toPandas()
    if columns:
        assert list(got.columns) == list(expected_pdf.columns)
    a, b = rows_of(got), rows_of(expected_pdf)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"rows differ:\n{x}\n{y}"


def close_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def _close(x, y) -> bool:
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, (float, int)) or isinstance(q, float) and isinstance(p, (float, int)):
            if not math.isclose(float(p), float(q), rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif p != q:
            return False
    return True
