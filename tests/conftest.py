"""Shared fixtures: one local Spark session, the test tables, and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("grid_history", "meter_topic", "prediction_lines")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("meterflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="meterflow-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_cell(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert(None) if v.tzinfo is not None else v
        return int(v.value // 1000)
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_cell(x) for x in v.tolist())
    import datetime as _dt

    if isinstance(v, (_dt.datetime, _dt.date)):
        return _cell(pd.Timestamp(v))
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def _sort_key(row):
    return tuple(
        (v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else (v if v is not None else 0))
        for v in row
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same multiset of rows; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert (va is None) == (ve is None), (ra, re_)
                if va is not None:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (ra, re_)
            elif isinstance(va, tuple) and isinstance(ve, tuple):
                assert len(va) == len(ve) and all(
                    (x is None and y is None) or math.isclose(x, y, rel_tol=rel, abs_tol=abs_) for x, y in zip(va, ve)
                ), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
