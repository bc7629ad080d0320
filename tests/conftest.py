"""Shared fixtures: a local Spark session, the plant tables and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from bioflow.sources.schemas import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bioflow-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("bioflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[col] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[col] = s.map(_plain)
    return out


def _plain(v):
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_plain(x) for x in seq)
    if hasattr(v, "asDict"):
        return tuple((k, _plain(x)) for k, x in v.asDict().items())
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    return v


def _same(a, b, tol) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or pd.isna(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return b is not None and not pd.isna(b) and math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except TypeError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    try:
        if pd.isna(a) and pd.isna(b):
            return True
    except (TypeError, ValueError):
        pass
    return a == b


def assert_frames_match(spark_df, duck_df: pd.DataFrame, key: list[str] | None, tol: float = 1e-6,
                        ordered: bool = False) -> None:
    """Compare a Spark result with a DuckDB result: same columns, rows and values."""
    left = _normalise(spark_df.toPandas())
    right = _normalise(duck_df)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        sort_cols = key or list(left.columns)
        left = left.sort_values(sort_cols, kind="mergesort", na_position="first").reset_index(drop=True)
        right = right.sort_values(sort_cols, kind="mergesort", na_position="first").reset_index(drop=True)
    for col in left.columns:
        for i, (a, b) in enumerate(zip(left[col].tolist(), right[col].tolist())):
            assert _same(a, b, tol), f"column {col} row {i}: spark={a!r} duckdb={b!r}"
