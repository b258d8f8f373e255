"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paddock-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="paddock-run-")


def duck_frame(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    import pandas as pd

    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        # A DATE read back through pandas becomes a midnight timestamp; compare alike.
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat() + " 00:00:00"
    try:
        import pandas as pd

        if v is pd.NaT or (not isinstance(v, (str, list, tuple)) and pd.isna(v)):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def rows_of_pandas(pdf, cols, digits=6):
    return [tuple(_norm(v, digits) for v in rec) for rec in pdf[list(cols)].itertuples(index=False, name=None)]


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b, rel):
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(spark_df, pdf, rel=1e-9):
    """The Spark and DuckDB results hold the same multiset of rows; doubles agree to ``rel``."""
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in pdf.columns], (cols, list(pdf.columns))
    pdf.columns = cols
    got, want = rows_of_spark(spark_df, 12), rows_of_pandas(pdf, cols, 12)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    groups: dict = {}
    for row in want:
        e, f = _split(row)
        groups.setdefault(e, []).append(f)
    unmatched = []
    for row in got:
        e, f = _split(row)
        cands = groups.get(e, [])
        for i, c in enumerate(cands):
            if _close(f, c, rel):
                cands.pop(i)
                break
        else:
            unmatched.append(row)
    left = [(e, f) for e, fs in groups.items() for f in fs]
    assert not unmatched and not left, f"extra={unmatched[:5]} missing={left[:5]}"
