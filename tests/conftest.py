"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
connection with the raw tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tessera.session import get_session

TABLES = ["market_orders", "order_items", "order_payments", "order_reviews", "order_customers",
          "products", "sellers", "geolocation", "category_translation"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tessera-test-")
    s = get_session("local[8]", app_name="tessera-tests", shuffle_partitions=8,
                    extra_conf={"spark.checkpoint.dir": checkpoints,
                                "spark.sql.session.timeZone": "America/Sao_Paulo"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """The regular tables and the copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x)))
                 for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, root: str, rel: float = 1e-9, abs_tol: float = 1e-6):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    con = duck(root)
    res = con.execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (g, e)
            else:
                assert a == b, (g, e)
