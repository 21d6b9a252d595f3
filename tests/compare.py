"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math
import os
import datetime as dt

import duckdb

TABLES = ("call_attempts", "outcome_flags", "client_directory", "propensity_scores", "dialer_export")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 7)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def normalised_rows(df):
    """The rows in an order of their own, for comparing two results."""
    return sorted(spark_rows(df), key=_key)


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, rel: float = 1e-9):
    got = normalised_rows(spark_df)
    want = sorted(duck_rows(con, sql), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-7), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"
