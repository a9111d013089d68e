"""Comparison of query results as multisets, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["signal_history", "position_messages", "batch_centers", "start_centers", "embeddings"]


def data_dir(name: str) -> str:
    """A folder of landed tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Result of ``sql`` over the tables of ``data_dir``, as Python values (NULL stays None)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def spark_rows(df) -> pd.DataFrame:
    """A Spark result as Python values (null stays None, NaN stays NaN)."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, int, float)):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                tol: float = 1e-9) -> None:
    columns = columns or list(expected.columns)
    a = sorted(rows(actual, columns), key=_key)
    e = sorted(rows(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, tol) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"
