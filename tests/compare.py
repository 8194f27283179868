"""Compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["purchases", "topic_messages", "payment_lines", "privacy_records", "export_rows", "landing_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 10):
    """A hashable form of a value, floats to so many significant digits, so that results compare as multisets."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}") + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "asDict"):
        return norm(list(value), digits)
    return value


def spark_rows(df, digits: int = 10) -> list[tuple]:
    return [tuple(norm(v, digits) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, digits: int = 10) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(norm(v, digits) for v in row) for row in rel.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False, digits: int = 10) -> None:
    names, expected = duck_rows(con, sql, digits)
    assert df.columns == names, (df.columns, names)
    actual = spark_rows(df, digits)
    if ordered:
        assert len(actual) == len(expected) and all(map(close, actual, expected))
        return
    missing, extra = (sorted((a - b).elements(), key=repr) for a, b in ((Counter(expected), Counter(actual)), (Counter(actual), Counter(expected))))
    assert len(missing) == len(extra) and all(map(close, missing, extra)), (missing[:5], extra[:5], len(actual), len(expected))


def close(a, b) -> bool:
    """Equal, but for the last digits of floats."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(close, a, b))
    return a == b
