"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_result(data_dir: str, sql: str):
    """Column names and rows of ``sql`` with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 2))
    if isinstance(value, int):
        return ("num", float(value))
    if hasattr(value, "as_tuple"):
        return ("num", round(float(value), 2))
    if hasattr(value, "isoformat"):
        return ("time", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    return ("val", value)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    columns, want_rows = duckdb_result(data_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    g, w = rows_of(tuple(r) for r in spark_df.collect()), rows_of(want_rows)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if not _same_row(a, b)]
    assert not diff, diff[:5]


def _same_value(a, b) -> bool:
    # Amounts may differ by one cent where a half-cent tie is rounded either way.
    if a[0] == b[0] == "num":
        return a[1] == b[1] or abs(a[1] - b[1]) <= 0.0101
    return a == b


def _same_row(a, b) -> bool:
    return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
