"""Helpers shared by the tests: DuckDB views over the tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "hospital_manifest", "source_files", "tall_charge_rows", "typed_charge_rows", "wide_charge_rows",
    "labelled_charge_rows", "charge_documents",
]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    if columns is not None:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return rel.fetchall()


def _key(row) -> tuple:
    return tuple("<f>" if isinstance(v, float) else v for v in row)


def _close(a, b, rel: float = 1e-9) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def diff(spark_side, duck_side) -> tuple[Counter, Counter]:
    """(rows only in Spark's result, rows only in DuckDB's result), as multisets.

    Rows equal up to floating-point rounding of aggregates (relative 1e-9)
    count as equal.
    """
    a, b = normalized(spark_side), normalized(duck_side)
    only_a, only_b = a - b, b - a
    if not only_a or not only_b:
        return only_a, only_b
    pool: dict = {}
    for row in only_b.elements():
        pool.setdefault(_key(row), []).append(row)
    left = Counter()
    for row in only_a.elements():
        candidates = pool.get(_key(row), [])
        match = next((i for i, c in enumerate(candidates) if _close(row, c)), None)
        if match is None:
            left[row] += 1
        else:
            candidates.pop(match)
    right = Counter(r for rows in pool.values() for r in rows)
    return left, right
