"""Helpers to compare a query's rows with those of a DuckDB statement.

Used by the test suite; the comparison ignores row order and compares
floating-point values with a relative tolerance.
"""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

from pyspark.sql import DataFrame

from orderlens.sources.schemas import SCHEMAS


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> list[str]:
    """Differences between two bags of rows; empty when they agree."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            problems.append(f"row {i}: {ra} != {re_}")
            if len(problems) > 5:
                break
    return problems


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
