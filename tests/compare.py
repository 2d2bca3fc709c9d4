"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("app_user", "app_list", "app_todo", "todo_batch", "user_export", "list_export")


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 3)) if isinstance(v, float) else (1, str(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, label: str = "") -> None:
    """Multiset equality of rows; doubles compare with a relative tolerance of 1e-9."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows(spark_df)), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = [] if len(left) == len(right) else [f"{len(left)} spark rows vs {len(right)} sql rows"]
    for a, b in zip(left, right):
        if len(problems) > 5:
            break
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
    if problems:
        only_l = list((Counter(left) - Counter(right)).items())[:5]
        only_r = list((Counter(right) - Counter(left)).items())[:5]
        raise AssertionError(f"{label}: {problems[:3]}; only spark: {only_l}; only sql: {only_r}")
