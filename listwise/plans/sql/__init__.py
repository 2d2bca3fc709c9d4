"""SQL statements, one file per query, stating each query's result in plain SQL.

The statements read views named after the source tables (app_user, app_list,
app_todo, todo_batch, user_export, list_export) and use 2026-12-01 as the
reporting date. The test suite runs them in DuckDB and compares the results
with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statement_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
