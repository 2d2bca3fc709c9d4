"""Typed schemas of the source, warehouse and export tables, and the source constraints.

Spark's Parquet tables accept ``NOT NULL``, ``PRIMARY KEY``, ``UNIQUE`` and
``REFERENCES`` declarations only as metadata, so the constraints live here as
data and ``listwise.operators.checks`` enforces them as validation jobs.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


APP_USER = _schema(
    ("id", LongType()),
    ("user_name", StringType()),
    ("email", StringType()),
    ("password_hash", StringType()),
    ("registration_dt", TimestampNTZType()),
    ("last_login_dt", TimestampNTZType()),
    ("is_admin", BooleanType()),
)

APP_LIST = _schema(
    ("id", LongType()),
    ("title", StringType()),
    ("created_at", TimestampNTZType()),
    ("creator_id", LongType()),
)

APP_TODO = _schema(
    ("id", LongType()),
    ("description", StringType()),
    ("created_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
    ("is_finished", BooleanType()),
    ("creator_id", LongType()),
    ("list_id", LongType()),
)

USER_EXPORT = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("password", StringType()),
    ("registration_dt", LongType()),
    ("last_login_dt", LongType()),
    ("is_admin", BooleanType()),
)

LIST_EXPORT = _schema(
    ("id", LongType()),
    ("title", StringType()),
    ("created_at", LongType()),
    ("creator_id", LongType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "app_user": APP_USER,
    "app_list": APP_LIST,
    "app_todo": APP_TODO,
    "todo_batch": APP_TODO,
    "user_export": USER_EXPORT,
    "list_export": LIST_EXPORT,
}

# Warehouse tables: every column nullable, no keys.
AGG_DAILY_USER_TODO = _schema(
    ("user_id", LongType()),
    ("registration_dt", TimestampNTZType()),
    ("date", DateType()),
    ("todo_count", IntegerType()),
    ("list_count", IntegerType()),
    ("finished_count", IntegerType()),
)

DIM_USER = _schema(
    ("user_id", LongType()),
    ("registration_dt", TimestampNTZType()),
    ("last_login_date", DateType()),
    ("total_todo", IntegerType()),
    ("total_list", IntegerType()),
    ("total_finished_todo", IntegerType()),
)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "agg_daily_user_todo": AGG_DAILY_USER_TODO,
    "dim_user": DIM_USER,
}

# The three application tables and their declared constraints.
SOURCE_TABLES = ("app_user", "app_list", "app_todo")

# Columns declared NOT NULL, per table; app_todo.finished_at is the only optional column.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "app_user": ("id", "user_name", "email", "password_hash", "registration_dt",
                 "last_login_dt", "is_admin"),
    "app_list": ("id", "title", "created_at", "creator_id"),
    "app_todo": ("id", "description", "created_at", "is_finished", "creator_id", "list_id"),
}

# Declared varchar limits, in Unicode code points.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "app_user": {"user_name": 64, "email": 64, "password_hash": 128},
    "app_list": {"title": 64},
    "app_todo": {"description": 255},
}

PRIMARY_KEYS: dict[str, str] = {"app_user": "id", "app_list": "id", "app_todo": "id"}

UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {"app_user": ("user_name", "email")}

# relation name -> (child table, child column, parent table, parent column).
# The source DDL declares the todo-to-list key on creator_id by mistake; the
# intended column, list_id, is the one checked.
FOREIGN_KEYS: dict[str, tuple[str, str, str, str]] = {
    "list_creator": ("app_list", "creator_id", "app_user", "id"),
    "todo_creator": ("app_todo", "creator_id", "app_user", "id"),
    "todo_list": ("app_todo", "list_id", "app_list", "id"),
}
