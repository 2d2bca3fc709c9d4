"""Reading the source tables with their explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from listwise.session import checkpoint_root
from listwise.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet`` with its declared schema.

    The explicit schema skips inference and pins ids to bigint and times to
    timestamp_ntz, so the session's time zone never shifts a value. Jobs over
    the tables store intermediate results, so the checkpoint folder is set here.
    """
    checkpoint_root(spark)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table with the column types that its files state."""
    return spark.read.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Sources:
    """The three application tables, read lazily."""

    users: DataFrame
    lists: DataFrame
    todos: DataFrame


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(users=read_table(spark, source_dir, "app_user"),
                   lists=read_table(spark, source_dir, "app_list"),
                   todos=read_table(spark, source_dir, "app_todo"))
