"""Writing tables: append by name, all-or-nothing replacement, CSV and JDBC round trips.

Parquet has no transactions, so a replacement never overwrites in place: the
new contents are written to a fresh directory and the table is pointed at it
only after the write has succeeded. A failed job therefore leaves the previous
contents readable and complete. Earlier version directories are kept; removing
them is a retention decision for the operator.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def new_version_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex}"


def create_table(spark: SparkSession, table: str, schema: StructType, location: str,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Create a Parquet table at an explicit location unless it exists already."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet"
              f"{parts} LOCATION '{location}'")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` taken by name from ``df`` and cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(df: DataFrame, table: str) -> None:
    """Append to a stored table, matching columns by name, never by position."""
    stored = df.sparkSession.table(table).schema
    conform(df, stored).write.mode("append").saveAsTable(table)


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` to a new version directory under ``table_root`` and return its path."""
    path = new_version_path(table_root)
    df.write.mode("errorifexists").parquet(path)
    return path


@contextmanager
def partition_rewrite(spark: SparkSession) -> Iterator[None]:
    """Session settings for reading and rewriting a date-partitioned table, restored after.

    Overwrites replace only the partitions present in the written rows, and a
    table with many partition folders is listed by at most one task per core
    instead of one task per folder.
    """
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic",
                "spark.sql.sources.parallelPartitionDiscovery.parallelism":
                    str(spark.sparkContext.defaultParallelism)}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the partitions of ``table`` that ``rows`` holds; others stay untouched."""
    with partition_rewrite(spark):
        rows.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def point_table_at(spark: SparkSession, table: str, path: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def replace_table(spark: SparkSession, table: str, df: DataFrame, table_root: str) -> str:
    """Replace a table's contents with ``df`` all at once.

    The result is fully written before the table's location switches to it; if
    the query fails, the table still shows its previous contents.
    """
    path = write_version(conform(df, spark.table(table).schema), table_root)
    point_table_at(spark, table, path)
    return path


# Marker written for NULL, so that NULL and the empty string stay distinct in CSV. A text that
# looks like it, an N behind backslashes, is written with one backslash more.
CSV_NULL = "\\N"


def _with_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    return df.withColumns({name: F.regexp_replace(name, pattern, replacement) for name in texts})


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row. Quotes are doubled, so commas, quotes, backslashes and line
    breaks inside values survive; NULL is written as \\N and the empty string as ""."""
    (_with_texts(df, r"\A(\\+N)\z", r"\\$1").write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", CSV_NULL).option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    rows = (spark.read.schema(schema)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("multiLine", True).option("mode", "FAILFAST")
            .csv(path))
    return _with_texts(rows, r"\A\\(\\+N)\z", "$1")


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100,
               properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table, ``batch_size`` rows per insert batch."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table split into ``partitions`` parallel ranges of ``column``."""
    reader = (spark.read.option("preferTimestampNTZ", "true")
              .option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.jdbc(url, table)
