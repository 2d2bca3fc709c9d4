"""Warehouse jobs: table creation, nightly refresh, incremental merge and guarded loads.

Every job writes its results as tables and leaves them consistent when it
fails: replacements go to a new directory and the catalog is switched only
after the write succeeded (``listwise.sources.sinks``); loads validate the
whole input first and append all rows or none.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField, StructType)

from listwise import schemas
from listwise.functions.dates import as_date
from listwise.operators import checks, rollup
from listwise.operators import generate as gen
from listwise.plans import kpis
from listwise.sources import sinks

AGG_TABLE = "agg_daily_user_todo"
DIM_TABLE = "dim_user"
REPORT_TABLE = "kpi_report"

COLUMN_LISTING = StructType([
    StructField("table_name", StringType()), StructField("position", IntegerType()),
    StructField("column_name", StringType()), StructField("data_type", StringType())])


def _columns_of(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, position, column_name, data_type) of catalog tables, positions from 1."""
    rows = []
    for label, table in tables.items():
        for pos, field in enumerate(spark.table(table).schema.fields, start=1):
            rows.append((label, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, COLUMN_LISTING)


def _table_root(spark: SparkSession, table: str) -> str:
    return sinks.table_location(spark, table).rstrip("/").rsplit("/", 1)[0]


def warehouse_schemas(users: DataFrame | None = None) -> dict[str, StructType]:
    """The two derived tables; user_id and registration_dt take the account table's types."""
    out = {}
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        fields = list(schema.fields)
        if users is not None:
            types = {"user_id": users.schema["id"].dataType,
                     "registration_dt": users.schema["registration_dt"].dataType}
            fields = [StructField(f.name, types.get(f.name, f.dataType), True) for f in fields]
        out[name] = StructType(fields)
    return out


def create_warehouse(spark: SparkSession, location: str, namespace: str = "dwh",
                     users: DataFrame | None = None, suffix: str = "") -> DataFrame:
    """Create the namespace and both derived tables if absent; existing rows stay untouched."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    db_location = spark.sql(f"DESCRIBE DATABASE {namespace}").where(
        F.col("info_name") == "Location").first()["info_value"]
    tables = {}
    for name, schema in warehouse_schemas(users).items():
        table = f"{namespace}.{name}{suffix}"
        sinks.create_table(spark, table, schema, f"{db_location}/{name}{suffix}/v-initial")
        tables[name] = table
    return _columns_of(spark, tables)


@dataclass(frozen=True)
class WarehouseTables:
    rollup: str
    dimension: str


def refresh_warehouse(spark: SparkSession, users: DataFrame, todos: DataFrame, location: str,
                      mode: str = rollup.AS_WRITTEN, namespace: str = "dwh") -> WarehouseTables:
    """Rebuild the daily rollup, then the user dimension, replacing both in full.

    In as-written mode the dimension is built from the stored rollup files. Both
    new versions are written before either table is switched, so a failed run
    leaves both tables with their previous contents.
    """
    suffix = "" if mode == rollup.AS_WRITTEN else "_corrected"
    create_warehouse(spark, location, namespace, users, suffix)
    agg, dim = f"{namespace}.{AGG_TABLE}{suffix}", f"{namespace}.{DIM_TABLE}{suffix}"
    agg_path = sinks.write_version(
        sinks.conform(rollup.daily_rollup(todos, users, mode), spark.table(agg).schema),
        _table_root(spark, agg))
    if mode == rollup.AS_WRITTEN:
        stored = spark.read.schema(spark.table(agg).schema).parquet(agg_path)
        dimension = rollup.dimension_from_rollup(stored)
    else:
        dimension = rollup.user_dimension_corrected(todos, users)
    dim_path = sinks.write_version(sinks.conform(dimension, spark.table(dim).schema),
                                   _table_root(spark, dim))
    previous = sinks.table_location(spark, agg)
    sinks.point_table_at(spark, agg, agg_path)
    try:
        sinks.point_table_at(spark, dim, dim_path)
    except Exception:
        sinks.point_table_at(spark, agg, previous)
        raise
    return WarehouseTables(agg, dim)


def create_rollup_table(spark: SparkSession, table: str, location: str,
                        users: DataFrame | None = None) -> None:
    """A corrected daily rollup table partitioned by date, for incremental merges."""
    schema = warehouse_schemas(users)[AGG_TABLE]
    sinks.create_table(spark, table, schema, location, partition_by=("date",))


def merge_batch_into_rollup(spark: SparkSession, table: str, batch: DataFrame,
                            todos: DataFrame, users: DataFrame) -> None:
    """Fold a batch of new todos into a stored corrected rollup, rewriting only touched days.

    The (user, date) groups the batch touches are recomputed over the stored
    todos plus the batch; the new rows of the touched dates are rebalanced on
    the date (a date too large for one writer is split), checkpointed and
    written with dynamic partition overwrite, so date partitions without batch
    rows are never rewritten.
    """
    touched = rollup.dated_todos(batch, users).select("creator_id", "date").distinct().checkpoint()
    # Stored todos outside the batch's dates can't change its groups; those without a time may.
    span = touched.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    created = F.col("created_at")
    near = created.isNull() | ((created >= F.lit(span["first"]).cast("timestamp_ntz"))
                               & (created < F.date_add(F.lit(span["last"]), 1).cast("timestamp_ntz")))
    all_rows = rollup.dated_todos(todos.where(near).unionByName(batch), users)
    recomputed = rollup.rollup_dated(
        all_rows.join(touched, ["creator_id", "date"], "left_semi"), users, rollup.CORRECTED)
    with sinks.partition_rewrite(spark):
        stored = spark.table(table)
        touched_dates = touched.select("date").distinct()
        kept = (stored.join(touched_dates, "date", "left_semi")
                .join(touched.withColumnRenamed("creator_id", "user_id"), ["user_id", "date"],
                      "left_anti"))
        new_rows = (sinks.conform(kept.unionByName(recomputed.select(*kept.columns)),
                                  stored.schema)
                    .hint("rebalance", "date").checkpoint(eager=True))
    sinks.overwrite_partitions(spark, table, new_rows)


def append_todo_batch(spark: SparkSession, batch: DataFrame, table: str, users: DataFrame,
                      lists: DataFrame) -> DataFrame:
    """Validate a todo batch against itself and the stored tables; append it only if clean.

    The violations are checkpointed before anything is written, so the returned
    report describes the batch as it met the stored table.
    """
    violations = checks.batch_violations(batch, spark.table(table), users, lists)
    violations = violations.checkpoint(eager=True)
    if violations.isEmpty():
        sinks.append_rows(batch, table)
    return violations


def upsert_kpi_report(spark: SparkSession, users: DataFrame, lists: DataFrame, todos: DataFrame,
                      as_of: dt.date, location: str, namespace: str = "dwh") -> str:
    """Compute the dashboard row for ``as_of`` and upsert it into the KPI report table."""
    t = as_date(as_of)
    row = kpis.dashboard(users, lists, todos, t)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    table = f"{namespace}.{REPORT_TABLE}"
    db_location = spark.sql(f"DESCRIBE DATABASE {namespace}").where(
        F.col("info_name") == "Location").first()["info_value"]
    sinks.create_table(spark, table, row.schema, f"{db_location}/{REPORT_TABLE}/v-initial")
    others = spark.table(table).where(F.col("as_of") != F.lit(t))
    sinks.replace_table(spark, table, others.unionByName(row), _table_root(spark, table))
    return table


def quarantine_todos(todos: DataFrame, users: DataFrame, lists: DataFrame,
                     path: str) -> tuple[DataFrame, DataFrame]:
    """Store every todo row once, split into clean rows and failing ones with their reasons.

    One job writes both, as the partitions ``failing=false`` and
    ``failing=true`` of ``path``; returns the two as stored.
    """
    flagged = checks.quarantine_reasons(todos, users, lists).withColumn("failing", F.size("reasons") > 0)
    flagged.write.mode("errorifexists").partitionBy("failing").parquet(path)
    stored = todos.sparkSession.read.schema(flagged.schema).parquet(path)
    return (stored.where(~F.col("failing")).drop("reasons", "failing"),
            stored.where("failing").drop("failing"))


SOURCE_COLUMN_LISTING = StructType([
    StructField("table_name", StringType()), StructField("position", IntegerType()),
    StructField("column_name", StringType()), StructField("data_type", StringType()),
    StructField("required", BooleanType()), StructField("max_length", IntegerType()),
    StructField("refers_to", StringType())])


def create_source_tables(spark: SparkSession, location: str, tables: dict[str, DataFrame],
                         namespace: str = "app") -> DataFrame:
    """Create the three typed source tables and record their constraints in the catalog.

    Parquet tables keep NOT NULL, keys and references only as metadata, so they
    are stored as table properties; ``listwise.operators.checks`` enforces them.
    The result lists every column of the created tables with its constraints.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    db_location = spark.sql(f"DESCRIBE DATABASE {namespace}").where(
        F.col("info_name") == "Location").first()["info_value"]
    refs = {(child, col): f"{parent}.{key}"
            for child, col, parent, key in schemas.FOREIGN_KEYS.values()}
    rows = []
    for name in schemas.SOURCE_TABLES:
        schema = tables[name].schema
        table = f"{namespace}.{name}"
        sinks.create_table(spark, table, schema, f"{db_location}/{name}/v-initial")
        required = schemas.REQUIRED_COLUMNS[name]
        props = {"constraint.primary_key": schemas.PRIMARY_KEYS[name],
                 "constraint.required": ",".join(required)}
        if name in schemas.UNIQUE_COLUMNS:
            props["constraint.unique"] = ",".join(schemas.UNIQUE_COLUMNS[name])
        for col, limit in schemas.MAX_LENGTHS[name].items():
            props[f"constraint.max_length.{col}"] = str(limit)
        for (child, col), target in refs.items():
            if child == name:
                props[f"constraint.references.{col}"] = target
        assignments = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({assignments})")
        limits = schemas.MAX_LENGTHS[name]
        for pos, field in enumerate(spark.table(table).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(),
                         field.name in required, limits.get(field.name),
                         refs.get((name, field.name))))
    return spark.createDataFrame(rows, SOURCE_COLUMN_LISTING)


def generate_and_load(spark: SparkSession, location: str, n_users: int, n_lists: int,
                      n_todos: int, as_of: dt.date, seed: int,
                      namespace: str = "generated") -> DataFrame:
    """Generate related users, lists and todos, validate all three, then append parents first.

    Ids continue after the largest id already stored, so a rerun appends new
    rows instead of colliding. Nothing is appended unless all three generated
    tables pass every check together with the stored rows. Each table is
    generated once, into a folder beside the stored one; the checks and the
    append read it from there.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    db_location = spark.sql(f"DESCRIBE DATABASE {namespace}").where(
        F.col("info_name") == "Location").first()["info_value"]
    names = {"app_user": f"{namespace}.app_user", "app_list": f"{namespace}.app_list",
             "app_todo": f"{namespace}.app_todo"}
    for name, table in names.items():
        sinks.create_table(spark, table, schemas.SOURCE_SCHEMAS[name],
                           f"{db_location}/{name}/v-initial")
    stored = {name: spark.table(t) for name, t in names.items()}

    def next_id(name: str) -> int:
        top = stored[name].agg(F.max("id")).first()[0]
        return (top or 0) + 1

    def staged(name: str, rows: DataFrame) -> DataFrame:
        schema = schemas.SOURCE_SCHEMAS[name]
        path = sinks.write_version(sinks.conform(rows, schema), f"{db_location}/{name}")
        return spark.read.schema(schema).parquet(path)

    users = staged("app_user", gen.users(spark, n_users, as_of, seed, next_id("app_user")))
    lists = staged("app_list", gen.lists(users, n_lists, seed, next_id("app_list")))
    todos = staged("app_todo", gen.todos(users, lists, n_todos, seed, next_id("app_todo")))
    combined = {"app_user": stored["app_user"].unionByName(users),
                "app_list": stored["app_list"].unionByName(lists),
                "app_todo": stored["app_todo"].unionByName(todos)}
    checks.assert_valid(checks.validation_report(combined, as_of))
    for name, frame in (("app_user", users), ("app_list", lists), ("app_todo", todos)):
        sinks.append_rows(frame, names[name])
    return kpis.merge_single_rows([
        spark.table(names["app_user"]).agg(F.count(F.lit(1)).alias("users")),
        spark.table(names["app_list"]).agg(F.count(F.lit(1)).alias("lists")),
        spark.table(names["app_todo"]).agg(F.count(F.lit(1)).alias("todos"))])
