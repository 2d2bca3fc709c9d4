"""Keeping the daily rollup and daily active users current over a stream of todo files.

Todo files arrive in a folder in any order, late rows included. Each micro-batch
is reduced to counts of its own, stored in folders named after date and batch.
The rows of the dates it touched are then rebuilt from the stored counts of all
batches, never from the output table. So whatever a killed micro-batch left half
written, its replay writes the same folders and the same dates again, and no
file is lost or counted twice. No watermark is set: no row is ever too late.

The output table is partitioned by date and written with dynamic partition
overwrite, so a micro-batch reads and rewrites only the dates it touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from listwise.functions.dates import date_of
from listwise.operators.rollup import dated_todos, with_accounts
from listwise.plans.jobs import create_rollup_table
from listwise.schemas import APP_TODO
from listwise.sources import sinks

ACTIVE_USERS = StructType([StructField("day", DateType()), StructField("active_users", LongType())])


def todo_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Todo files of a folder as a stream, read with the declared schema."""
    return (spark.readStream.schema(APP_TODO)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(input_dir))


def _stored_counts(spark: SparkSession, folder: str, schema: StructType, day: str, days: list) -> DataFrame:
    """The counts of all batches for some days; a missing day has a folder of its own."""
    names = ["__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat() for d in days]
    return (spark.read.schema(schema).option("basePath", folder)
            .parquet(*(f"{folder}/{day}={name}" for name in names)))


def _keep_current(todos: DataFrame, table: str, day: str, folder: str, checkpoint_dir: str, available_now: bool,
                  count: Callable[[DataFrame], DataFrame], total: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Start a stream that keeps ``table``, partitioned by ``day``, equal to ``total(count(all todos))``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = count(batch).withColumn("batch", F.lit(batch_id)).checkpoint()
        # One entry for each calendar date of the batch.
        days = [row[day] for row in counts.select(day).distinct().collect()]
        if not days:
            return
        (counts.hint("rebalance", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(day, "batch").parquet(folder))
        with sinks.partition_rewrite(spark):
            rows = total(_stored_counts(spark, folder, counts.schema, day, days))
            rows = sinks.conform(rows, spark.table(table).schema).hint("rebalance", day)
            sinks.overwrite_partitions(spark, table, rows)

    writer = todos.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_daily_rollup(spark: SparkSession, input_dir: str, users: DataFrame, table: str, counts_dir: str,
                       checkpoint_dir: str, available_now: bool = True,
                       max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start the streaming corrected rollup into ``table`` (see ``create_rollup_table``).

    ``counts_dir`` keeps each batch's todos per creator, date and list; it
    belongs to the checkpoint and is kept as long.
    """
    def count(todos: DataFrame) -> DataFrame:
        return (dated_todos(todos, users).groupBy("creator_id", "date", "list_id")
                .agg(F.count("*").alias("todos"), F.count_if("is_finished").alias("finished")))

    def total(counts: DataFrame) -> DataFrame:
        return with_accounts(counts.groupBy("creator_id", "date")
                             .agg(F.sum("todos").cast("int").alias("todo_count"),
                                  F.count_distinct("list_id").cast("int").alias("list_count"),
                                  F.sum("finished").cast("int").alias("finished_count")), users)

    return _keep_current(todo_stream(spark, input_dir, max_files_per_trigger), table, "date", counts_dir,
                         checkpoint_dir, available_now, count, total)


def run_daily_rollup(spark: SparkSession, input_dir: str, users: DataFrame, root: str,
                     namespace: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> str:
    """Process every file that is new in ``input_dir`` and return the rollup table's name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}'")
    table = f"{namespace}.stream_agg_daily_user_todo"
    create_rollup_table(spark, table, f"{root}/stream_rollup", users)
    start_daily_rollup(spark, input_dir, users, table, f"{root}/stream_list_day", checkpoint_dir,
                       max_files_per_trigger=max_files_per_trigger).awaitTermination()
    spark.catalog.refreshTable(table)  # the stream ran in a session of its own
    return table


def run_active_users_by_day(spark: SparkSession, input_dir: str, root: str, namespace: str,
                            checkpoint_dir: str, max_files_per_trigger: int = 1) -> str:
    """Process every new file, keep distinct creators per calendar day, and return the table's name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}'")
    table = f"{namespace}.stream_active_users_by_day"
    sinks.create_table(spark, table, ACTIVE_USERS, f"{root}/active_users", partition_by=("day",))

    def count(todos: DataFrame) -> DataFrame:
        return (todos.where("creator_id is not null and created_at is not null")
                .select(date_of("created_at").alias("day"), "creator_id").distinct())

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("day").agg(F.count_distinct("creator_id").alias("active_users"))

    _keep_current(todo_stream(spark, input_dir, max_files_per_trigger), table, "day", f"{root}/user_day",
                  checkpoint_dir, True, count, total).awaitTermination()
    spark.catalog.refreshTable(table)
    return table
