"""Loading todo batches whose ids restarted into a table that knows each row's load.

The table is partitioned by ``load``, the name of the batch that brought a row,
and keeps the id that the row had there as ``batch_id``. A batch is written as
one new partition, which appears as a whole when its job commits, so a load
appends all rows or none, and a repeated load finds its partition and appends
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from listwise.operators.generate import dense_index
from listwise.schemas import APP_TODO
from listwise.sources import sinks

LOADED_TODO = StructType([*APP_TODO.fields]).add("batch_id", LongType()).add("load", StringType())
# The order in which rows get new ids.
NUMBERING = ("id", "description", "created_at", "finished_at", "is_finished", "creator_id", "list_id")


def create_loaded_todos(spark: SparkSession, table: str, location: str) -> None:
    sinks.create_table(spark, table, LOADED_TODO, location, partition_by=("load",))


def renumbered(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch's distinct rows that aren't stored yet, with free ids; ``batch_id`` has the old one.

    A row keeps its id if no stored row and no other row of the batch has it.
    The others are numbered from the largest known id on, without gaps, in an
    order that follows from their values alone. Only stored rows whose id
    occurs in the batch are compared.
    """
    ids = batch.select(F.col("id").alias("_id")).distinct()
    alike = stored.select(*NUMBERING).join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    new = batch.select(*NUMBERING).distinct().subtract(alike).checkpoint()
    taken = alike.select("id").distinct().withColumn("_taken", F.lit(True))
    counted = new.groupBy("id").agg((F.count("*") > 1).alias("_shared"))
    marked = (new.join(counted.join(taken, "id", "left"), "id", "left")
              .withColumn("_keeps", ~F.coalesce("_taken", "_shared", F.lit(True))).checkpoint())
    top = (stored.select("id").union(batch.select("id")).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    numbered = dense_index(marked.where("not _keeps").withColumn("_order", F.struct(*NUMBERING)), "_order")
    columns = [F.col("id").alias("batch_id"), *NUMBERING[1:]]
    return (marked.where("_keeps").select("id", *columns)
            .unionByName(numbered.select((F.col("idx") + top + 1).alias("id"), *columns)))


def repair_todo_batch(batch: DataFrame, table: str, load: str) -> DataFrame:
    """Append the batch's new rows to ``table`` under the name ``load``; returns them as stored.

    A load that is already stored is returned as it is, whatever has been
    appended since.
    """
    spark = batch.sparkSession
    own = F.col("load") == load
    if spark.table(table).where(own).isEmpty():
        rows = renumbered(batch, spark.table(table)).withColumn("load", F.lit(load))
        sinks.overwrite_partitions(spark, table, sinks.conform(rows, LOADED_TODO))
    return spark.table(table).where(own).select("id", "batch_id", *NUMBERING[1:])
