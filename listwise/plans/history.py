"""Every version of the user dimension, where the nightly rebuild keeps only the last.

A run appends one partition, named after its date, with the accounts that are
new or differ from their version before. Nothing stored is rewritten: a
version's end is the date of the next one and is found when the table is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from listwise.functions.dates import as_date
from listwise.schemas import DIM_USER
from listwise.sources import sinks


def create_dimension_history(spark: SparkSession, table: str, location: str) -> None:
    sinks.create_table(spark, table, StructType([*DIM_USER.fields]).add("valid_from", DateType()), location,
                       partition_by=("valid_from",))


def record_dimension(dimension: DataFrame, table: str, run_date: dt.date) -> None:
    """Store the accounts of ``dimension`` that differ from their version before ``run_date``.

    A repeated run replaces its own partition. Runs go forward in time: one
    before the last stored run would change what the later ones compared with.
    """
    spark, day = dimension.sparkSession, as_date(run_date)
    stored = spark.table(table)
    if not stored.where(F.col("valid_from") > F.lit(day)).isEmpty():
        raise ValueError(f"{table} already holds a run after {day}")
    row = F.struct(*DIM_USER.fieldNames())
    latest = (stored.where(F.col("valid_from") < F.lit(day)).groupBy("user_id")
              .agg(F.max_by(row, "valid_from").alias("_latest")))
    changed = (sinks.conform(dimension, DIM_USER).withColumn("_row", row).join(latest, "user_id", "left")
               .where(~F.col("_row").eqNullSafe(F.col("_latest"))).select("_row.*").checkpoint())
    # With its partition named, an overwrite without rows empties it.
    spark.sql(f"INSERT OVERWRITE {table} PARTITION (valid_from = DATE '{day}') SELECT * FROM {{changed}}",
              changed=changed)


def dimension_versions(spark: SparkSession, table: str) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, which is NULL for the current one."""
    runs = Window.partitionBy("user_id").orderBy("valid_from")
    return spark.table(table).withColumn("valid_to", F.lead("valid_from").over(runs))
