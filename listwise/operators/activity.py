"""User activity: the (user, day) set that every activity KPI is defined on.

A user id is active on day d when some todo row has that creator id and a
creation time on calendar date d. Filters are written on the bare
``created_at`` column so that they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwise.functions.dates import as_date, date_of, day_start


def created_between(todos: DataFrame, first_day: dt.date | None = None,
                    end_day: dt.date | None = None) -> DataFrame:
    """Todos created on a date in [first_day, end_day), either end optional."""
    out = todos
    if first_day is not None:
        out = out.where(F.col("created_at") >= day_start(first_day))
    if end_day is not None:
        out = out.where(F.col("created_at") < day_start(end_day))
    return out


def active_days(todos: DataFrame, first_day: dt.date | None = None,
                end_day: dt.date | None = None) -> DataFrame:
    """Distinct (user_id, day) pairs with activity in [first_day, end_day)."""
    return (created_between(todos, first_day, end_day)
            .where(F.col("creator_id").isNotNull())
            .select(F.col("creator_id").alias("user_id"), date_of("created_at").alias("day"))
            .distinct())


def with_previous_day(days: DataFrame) -> DataFrame:
    """Adds each active day's previous active day of the same user (NULL for the first).

    The window holds one user's distinct days, bounded by the calendar rather
    than by how many todos the user wrote.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    return days.withColumn("prev_day", F.lag("day").over(w))


def returning_days(todos: DataFrame, as_of: dt.date, gap: int = 30,
                   days: int = 30) -> DataFrame:
    """Active days in [T-days, T-1] that come more than ``gap`` days after the previous one."""
    t = as_date(as_of)
    lo = t - dt.timedelta(days=days)
    return (with_previous_day(active_days(todos, end_day=t))
            .where((F.col("day") >= F.lit(lo)) & F.col("prev_day").isNotNull()
                   & (F.datediff("day", "prev_day") > gap)))


def spells(todos: DataFrame, as_of: dt.date, gap: int = 30) -> DataFrame:
    """Periods of activity separated by more than ``gap`` days without a todo."""
    w = Window.partitionBy("user_id").orderBy("day")
    marked = with_previous_day(active_days(todos, end_day=as_date(as_of))).withColumn(
        "_new", (F.col("prev_day").isNull()
                 | (F.datediff("day", "prev_day") > gap)).cast("int"))
    numbered = marked.withColumn("_spell", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_id", "_spell")
            .agg(F.min("day").alias("spell_start"), F.max("day").alias("spell_end"),
                 F.count(F.lit(1)).cast("int").alias("active_days"))
            .drop("_spell"))


def calendar(spark: SparkSession, first_day: dt.date, n_days: int, name: str = "day") -> DataFrame:
    """One row per day from ``first_day`` for ``n_days`` days."""
    if n_days < 1:
        raise ValueError("a calendar needs at least one day")
    return spark.range(n_days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(name))
