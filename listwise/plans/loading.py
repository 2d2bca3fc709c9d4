"""Loading the source tables the way their database would: only rows that keep every constraint."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.operators.checks import repeated_keys
from listwise.schemas import MAX_LENGTHS, REQUIRED_COLUMNS, SOURCE_TABLES
from listwise.sources.tables import Sources

LOADED, REJECTED, REPEATED = "loaded", "rejected", "repeated"


def _own_fault(table: str) -> Column:
    """The first reason against a row that the row alone gives, or NULL."""
    missing = reduce(or_, (F.col(c).isNull() for c in REQUIRED_COLUMNS[table]))
    too_long = reduce(or_, (F.length(c) > most for c, most in MAX_LENGTHS[table].items()))
    return F.when(missing, "null_required").when(too_long, "too_long")


def first_holders(accounts: DataFrame) -> DataFrame:
    """Ids of the accounts that load when each needs a name and an e-mail that no loaded one has.

    Accounts load in order of their ids. Those first in line for both their
    name and their e-mail load together; whoever shares either with them is out,
    and the rest line up again. Most accounts are settled in the first round,
    later ones hold only those that wait behind an account that itself waits.
    """
    waiting = accounts.select("id", "user_name", "email").checkpoint()
    loaded = waiting.select("id").limit(0)
    while not waiting.isEmpty():
        first = [waiting.groupBy(c).agg(F.min("id").alias(f"_first_{c}")) for c in ("user_name", "email")]
        lined_up = (waiting.join(first[0], "user_name").join(first[1], "email")
                    .withColumn("_loads", (F.col("id") == F.col("_first_user_name"))
                                & (F.col("id") == F.col("_first_email"))).checkpoint())
        loads = lined_up.where("_loads")
        loaded = loaded.union(loads.select("id"))
        waiting = (lined_up.where("not _loads").select("id", "user_name", "email")
                   .join(loads.select("user_name"), "user_name", "left_anti")
                   .join(loads.select("email"), "email", "left_anti").checkpoint())
    return loaded


def _store(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    rows.write.mode(mode).partitionBy("state").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _decided(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.lit(1).cast("long").alias("copies"),
                       F.when(F.col("reason").isNull(), LOADED).otherwise(REJECTED).alias("state"))


def _ids(stored: DataFrame, name: str) -> DataFrame:
    return stored.where(F.col("state") == LOADED).select(F.col("id").alias(name))


def load_valid_sources(sources: Sources, location: str) -> DataFrame:
    """Split accounts, lists and todos into loaded and rejected rows; returns the rejected ones by reason.

    Each table is stored below ``location``, partitioned by ``state`` (loaded
    or rejected), with the first ``reason`` that applies: null_required,
    too_long, unknown_parent (its account or list wasn't loaded) or not_unique.
    Of todos that share an id the smallest by value loads. Equal rejected ones
    are one stored row, and ``copies`` says how many; the partition
    ``repeated`` keeps them as they came.
    """
    users = sources.users.withColumn("reason", _own_fault("app_user"))
    holders = first_holders(users.where("reason is null")).select(F.col("id").alias("_holder"))
    users = (users.join(holders, F.col("id") == F.col("_holder"), "left")
             .withColumn("reason", F.coalesce("reason", F.when(F.col("_holder").isNull(), "not_unique"))).drop("_holder"))
    accounts = _store(_decided(users), f"{location}/app_user")

    orphan = F.when(F.col("_uid").isNull(), "unknown_parent")
    lists = (sources.lists.join(_ids(accounts, "_uid"), F.col("creator_id") == F.col("_uid"), "left")
             .withColumn("reason", F.coalesce(_own_fault("app_list"), orphan)).drop("_uid"))
    lists = _store(_decided(lists), f"{location}/app_list")

    orphan = F.when(F.col("_uid").isNull() | F.col("_lid").isNull(), "unknown_parent")
    repeated = repeated_keys(sources.todos).select(F.col("id").alias("_rid"))
    todos = (sources.todos.join(_ids(accounts, "_uid"), F.col("creator_id") == F.col("_uid"), "left")
             .join(_ids(lists, "_lid"), F.col("list_id") == F.col("_lid"), "left")
             .join(repeated, F.col("id") == F.col("_rid"), "left")
             .withColumn("reason", F.coalesce(_own_fault("app_todo"), orphan)))
    undecided = F.col("reason").isNull() & F.col("_rid").isNotNull()
    stored = _store(_decided(todos).withColumn("state", F.when(undecided, REPEATED).otherwise(F.col("state")))
                    .drop("_uid", "_lid", "_rid"), f"{location}/app_todo")
    stored = _store(_one_of_each_id(stored.where(F.col("state") == REPEATED), sources.todos.columns),
                    f"{location}/app_todo", "append")
    rejected = [t.where(F.col("state") == REJECTED).groupBy(F.lit(name).alias("table_name"), "id", "reason")
                .agg(F.sum("copies").alias("row_count"))
                for name, t in zip(SOURCE_TABLES, (accounts, lists, stored))]
    return reduce(DataFrame.union, rejected)


def _one_of_each_id(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The smallest row of each id as loaded, and all others with their number as not_unique."""
    value = F.struct(*columns)
    distinct = rows.groupBy(*columns).agg(F.count("*").alias("_rows")).checkpoint()
    first = distinct.groupBy(F.col("id").alias("_id")).agg(F.min(value).alias("_first"))
    others = F.col("_rows") - value.eqNullSafe(F.col("_first")).cast("long")
    split = F.array(
        F.struct(F.lit(None).cast("string").alias("reason"), (F.col("_rows") - others).alias("copies"),
                 F.lit(LOADED).alias("state")),
        F.struct(F.lit("not_unique").alias("reason"), others.alias("copies"), F.lit(REJECTED).alias("state")))
    return (distinct.join(first, F.col("id") == F.col("_id")).select(*columns, F.inline(split))
            .where("copies > 0"))
