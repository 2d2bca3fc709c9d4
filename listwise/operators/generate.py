"""Distributed, reproducible generation of related users, lists and todos.

Rows start from ``spark.range`` and every column is a hash draw
(``listwise.functions.draws``), so generation runs in parallel with nothing
collected to the driver and the same arguments give the same rows on any
layout. Children pick parents through an equi-join on a dense parent index,
which keeps every draw uniform over the parents however their ids are spread.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwise.functions import draws
from listwise.functions.dates import (as_date, day_start, months_before, ntz_literal,
                                      ntz_to_epoch_seconds)

# Stock list titles and todo names of the application, in its own order.
LIST_TITLES = ("Feed the dog", "Water the flowers", "Learn", "Meditate", "Grocery",
               "Bake Cake", "Write Blog")
TODO_NAMES = ("Planning", "Start", "Check Status", "Postpone", "Call")

# Shares the application shows: 1% admins, 25% finished todos.
ADMIN_PCT = 1
FINISHED_PCT = 25

# Start of the export format's time range.
EXPORT_EPOCH_START = dt.date(2010, 1, 1)


def id_range(spark: SparkSession, n: int, first_id: int = 1) -> DataFrame:
    """Exactly n consecutive ids from ``first_id``; ``spark.range`` splits them over tasks."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return spark.range(first_id, first_id + n).select(F.col("id").cast("bigint").alias("id"))


def dense_index(df: DataFrame, key: str, name: str = "idx") -> DataFrame:
    """Adds a 0-based index in ascending order of a unique, non-NULL key.

    The rows are range-partitioned on the key, so partition p holds keys below
    those of partition p+1, and numbered in place in the order of the key before
    they are checkpointed; each partition then adds the row count of the
    partitions before it. The rows are shuffled once, and only one count per
    partition goes through a single task.
    """
    parts = (df.repartitionByRange(key).sortWithinPartitions(key)
             .withColumns({"_pid": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
             .checkpoint(eager=True))
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (parts.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_at") + F.col("_off")).cast("bigint"))
            .drop("_pid", "_at", "_off"))


def identity_columns(spark: SparkSession, n: int, seed: int, first_id: int = 1) -> DataFrame:
    """User name, full name, e-mail and password digest; names and e-mails are unique by id."""
    ids = id_range(spark, n, first_id)
    user_name = F.concat(draws.invented_word(seed, "user_name:a"), F.lit("."),
                         draws.invented_word(seed, "user_name:b"), F.col("id").cast("string"))
    return ids.select(
        "id", user_name.alias("user_name"), draws.full_name(seed, "full_name").alias("full_name"),
        F.concat(user_name, F.lit("@"), draws.choice(seed, "domain", draws.MAIL_DOMAINS))
        .alias("email"),
        F.sha2(F.concat_ws(":", F.lit(seed), F.lit("password"), F.col("id")), 256)
        .alias("password_hash"))


def users(spark: SparkSession, n: int, as_of: dt.date, seed: int, first_id: int = 1) -> DataFrame:
    """Accounts registered in the 36 months before ``as_of``, each logging in after registering."""
    cap = day_start(as_of)
    start = months_before(as_of, 36).cast("timestamp_ntz")
    base = identity_columns(spark, n, seed, first_id)
    registered = base.withColumn("registration_dt",
                                 draws.timestamp_between(seed, "registration", start, cap))
    return registered.select(
        "id", "user_name", "email", "password_hash", "registration_dt",
        draws.timestamp_between(seed, "last_login", F.col("registration_dt"), cap)
        .alias("last_login_dt"),
        draws.chance(seed, "is_admin", ADMIN_PCT).alias("is_admin"))


def valid_owners(accounts: DataFrame) -> DataFrame:
    """Accounts whose registration and last login are known and in order."""
    return accounts.where(F.col("registration_dt").isNotNull() & F.col("last_login_dt").isNotNull()
                          & (F.col("registration_dt") <= F.col("last_login_dt")))


def lists(accounts: DataFrame, n: int, seed: int, first_id: int = 1) -> DataFrame:
    """Lists owned by uniformly drawn valid accounts, created within the owner's active period."""
    spark = accounts.sparkSession
    owners = dense_index(
        valid_owners(accounts).select(F.col("id").alias("_oid"),
                                      F.col("registration_dt").alias("_reg"),
                                      F.col("last_login_dt").alias("_login")),
        "_oid", "_oidx")
    n_owners = owners.count()
    if n_owners == 0:
        raise ValueError("no account has a registration before its last login")
    drafted = id_range(spark, n, first_id).select(
        "id", F.pmod(draws.draw(seed, "owner"), F.lit(n_owners)).alias("_oidx"))
    joined = drafted.join(owners, "_oidx")
    return joined.select(
        "id", draws.choice(seed, "title", LIST_TITLES).alias("title"),
        draws.timestamp_between(seed, "created_at", F.col("_reg"), F.col("_login"))
        .alias("created_at"),
        F.col("_oid").alias("creator_id"))


def todos(accounts: DataFrame, list_table: DataFrame, n: int, seed: int,
          first_id: int = 1) -> DataFrame:
    """Todos in uniformly drawn valid lists by uniformly drawn valid accounts.

    A todo is created between the later of its list's creation and its
    creator's registration, and the creator's last login. When that range is
    empty the list's owner becomes the creator, whose range always fits. What
    depends on the id alone is drawn after the joins, so it is never shuffled.
    """
    spark = accounts.sparkSession
    valid = valid_owners(accounts).select(F.col("id").alias("_uid"),
                                          F.col("registration_dt").alias("_ureg"),
                                          F.col("last_login_dt").alias("_ulogin"))
    owner_times = valid.select(F.col("_uid").alias("_owner"), F.col("_ureg").alias("_oreg"),
                               F.col("_ulogin").alias("_ologin"))
    valid_lists = (list_table.join(owner_times, list_table["creator_id"] == owner_times["_owner"])
                   .where((F.col("created_at") >= F.col("_oreg"))
                          & (F.col("created_at") <= F.col("_ologin")))
                   .select(F.col("id").alias("_lid"), F.col("created_at").alias("_lcreated"),
                           "_owner", "_ologin"))
    creators = dense_index(valid, "_uid", "_uidx")
    list_index = dense_index(valid_lists, "_lid", "_lidx")
    n_users, n_lists = creators.count(), list_index.count()
    if n_users == 0 or n_lists == 0:
        raise ValueError("todos need at least one valid account and one valid list")
    drafted = id_range(spark, n, first_id).select(
        "id", F.pmod(draws.draw(seed, "creator"), F.lit(n_users)).alias("_uidx"))
    created_by = drafted.join(creators, "_uidx").select(
        "id", "_uid", "_ureg", "_ulogin",
        F.pmod(draws.draw(seed, "list"), F.lit(n_lists)).alias("_lidx"))
    joined = created_by.join(list_index, "_lidx")
    fits = F.greatest("_lcreated", "_ureg") <= F.col("_ulogin")
    placed = joined.select(
        "id", draws.choice(seed, "description", TODO_NAMES).alias("description"),
        draws.chance(seed, "is_finished", FINISHED_PCT).alias("is_finished"),
        F.col("_lid").alias("list_id"),
        F.when(fits, F.col("_uid")).otherwise(F.col("_owner")).alias("creator_id"),
        F.when(fits, F.greatest("_lcreated", "_ureg")).otherwise(F.col("_lcreated")).alias("_lo"),
        F.when(fits, F.col("_ulogin")).otherwise(F.col("_ologin")).alias("_hi"))
    created = placed.withColumn(
        "created_at", draws.timestamp_between(seed, "created_at", F.col("_lo"), F.col("_hi")))
    return created.select(
        "id", "description", "created_at",
        F.when(F.col("is_finished"),
               draws.timestamp_between(seed, "finished_at", F.col("created_at"), F.col("_hi")))
        .alias("finished_at"),
        "is_finished", "creator_id", "list_id")


def timestamps_between(accounts: DataFrame, seed: int) -> DataFrame:
    """Per account with registration <= last login, a uniform time between the two."""
    return valid_owners(accounts).select(
        "id", draws.timestamp_between(seed, "between", F.col("registration_dt"),
                                      F.col("last_login_dt")).alias("value"))


def category(spark: SparkSession, n: int, seed: int,
             words: Sequence[str] = LIST_TITLES) -> DataFrame:
    return id_range(spark, n).select("id", draws.choice(seed, "category", words).alias("value"))


def boolean(spark: SparkSession, n: int, pct: float, seed: int) -> DataFrame:
    return id_range(spark, n).select("id", draws.chance(seed, "boolean", pct).alias("value"))


def foreign_key(spark: SparkSession, n: int, lo: int, hi: int, seed: int) -> DataFrame:
    return id_range(spark, n).select("id", draws.uniform_int(seed, "fk", lo, hi).alias("value"))


def _export_seconds(seed: int, tag: str, as_of: dt.date) -> F.Column:
    lo, hi = ntz_literal(EXPORT_EPOCH_START), day_start(as_of)
    return ntz_to_epoch_seconds(draws.timestamp_between(seed, tag, lo, hi))


def flat_users(spark: SparkSession, n: int, as_of: dt.date, seed: int) -> DataFrame:
    """Export-format user records with independent columns and epoch-second times."""
    name = draws.full_name(seed, "name")
    email = F.concat(F.lower(F.regexp_replace(name, " ", ".")), F.col("id").cast("string"),
                     F.lit("@"), draws.choice(seed, "domain", draws.MAIL_DOMAINS))
    return id_range(spark, n).select(
        "id", name.alias("name"), email.alias("email"),
        draws.password(seed, "password").alias("password"),
        _export_seconds(seed, "registration", as_of).alias("registration_dt"),
        _export_seconds(seed, "last_login", as_of).alias("last_login_dt"),
        draws.chance(seed, "is_admin", 50).alias("is_admin"))


def flat_lists(spark: SparkSession, n: int, n_users: int, as_of: dt.date, seed: int) -> DataFrame:
    """Export-format list records: a full name as title, epoch time and a uniform creator."""
    return id_range(spark, n).select(
        "id", draws.full_name(seed, "title").alias("title"),
        _export_seconds(seed, "created_at", as_of).alias("created_at"),
        draws.uniform_int(seed, "creator", 1, n_users).alias("creator_id"))
