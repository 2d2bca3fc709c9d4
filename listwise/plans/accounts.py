"""Rewriting accounts in all source tables: merged duplicates, deleted unused ones, and a copy without
personal data."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.functions.dates import months_before
from listwise.functions.texts import normalized
from listwise.operators.generate import LIST_TITLES, TODO_NAMES
from listwise.sources.tables import Sources


def people(users: DataFrame) -> DataFrame:
    """Each account's ``id`` and ``user_id``, the smallest id of the accounts with its e-mail.

    Outer white space and the case of A to Z don't count. An account without an
    e-mail is a person of its own.
    """
    email = normalized(F.col("email"))
    own = users.select("id", F.when(email != "", email).alias("_email"))
    first = own.where("_email is not null").groupBy("_email").agg(F.min("id").alias("user_id"))
    return own.join(first, "_email", "left").select("id", F.coalesce("user_id", "id").alias("user_id"))


def _handed_over(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """The rows with ``creator_id`` replaced where its account was merged into another."""
    return (rows.join(moved, F.col("creator_id") == F.col("_old"), "left")
            .withColumn("creator_id", F.coalesce("_new", "creator_id")).select(rows.columns))


def merge_duplicate_accounts(sources: Sources, location: str) -> DataFrame:
    """Merge accounts that share an e-mail address, and give each person all their lists and todos.

    Writes three tables below ``location``: ``account_person`` (id, user_id)
    with every account, and ``app_list`` and ``app_todo`` with ``creator_id``
    replaced; rows of unknown creators stay as they are. Returns a row for each
    person with the number of accounts, lists and todos, the first registration
    and the last login.
    """
    spark = sources.users.sparkSession
    people(sources.users).write.parquet(f"{location}/account_person")
    person = spark.read.parquet(f"{location}/account_person")
    moved = person.where("id <> user_id").toDF("_old", "_new")
    counts = []
    for name, rows in (("app_list", sources.lists), ("app_todo", sources.todos)):
        _handed_over(rows, moved).write.parquet(f"{location}/{name}")
        counts.append(spark.read.parquet(f"{location}/{name}").groupBy("creator_id")
                      .agg(F.count("*").alias(name)).withColumnRenamed("creator_id", "user_id"))
    merged = (sources.users.join(person, "id").groupBy("user_id")
              .agg(F.count("*").alias("accounts"), F.min("registration_dt").alias("registration_dt"),
                   F.max("last_login_dt").alias("last_login_dt")))
    return (merged.join(counts[0], "user_id", "left").join(counts[1], "user_id", "left")
            .select("user_id", "accounts", "registration_dt", "last_login_dt",
                    F.coalesce("app_list", F.lit(0)).alias("lists"),
                    F.coalesce("app_todo", F.lit(0)).alias("todos")))


def delete_unused_accounts(sources: Sources, as_of: dt.date, location: str, months: int = 12) -> DataFrame:
    """Delete accounts unused for ``months`` before ``as_of`` with what is theirs alone; returns them.

    An account was last used when it registered, logged in or wrote a todo;
    one without any of these times stays. Its todos go. Its lists go with all
    their todos, unless a remaining account wrote in them: the one with the
    smallest id then takes the list over. The remaining ``app_user``,
    ``app_list`` and ``app_todo`` are written below ``location``.
    """
    users, lists, todos = sources.users, sources.lists, sources.todos
    written = todos.groupBy("creator_id").agg(F.max("created_at").alias("_wrote"), F.count("*").alias("_todos"))
    last_used = F.greatest("registration_dt", "last_login_dt", "_wrote")
    unused = last_used < months_before(as_of, months).cast("timestamp_ntz")
    accounts = (users.join(written, F.col("id") == F.col("creator_id"), "left")
                .select(F.col("id").alias("user_id"), last_used.alias("last_used"),
                        F.coalesce("_todos", F.lit(0)).alias("todos_deleted"),
                        F.coalesce(unused, F.lit(False)).alias("_unused")).checkpoint())
    deleted, remaining = accounts.where("_unused").drop("_unused"), accounts.where("not _unused")

    left = lists.join(deleted, F.col("creator_id") == F.col("user_id")).select(F.col("id").alias("_list"), "user_id")
    heirs = (todos.select("list_id", "creator_id").distinct()
             .join(left, F.col("list_id") == F.col("_list"), "left_semi")
             .join(remaining, F.col("creator_id") == F.col("user_id"), "left_semi")
             .groupBy("list_id").agg(F.min("creator_id").alias("_heir")))
    left = (left.join(heirs, F.col("_list") == F.col("list_id"), "left")
            .select("_list", "_heir", F.col("user_id").alias("_owner")).checkpoint())

    kept = {
        "app_user": users.join(deleted, F.col("id") == F.col("user_id"), "left_anti"),
        "app_list": (lists.join(left, F.col("id") == F.col("_list"), "left")
                     .where("_list is null or _heir is not null")
                     .withColumn("creator_id", F.coalesce("_heir", "creator_id")).select(lists.columns)),
        "app_todo": (todos.join(deleted, F.col("creator_id") == F.col("user_id"), "left_anti")
                     .join(left.where("_heir is null"), F.col("list_id") == F.col("_list"), "left_anti"))}
    for name, rows in kept.items():
        rows.write.parquet(f"{location}/{name}")
    fates = left.groupBy("_owner").agg(F.count_if(F.col("_heir").isNull()).alias("_deleted"),
                                       F.count("_heir").alias("_passed_on"))
    return (deleted.join(fates, F.col("user_id") == F.col("_owner"), "left")
            .select("user_id", "last_used", "todos_deleted", F.coalesce("_deleted", F.lit(0)).alias("lists_deleted"),
                    F.coalesce("_passed_on", F.lit(0)).alias("lists_passed_on")))


class Pseudonyms:
    """Replacements that only the secret links to a value: keyed SHA-256 with an inner and an outer key.

    Both keys stand in the query plan, so the event log of the run is as secret
    as the secret itself.
    """

    def __init__(self, secret: str):
        self._inner, self._outer = (F.lit(hashlib.sha256(f"{side}:{secret}".encode()).hexdigest())
                                    for side in ("inner", "outer"))

    def of(self, kind: str, *values: Column) -> Column:
        """64 hexadecimal digits, equal for equal values of one kind; null for null."""
        sized = [part for value in values for part in (F.octet_length(value), F.lit(":"), value)]
        inner = F.sha2(F.concat(self._inner, F.lit(f"{kind}:"), *sized), 256)
        return F.sha2(F.concat(self._outer, inner), 256)

    def unless(self, kind: str, value: str, known: tuple[str, ...]) -> Column:
        return F.when(F.col(value).isin(*known), F.col(value)).otherwise(self.of(kind, F.col(value)))


def pseudonymize(sources: Sources, secret: str, location: str) -> DataFrame:
    """Write a copy of the source tables without personal data below ``location``; returns its accounts.

    Ids, times and flags stay, so joins and KPIs give the same numbers. Names,
    e-mails, titles and descriptions become pseudonyms: within a column equal
    values get equal ones and others don't, null stays null. Stock titles and
    todo names stay. Password digests are replaced by values of their own row,
    so that not even equal passwords show. Another secret gives another copy.
    """
    named = Pseudonyms(secret)
    spark = sources.users.sparkSession
    password = named.of("password", F.col("id").cast("string"), F.coalesce("password_hash", F.lit("")))
    copies = {
        "app_user": sources.users.withColumns({
            "user_name": named.of("user_name", F.col("user_name")),
            "email": F.concat(F.left(named.of("email", F.col("email")), F.lit(52)), F.lit("@example.org")),
            "password_hash": password}),
        "app_list": sources.lists.withColumn("title", named.unless("title", "title", LIST_TITLES)),
        "app_todo": sources.todos.withColumn(
            "description", named.unless("description", "description", TODO_NAMES))}
    for name, copy in copies.items():
        copy.write.parquet(f"{location}/{name}.parquet")
    return spark.read.parquet(f"{location}/app_user.parquet")
