"""The warehouse rollups and the row-level operations they are built from.

``daily_rollup`` and ``user_dimension`` reproduce the nightly warehouse: a
per-user-per-day todo rollup and a per-user dimension built from that rollup.
The default ``mode="as_written"`` keeps the warehouse's historical semantics
(its finished count counts every todo, its list total adds daily distinct
counts, its last login is the last todo day, and it covers only users with
todos); ``mode="corrected"`` computes what the column names promise.

Plans aggregate todos before touching the user table: the per-(creator, day)
groups are far fewer than todos, so the join to users runs on the reduced side
and a hot creator never lands in one join task. Lookups that keep every todo read
the todos once; adaptive execution splits the part of a hot key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.functions.dates import date_of, hours_between

AS_WRITTEN = "as_written"
CORRECTED = "corrected"


def _check_mode(mode: str) -> None:
    if mode not in (AS_WRITTEN, CORRECTED):
        raise ValueError(f"mode must be {AS_WRITTEN!r} or {CORRECTED!r}, got {mode!r}")


def _account_keys(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("_uid"), F.col("registration_dt").alias("_reg"))


def todo_user_left_join(todos: DataFrame, users: DataFrame) -> DataFrame:
    """Every todo with its creator's id and registration, NULL when the creator is unknown."""
    accounts = _account_keys(users)
    return (todos.join(accounts, F.col("creator_id") == F.col("_uid"), "left")
            .select(F.col("id").alias("todo_id"), "creator_id", "list_id", "created_at",
                    "is_finished", F.col("_uid").alias("user_id"),
                    F.col("_reg").alias("registration_dt")))


def coalesce_keys(todos: DataFrame, users: DataFrame) -> DataFrame:
    """Per todo, the account id else the creator id, and creation else registration time."""
    accounts = _account_keys(users)
    return (todos.join(accounts, F.col("creator_id") == F.col("_uid"), "left")
            .select(F.col("id").alias("todo_id"),
                    F.coalesce("_uid", "creator_id").alias("user_id"),
                    F.coalesce("created_at", "_reg").alias("activity_ts")))


def dated_todos(todos: DataFrame, users: DataFrame) -> DataFrame:
    """Todo rows keyed by creator and day, where the day falls back to registration.

    Rows with a creation time (all of them on valid data) need no join; only rows
    without one look up their creator's registration.
    """
    dated = todos.where(F.col("created_at").isNotNull()).select(
        "creator_id", date_of("created_at").alias("date"), "list_id", "is_finished")
    accounts = _account_keys(users)
    undated = (todos.where(F.col("created_at").isNull())
               .join(accounts, F.col("creator_id") == F.col("_uid"), "left")
               .select("creator_id", date_of("_reg").alias("date"), "list_id", "is_finished"))
    return dated.unionByName(undated)


def rollup_dated(dated: DataFrame, users: DataFrame, mode: str = AS_WRITTEN) -> DataFrame:
    """The daily rollup of rows already keyed by (creator_id, date)."""
    _check_mode(mode)
    finished = (F.count(F.when(F.col("is_finished"), 1).otherwise(0)) if mode == AS_WRITTEN
                else F.count_if(F.col("is_finished")))
    daily = (dated.groupBy("creator_id", "date")
             .agg(F.count(F.lit(1)).cast("int").alias("todo_count"),
                  F.count_distinct("list_id").cast("int").alias("list_count"),
                  finished.cast("int").alias("finished_count")))
    return with_accounts(daily, users)


def with_accounts(daily: DataFrame, users: DataFrame) -> DataFrame:
    """Rollup rows per creator and day in the warehouse's columns, with the account's registration."""
    accounts = _account_keys(users)
    return (daily.join(accounts, daily["creator_id"] == accounts["_uid"], "left")
            .select(F.coalesce("_uid", "creator_id").alias("user_id"),
                    F.col("_reg").alias("registration_dt"), "date", "todo_count",
                    "list_count", "finished_count"))


def daily_rollup(todos: DataFrame, users: DataFrame, mode: str = AS_WRITTEN) -> DataFrame:
    """One row per (user_id, date) with at least one todo.

    user_id is the matched account's id, which equals the creator id, so the
    groups are formed on the creator id before the account lookup.
    """
    return rollup_dated(dated_todos(todos, users), users, mode)


def dimension_from_rollup(rollup: DataFrame) -> DataFrame:
    """The warehouse user dimension as a rollup of the stored daily rollup."""
    return (rollup.groupBy("user_id", "registration_dt")
            .agg(F.max("date").alias("last_login_date"),
                 F.sum("todo_count").cast("int").alias("total_todo"),
                 F.sum("list_count").cast("int").alias("total_list"),
                 F.sum("finished_count").cast("int").alias("total_finished_todo")))


def user_dimension_corrected(todos: DataFrame, users: DataFrame) -> DataFrame:
    """One row per account: true last login date, distinct lists and finished todos."""
    per_creator = (todos.groupBy("creator_id")
                   .agg(F.count(F.lit(1)).alias("_todos"),
                        F.count_distinct("list_id").alias("_lists"),
                        F.count_if(F.col("is_finished")).alias("_finished")))
    return (users.join(per_creator, users["id"] == per_creator["creator_id"], "left")
            .select(F.col("id").alias("user_id"), "registration_dt",
                    date_of("last_login_dt").alias("last_login_date"),
                    F.coalesce("_todos", F.lit(0)).cast("int").alias("total_todo"),
                    F.coalesce("_lists", F.lit(0)).cast("int").alias("total_list"),
                    F.coalesce("_finished", F.lit(0)).cast("int").alias("total_finished_todo")))


def user_dimension(todos: DataFrame, users: DataFrame, mode: str = AS_WRITTEN) -> DataFrame:
    _check_mode(mode)
    if mode == AS_WRITTEN:
        return dimension_from_rollup(daily_rollup(todos, users, AS_WRITTEN))
    return user_dimension_corrected(todos, users)


def group_by_expressions(todos: DataFrame, users: DataFrame) -> DataFrame:
    """Rows per (account-or-creator id, registration, creation date); NULL keys group together."""
    daily = todos.groupBy("creator_id", date_of("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("row_count"))
    accounts = _account_keys(users)
    return (daily.join(accounts, daily["creator_id"] == accounts["_uid"], "left")
            .select(F.coalesce("_uid", "creator_id").alias("user_id"),
                    F.col("_reg").alias("registration_dt"), "date", "row_count"))


def lookup_creator(lists: DataFrame, users: DataFrame) -> DataFrame:
    """Each list with a known owner, plus the owner's registration and last login."""
    owners = users.select(F.col("id").alias("_uid"), "registration_dt", "last_login_dt")
    return (lists.join(owners, F.col("creator_id") == F.col("_uid"))
            .select(F.col("id").alias("list_id"), "creator_id", "created_at",
                    "registration_dt", "last_login_dt"))


def lookup_list_and_creator(todos: DataFrame, lists: DataFrame, users: DataFrame) -> DataFrame:
    """Each todo with a known creator and list, plus the list's creation and creator's times."""
    creators = users.select(F.col("id").alias("_uid"), "registration_dt", "last_login_dt")
    list_times = lists.select(F.col("id").alias("_lid"), F.col("created_at").alias("list_created_at"))
    return (todos.join(list_times, F.col("list_id") == F.col("_lid"))
            .join(creators, F.col("creator_id") == F.col("_uid"))
            .select(F.col("id").alias("todo_id"), "created_at", "finished_at", "creator_id",
                    "list_id", "list_created_at", "registration_dt", "last_login_dt"))


def count_rows(todos: DataFrame) -> DataFrame:
    return todos.groupBy("creator_id").agg(F.count(F.lit(1)).alias("todo_count"))


def count_distinct_lists(todos: DataFrame) -> DataFrame:
    return (todos.groupBy("creator_id", date_of("created_at").alias("date"))
            .agg(F.count_distinct("list_id").alias("list_count")))


def max_date(todos: DataFrame) -> DataFrame:
    return todos.groupBy("creator_id").agg(date_of(F.max("created_at")).alias("last_date"))


def sum_counts(todos: DataFrame) -> DataFrame:
    """Per creator, sums of daily todo counts and daily distinct-list counts."""
    daily = (todos.groupBy("creator_id", date_of("created_at").alias("date"))
             .agg(F.count(F.lit(1)).alias("todo_count"),
                  F.count_distinct("list_id").alias("list_count")))
    return (daily.groupBy("creator_id")
            .agg(F.sum("todo_count").cast("int").alias("total_todo"),
                 F.sum("list_count").cast("int").alias("total_list")))


def conditional_count(todos: DataFrame) -> DataFrame:
    """Finished count per creator and day, as the warehouse writes it and as intended."""
    return (todos.groupBy("creator_id", date_of("created_at").alias("date"))
            .agg(F.count(F.when(F.col("is_finished"), 1).otherwise(0))
                 .alias("finished_count_reference"),
                 F.count_if(F.col("is_finished")).alias("finished_count_corrected")))


def project_alias(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), "registration_dt",
                        date_of("last_login_dt").alias("last_login_date"))


def derive_column(todos: DataFrame) -> DataFrame:
    return todos.select(F.col("id").alias("todo_id"),
                        date_of("created_at").alias("created_date"),
                        hours_between("created_at", "finished_at").alias("hours_to_finish"))


def case_when(todos: DataFrame) -> DataFrame:
    return todos.select(F.col("id").alias("todo_id"),
                        F.when(F.col("is_finished"), 1).otherwise(0).cast("int")
                        .alias("finished_flag"))


def timestamp_to_date(todos: DataFrame) -> DataFrame:
    return todos.select(F.col("id").alias("todo_id"), date_of("created_at").alias("created_date"))


def filter_finished_before_created(todos: DataFrame) -> DataFrame:
    """Complete rows finished strictly before they were created."""
    complete = F.lit(True)
    for name in todos.columns:
        complete = complete & F.col(name).isNotNull()
    return todos.where(complete & (F.col("finished_at") < F.col("created_at")))


def preview_head(users: DataFrame, n: int = 20) -> DataFrame:
    """The n accounts with the smallest ids, in id order (a per-partition top-n, then a merge)."""
    return users.orderBy("id").limit(n)
