"""Source-table constraints as validation jobs.

Each check returns a DataFrame of violations, empty on valid data, so that a
load can refuse to proceed when any is non-empty. The checks aggregate before
they join: repeated keys are counted with partial aggregation, and orphan
references are first reduced to the distinct missing keys, so a hot key (an
automation account writing a large share of all todos) never funnels its rows
through one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.functions.dates import day_start
from listwise.schemas import (FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, REQUIRED_COLUMNS,
                              SOURCE_TABLES, UNIQUE_COLUMNS)


class ValidationError(RuntimeError):
    """Raised when a load meets constraint violations."""


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def null_counts(table_name: str, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """NULL count per column in one pass, as (table_name, column_name, null_count) rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                      for c in columns])
    return (counts.select(F.inline(pairs))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("null_count").cast("bigint").alias("null_count")))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([null_counts(t, tables[t], REQUIRED_COLUMNS[t]) for t in SOURCE_TABLES])


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Non-NULL key values held by more than one row, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([
        repeated_keys(tables[t], PRIMARY_KEYS[t])
        .select(F.lit(t).alias("table_name"), F.col(PRIMARY_KEYS[t]).alias("id"), "occurrences")
        for t in SOURCE_TABLES])


def check_unique(users: DataFrame) -> DataFrame:
    """Values of unique columns held by more than one account, compared exactly as stored."""
    columns = UNIQUE_COLUMNS["app_user"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("shared_value"))
                      for c in columns])
    return (users.select(F.inline(pairs)).where(F.col("shared_value").isNotNull())
            .groupBy("column_name", "shared_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def missing_references(child: DataFrame, ref: str, parent: DataFrame,
                       parent_key: str = "id") -> DataFrame:
    """Distinct non-NULL references of ``child`` that match no parent key."""
    refs = child.where(F.col(ref).isNotNull()).select(F.col(ref).alias("_ref")).distinct()
    keys = parent.select(F.col(parent_key).alias("_key"))
    return refs.join(keys, refs["_ref"] == keys["_key"], "left_anti")


def orphans(child: DataFrame, ref: str, parent: DataFrame, parent_key: str = "id",
            child_key: str = "id") -> DataFrame:
    """Child rows whose reference matches no parent, as (child_id, missing_id)."""
    missing = missing_references(child, ref, parent, parent_key)
    return (child.join(missing, child[ref] == missing["_ref"], "left_semi")
            .select(F.col(child_key).alias("child_id"), F.col(ref).alias("missing_id")))


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for relation, (child, ref, parent, key) in FOREIGN_KEYS.items():
        frames.append(orphans(tables[child], ref, tables[parent], key)
                      .select(F.lit(relation).alias("relation"), "child_id", "missing_id"))
    return _union_all(frames).distinct()


def long_values(table: str, df: DataFrame) -> DataFrame:
    """Values of one table longer than their declared limit, in code points as stored."""
    frames = [df.where(F.length(column) > limit)
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "id",
                      F.length(column).cast("int").alias("value_length"))
              for column, limit in MAX_LENGTHS[table].items()]
    return _union_all(frames)


def check_max_length(tables: dict[str, DataFrame]) -> DataFrame:
    """Strings longer than their declared limit, in Unicode code points as stored."""
    return _union_all([long_values(t, tables[t]) for t in MAX_LENGTHS]).distinct()


def _account_and_list_time_rules(users: DataFrame, lists: DataFrame,
                                 as_of: dt.date) -> DataFrame:
    """(id, _rules) for accounts and lists: the time rules each row breaks."""
    cap = day_start(as_of)
    login, reg = F.col("last_login_dt"), F.col("registration_dt")
    user_rules = users.select(
        "id", F.array_compact(F.array(
            F.when(login < reg, F.lit("user_login_before_registration")),
            F.when(login > cap, F.lit("user_login_after_today")))).alias("_rules"))
    owners = users.select(F.col("id").alias("_uid"), F.col("registration_dt").alias("_reg"),
                          F.col("last_login_dt").alias("_login"))
    list_rules = (lists.join(owners, F.col("creator_id") == F.col("_uid"))
                  .select("id", F.array_compact(F.array(
                      F.when(F.col("created_at") < F.col("_reg"),
                             F.lit("list_before_owner_registration")),
                      F.when(F.col("created_at") > F.col("_login"),
                             F.lit("list_after_owner_login")))).alias("_rules")))
    return user_rules.unionByName(list_rules)


def _explode_rules(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode("_rules").alias("rule"), "id").distinct()


def temporal_violations(users: DataFrame, lists: DataFrame, todos: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """Rows whose times break the ordering rules, as distinct (rule, id).

    A comparison with a NULL or a missing parent breaks no rule.
    """
    todo_rules = _todo_time_rules(todos, lists, users).select("id", "_rules")
    return _explode_rules(_account_and_list_time_rules(users, lists, as_of)
                          .unionByName(todo_rules))


def _todo_time_rules(todos: DataFrame, lists: DataFrame, users: DataFrame) -> DataFrame:
    """Todos with their list's creation and creator's last login, and their broken time rules."""
    list_times = lists.select(F.col("id").alias("_lid"), F.col("created_at").alias("_list_created"))
    logins = users.select(F.col("id").alias("_uid"), F.col("last_login_dt").alias("_login"))
    joined = (todos.join(list_times, F.col("list_id") == F.col("_lid"), "left")
              .join(logins, F.col("creator_id") == F.col("_uid"), "left"))
    created, finished, login = F.col("created_at"), F.col("finished_at"), F.col("_login")
    return joined.withColumn("_rules", F.array_compact(F.array(
        F.when(created < F.col("_list_created"), F.lit("todo_before_list")),
        F.when(finished < created, F.lit("todo_finished_before_created")),
        F.when((created > login) | (finished > login), F.lit("todo_after_creator_login")))))


def check_export_order(user_export: DataFrame) -> DataFrame:
    return (user_export.where(F.col("last_login_dt") < F.col("registration_dt"))
            .select("id", "registration_dt", "last_login_dt"))


def _counts(frame: DataFrame, check_name: str, rule: F.Column) -> DataFrame:
    """(check_name, rule, violations) with one row per rule that has rows in ``frame``."""
    return (frame.groupBy(rule.alias("rule")).agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(check_name).alias("check_name"), "rule", "violations"))


def todo_row_checks(todos: DataFrame, users: DataFrame, lists: DataFrame) -> DataFrame:
    """Every todo row with what the todo checks need, from one pass over the todos.

    Adds the matched account (``_uid``, NULL when unknown), the matched list
    (``_lid``), ``_rid`` (the id when it is repeated) and ``_rules`` (broken
    time rules). Lookups are on unique keys, so the row count is unchanged.
    """
    repeated = repeated_keys(todos, "id").select(F.col("id").alias("_rid"))
    base = _todo_time_rules(todos, lists, users)
    return base.join(repeated, base["id"] == repeated["_rid"], "left")


def misplaced_todos(todos: DataFrame, users: DataFrame, lists: DataFrame) -> DataFrame:
    """Todos with an unknown list or creator (``relation``, ``missing_id``) or a broken time ``rule``.

    Lists and creators are looked up apart, each with no more of a todo than its
    rules need, so the shuffles stay narrow however wide the todos are.
    """
    known_lists = lists.select(F.col("id").alias("_key"), F.col("created_at").alias("_list_created"))
    logins = users.select(F.col("id").alias("_key"), F.col("last_login_dt").alias("_login"))
    in_lists = (todos.where(F.col("list_id").isNotNull())
                .select("id", F.col("list_id").alias("missing_id"), "created_at")
                .join(known_lists, F.col("missing_id") == F.col("_key"), "left")
                .select("id", "missing_id", F.when(F.col("_key").isNull(), F.lit("todo_list")).alias("relation"),
                        F.when(F.col("created_at") < F.col("_list_created"), F.lit("todo_before_list"))
                        .alias("rule")))
    by_creators = (todos.where(F.col("creator_id").isNotNull())
                   .select("id", F.col("creator_id").alias("missing_id"),
                           F.greatest("created_at", "finished_at").alias("_latest"))
                   .join(logins, F.col("missing_id") == F.col("_key"), "left")
                   .select("id", "missing_id",
                           F.when(F.col("_key").isNull(), F.lit("todo_creator")).alias("relation"),
                           F.when(F.col("_latest") > F.col("_login"), F.lit("todo_after_creator_login"))
                           .alias("rule")))
    finished_early = (todos.where(F.col("finished_at") < F.col("created_at"))
                      .select("id", F.lit(None).alias("missing_id"), F.lit(None).alias("relation"),
                              F.lit("todo_finished_before_created").alias("rule")))
    return (_union_all([in_lists, by_creators, finished_early])
            .where(F.col("relation").isNotNull() | F.col("rule").isNotNull()))


def validation_report(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Every violation of the six checks as (check_name, rule, violations); empty when clean.

    NULLs, repeated ids and long texts are found in plain passes over each
    table. Only the todos that ``misplaced_todos`` finds are stored, without
    their texts.
    """
    users, lists, todos = tables["app_user"], tables["app_list"], tables["app_todo"]
    misplaced = misplaced_todos(todos, users, lists).checkpoint(eager=True)
    table_rule = F.concat_ws(".", "table_name", "column_name")
    nulls = _union_all([null_counts("app_user", users, REQUIRED_COLUMNS["app_user"]),
                        null_counts("app_list", lists, REQUIRED_COLUMNS["app_list"]),
                        null_counts("app_todo", todos, REQUIRED_COLUMNS["app_todo"])])
    repeated = _union_all([
        repeated_keys(users, "id").select(F.lit("app_user").alias("table_name"), "id"),
        repeated_keys(lists, "id").select(F.lit("app_list").alias("table_name"), "id"),
        repeated_keys(todos, "id").select(F.lit("app_todo").alias("table_name"), "id")])
    orphaned = _union_all([
        orphans(lists, "creator_id", users).select(F.lit("list_creator").alias("relation"),
                                                   "child_id", "missing_id"),
        misplaced.where(F.col("relation").isNotNull())
        .select("relation", F.col("id").alias("child_id"), "missing_id").distinct()])
    too_long = _union_all([
        long_values("app_user", users).distinct(),
        long_values("app_list", lists).distinct(),
        long_values("app_todo", todos).distinct()])
    timing = _explode_rules(_account_and_list_time_rules(users, lists, as_of)).unionByName(
        misplaced.where(F.col("rule").isNotNull()).select("rule", "id").distinct())
    return _union_all([
        nulls.where(F.col("null_count") > 0).select(
            F.lit("not_null").alias("check_name"), table_rule.alias("rule"),
            F.col("null_count").alias("violations")),
        _counts(repeated, "primary_key", F.col("table_name")),
        _counts(check_unique(users), "unique", F.col("column_name")),
        _counts(orphaned, "foreign_key", F.col("relation")),
        _counts(too_long, "max_length", table_rule),
        _counts(timing, "temporal_order", F.col("rule"))])


def assert_valid(report: DataFrame) -> None:
    """Fail the load when the report holds any violation (it has a row for each rule)."""
    found = report.collect()
    if found:
        detail = ", ".join(f"{r['check_name']}:{r['rule']}={r['violations']}" for r in found)
        raise ValidationError(f"constraint violations: {detail}")


def quarantine_reasons(todos: DataFrame, users: DataFrame, lists: DataFrame) -> DataFrame:
    """Every todo row with the sorted names of the rules it breaks (empty when clean).

    Repeated ids are found by aggregation and attached with a join, so a heavily
    repeated id is counted with partial aggregation instead of a window task.
    """
    required = REQUIRED_COLUMNS["app_todo"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    flagged = todo_row_checks(todos, users, lists)
    limit = MAX_LENGTHS["app_todo"]["description"]
    reasons = F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(
        F.when(any_null, F.lit("null_required")),
        F.when(F.col("_rid").isNotNull(), F.lit("repeated_id")),
        F.when(F.col("creator_id").isNotNull() & F.col("_uid").isNull(),
               F.lit("unknown_creator")),
        F.when(F.col("list_id").isNotNull() & F.col("_lid").isNull(),
               F.lit("unknown_list")),
        F.when(F.length("description") > limit, F.lit("description_too_long")))),
        F.col("_rules"))))
    return flagged.select(*todos.columns, reasons.alias("reasons"))


def batch_violations(batch: DataFrame, stored: DataFrame, users: DataFrame,
                     lists: DataFrame) -> DataFrame:
    """Rules an incoming todo batch breaks against itself and the stored tables, as (id, rule)."""
    any_null = F.lit(False)
    for c in REQUIRED_COLUMNS["app_todo"]:
        any_null = any_null | F.col(c).isNull()
    limit = MAX_LENGTHS["app_todo"]["description"]
    row_rules = batch.select("id", F.explode(F.array_compact(F.array(
        F.when(any_null, F.lit("null_required")),
        F.when(F.length("description") > limit, F.lit("description_too_long"))))).alias("rule"))
    repeated = repeated_keys(batch, "id").select("id", F.lit("repeated_in_batch").alias("rule"))
    batch_ids = batch.where(F.col("id").isNotNull()).select("id").distinct()
    stored_ids = stored.select(F.col("id").alias("_sid"))
    already = (batch_ids.join(stored_ids, batch_ids["id"] == stored_ids["_sid"], "left_semi")
               .select("id", F.lit("id_already_stored").alias("rule")))
    creators = orphans(batch, "creator_id", users).select(
        F.col("child_id").alias("id"), F.lit("unknown_creator").alias("rule"))
    unknown_lists = orphans(batch, "list_id", lists).select(
        F.col("child_id").alias("id"), F.lit("unknown_list").alias("rule"))
    return _union_all([row_rules, repeated, already, creators, unknown_lists]).distinct()


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL matches NULL); partial aggregation collapses copies early."""
    return df.distinct()
