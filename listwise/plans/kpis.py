"""Product KPIs over the activity set, for one reporting date ``as_of`` (T).

Only rows dated before T count, ranges include both ends, and a user is active
on a day when they created a todo that day (the id need not exist in app_user).
Single-number KPIs return one row; a global aggregate returns its row even on
empty input, so "no activity" reads as 0 rather than as no row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwise.functions.dates import as_date, date_of, day_start
from listwise.operators.activity import (active_days, calendar, created_between,
                                         returning_days, with_previous_day)


def _days_before(as_of: dt.date, days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def merge_single_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    Each column lives in exactly one frame; a union followed by ``max`` per
    column gathers them without a join.
    """
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    names = []
    for frame in frames:
        names.extend(c for c in frame.columns if c not in names)
    return merged.agg(*[F.max(c).alias(c) for c in names])


def dau(todos: DataFrame, as_of: dt.date) -> DataFrame:
    yesterday = _days_before(as_of, 1)
    return (created_between(todos, yesterday, as_date(as_of))
            .agg(F.count_distinct("creator_id").alias("dau")))


def mau(todos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    return (created_between(todos, _days_before(as_of, days), as_date(as_of))
            .agg(F.count_distinct("creator_id").alias("mau")))


def new_registrations(users: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    return (users.where((F.col("registration_dt") >= day_start(_days_before(as_of, days)))
                        & (F.col("registration_dt") < day_start(as_of)))
            .agg(F.count(F.lit(1)).alias("new_registrations")))


def _last_activity(todos: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest creation time before T per creator: one partial-aggregated pass, no distinct."""
    return (created_between(todos, end_day=as_date(as_of))
            .where(F.col("creator_id").isNotNull())
            .groupBy("creator_id").agg(F.max("created_at").alias("_last")))


def churned_users(todos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    cutoff = day_start(_days_before(as_of, days))
    return (_last_activity(todos, as_of)
            .agg(F.count_if(F.col("_last") < cutoff).alias("churned_users")))


def returned_users(todos: DataFrame, as_of: dt.date, gap: int = 30, days: int = 30) -> DataFrame:
    return (returning_days(todos, as_of, gap, days)
            .agg(F.count_distinct("user_id").alias("returned_users")))


def _ratio(numerator: str, denominator: str) -> F.Column:
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def _registered_users(users: DataFrame, as_of: dt.date) -> DataFrame:
    return (users.where(F.col("registration_dt") < day_start(as_of))
            .agg(F.count(F.lit(1)).alias("users")))


def avg_lists_per_user(users: DataFrame, lists: DataFrame, as_of: dt.date) -> DataFrame:
    n_lists = (lists.where(F.col("created_at") < day_start(as_of))
               .agg(F.count(F.lit(1)).alias("lists")))
    row = merge_single_rows([n_lists, _registered_users(users, as_of)])
    return row.select("lists", "users", _ratio("lists", "users").alias("avg_lists_per_user"))


def avg_todos_per_user(users: DataFrame, todos: DataFrame, as_of: dt.date) -> DataFrame:
    n_todos = created_between(todos, end_day=as_date(as_of)).agg(F.count(F.lit(1)).alias("todos"))
    row = merge_single_rows([n_todos, _registered_users(users, as_of)])
    return row.select("todos", "users", _ratio("todos", "users").alias("avg_todos_per_user"))


def stickiness(todos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """DAU over MAU from one pass: each window-active user's latest day decides DAU."""
    t = as_date(as_of)
    yesterday = day_start(_days_before(t, 1))
    per_user = (created_between(todos, _days_before(t, days), t)
                .where(F.col("creator_id").isNotNull())
                .groupBy("creator_id").agg(F.max("created_at").alias("_last")))
    counts = per_user.agg(F.count_if(F.col("_last") >= yesterday).alias("dau"),
                          F.count(F.lit(1)).alias("mau"))
    return counts.select("dau", "mau", _ratio("dau", "mau").alias("stickiness"))


def list_completion(lists: DataFrame, todos: DataFrame, as_of: dt.date) -> DataFrame:
    """Per list created before T, finished share of its todos created before T."""
    per_list = (created_between(todos, end_day=as_date(as_of))
                .groupBy("list_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_finished")).alias("_f")))
    current = lists.where(F.col("created_at") < day_start(as_of)).select(F.col("id").alias("_lid"))
    joined = current.join(per_list, current["_lid"] == per_list["list_id"], "left")
    todo_count = F.coalesce("_n", F.lit(0)).cast("bigint")
    finished = F.coalesce("_f", F.lit(0)).cast("bigint")
    return joined.select(
        F.col("_lid").alias("list_id"), todo_count.alias("todo_count"),
        finished.alias("finished_count"),
        F.try_divide(F.lit(100.0) * finished, todo_count.cast("double")).alias("completion_pct"))


def _cohort(users: DataFrame, activity: DataFrame, t: dt.date, min_days: int,
            of_days: int) -> tuple[DataFrame, DataFrame]:
    """(cohort size, engaged members) as two one-row frames, from (user_id, day) activity."""
    first, last = _days_before(t, 37), _days_before(t, 7)
    cohort = (users.where((F.col("registration_dt") >= day_start(first))
                          & (F.col("registration_dt") < day_start(last + dt.timedelta(days=1))))
              .select(F.col("id").alias("_uid"), date_of("registration_dt").alias("_reg_day")))
    window = activity.where((F.col("day") >= F.lit(first))
                            & (F.col("day") < F.lit(last + dt.timedelta(days=of_days))))
    early = (cohort.join(window, cohort["_uid"] == window["user_id"], "inner")
             .where(F.datediff("day", "_reg_day").between(0, of_days - 1))
             .groupBy("_uid").agg(F.count(F.lit(1)).alias("_days")))
    engaged = early.agg(F.count_if(F.col("_days") >= min_days).alias("engaged_users"))
    size = cohort.agg(F.count(F.lit(1)).alias("cohort_users"))
    return size, engaged


def new_user_cohort(users: DataFrame, todos: DataFrame, as_of: dt.date,
                    min_days: int = 4, of_days: int = 7) -> DataFrame:
    """Users registered in [T-37, T-7] and how many were active on >= min_days of their first of_days."""
    t = as_date(as_of)
    activity = active_days(todos, _days_before(t, 37), _days_before(t, 7) + dt.timedelta(days=of_days))
    size, engaged = _cohort(users, activity, t, min_days, of_days)
    return merge_single_rows([size, engaged]).select("cohort_users", "engaged_users")


def active_users_series(todos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Active users for each day in [T-days, T-1], zero on quiet days."""
    t = as_date(as_of)
    first = _days_before(t, days)
    per_day = (created_between(todos, first, t).where(F.col("creator_id").isNotNull())
               .groupBy(date_of("created_at").alias("_d"))
               .agg(F.count_distinct("creator_id").alias("_n")))
    days_frame = calendar(todos.sparkSession, first, days)
    return (days_frame.join(per_day, days_frame["day"] == per_day["_d"], "left")
            .select("day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("active_users")))


def tasks_by_name_series(todos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    t = as_date(as_of)
    return (created_between(todos, _days_before(t, days), t)
            .groupBy(date_of("created_at").alias("day"), "description")
            .agg(F.count(F.lit(1)).alias("todo_count")))


def dashboard(users: DataFrame, lists: DataFrame, todos: DataFrame, as_of: dt.date) -> DataFrame:
    """Every single-number KPI for one date in one row.

    The todo table is scanned once: rows before T are counted per (creator,
    day) and the aggregate, far smaller than the todos, is checkpointed; it
    gives the todo total, the active days (each with its previous day, folded
    into per-user flags) and the cohort's early activity. The user and list
    tables are one aggregate each.
    """
    t = as_date(as_of)
    month_start = _days_before(t, 30)
    cohort_first, cohort_last = _days_before(t, 37), _days_before(t, 7)

    # Checkpointed so the three uses below read one stored aggregate, not the todo table.
    per_day = (created_between(todos, end_day=t)
               .groupBy(F.col("creator_id").alias("user_id"), date_of("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .checkpoint(eager=True))
    n_todos = per_day.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_todos"))
    days = per_day.where(F.col("user_id").isNotNull()).select("user_id", "day")
    per_user = with_previous_day(days).groupBy("user_id").agg(
        F.max("day").alias("_last"),
        F.max((F.col("day") >= F.lit(month_start)) & F.col("prev_day").isNotNull()
              & (F.datediff("day", "prev_day") > 30)).alias("_returned"))
    activity = per_user.agg(
        F.count_if(F.col("_last") == F.lit(_days_before(t, 1))).alias("dau"),
        F.count_if(F.col("_last") >= F.lit(month_start)).alias("mau"),
        F.count_if(F.col("_last") < F.lit(month_start)).alias("churned_users"),
        F.count_if(F.col("_returned")).alias("returned_users"))

    n_lists = (lists.where(F.col("created_at") < day_start(t))
               .agg(F.count(F.lit(1)).alias("_lists")))
    reg = F.col("registration_dt")
    user_counts = users.agg(
        F.count_if(reg < day_start(t)).alias("_users"),
        F.count_if((reg >= day_start(cohort_last)) & (reg < day_start(t))).alias("new_registrations"),
        F.count_if((reg >= day_start(cohort_first))
                   & (reg < day_start(cohort_last + dt.timedelta(days=1)))).alias("cohort_users"))
    _, engaged = _cohort(users, days, t, 4, 7)

    row = merge_single_rows([activity, n_todos, n_lists, user_counts, engaged])
    return row.select(
        F.lit(t).alias("as_of"), "dau", "mau", "new_registrations", "churned_users",
        "returned_users", _ratio("_lists", "_users").alias("avg_lists_per_user"),
        _ratio("_todos", "_users").alias("avg_todos_per_user"),
        _ratio("dau", "mau").alias("stickiness"), "cohort_users", "engaged_users")


def daily_history(todos: DataFrame, start: dt.date, end: dt.date, days: int = 30) -> DataFrame:
    """DAU, MAU and stickiness for every reporting date in [start, end].

    Each active day d of a user makes them monthly-active for reporting dates
    [d+1, d+days]; starting each interval after the previous day's interval
    ends makes one user's intervals disjoint. MAU is then a running sum of
    +1/-1 events per date, so the cost is one pass over the activity set plus
    a window over the calendar, not one job per date.
    """
    start, end = as_date(start), as_date(end)
    n_dates = (end - start).days + 1
    spark = todos.sparkSession
    first_needed = start - dt.timedelta(days=days)
    # Intervals of earlier days end before ``start``, so they change neither these nor the counts.
    acts = with_previous_day(active_days(todos, first_needed, end))
    # mau intervals [lo, hi] of reporting dates, clamped to [start, end]
    lo = F.greatest(F.date_add("day", 1),
                    F.coalesce(F.date_add("prev_day", days + 1), F.date_add("day", 1)),
                    F.lit(start))
    hi = F.least(F.date_add("day", days), F.lit(end))
    intervals = (acts.select(lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi")))
    events = (intervals.select(F.col("_lo").alias("as_of"), F.lit(1).alias("_delta"))
              .unionByName(intervals.select(F.date_add("_hi", 1).alias("as_of"),
                                            F.lit(-1).alias("_delta")))
              .groupBy("as_of").agg(F.sum("_delta").alias("_delta")))
    dau_by_date = (acts.where((F.col("day") >= F.lit(start - dt.timedelta(days=1))))
                   .groupBy(F.date_add("day", 1).alias("_t"))
                   .agg(F.count(F.lit(1)).alias("_dau")))
    dates = calendar(spark, start, n_dates, "as_of")
    # The window spans the calendar (one row per reporting date), not the data.
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dates.join(events, "as_of", "left")
            .join(dau_by_date, dates["as_of"] == dau_by_date["_t"], "left")
            .select("as_of",
                    F.coalesce("_dau", F.lit(0)).cast("bigint").alias("dau"),
                    F.sum(F.coalesce("_delta", F.lit(0))).over(running).cast("bigint").alias("mau"))
            .select("as_of", "dau", "mau", _ratio("dau", "mau").alias("stickiness")))
