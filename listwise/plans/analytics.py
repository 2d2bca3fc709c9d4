"""Product analytics beyond the single-number KPIs: retention, onboarding, completion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions.dates import as_date, date_of, day_start, hours_between, week_start
from listwise.functions.texts import normalized
from listwise.operators.activity import active_days, calendar, created_between
from listwise.operators.generate import TODO_NAMES
from listwise.operators.graph import connected_components
from listwise.operators.joins import lookup


def active_days_distribution(todos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """How many users were active on exactly 1, 2, ... ``days`` of the last ``days`` days."""
    t = as_date(as_of)
    per_user = (active_days(todos, t - dt.timedelta(days=days), t)
                .groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("active_days")))
    return per_user.groupBy("active_days").agg(F.count(F.lit(1)).alias("users"))


def time_to_first_todo(users: DataFrame, todos: DataFrame) -> DataFrame:
    """Per account, its first todo date and the days from registration to it."""
    first = todos.groupBy("creator_id").agg(date_of(F.min("created_at")).alias("first_todo_date"))
    return (users.join(first, users["id"] == first["creator_id"], "left")
            .select(F.col("id").alias("user_id"), "first_todo_date",
                    F.datediff("first_todo_date", date_of("registration_dt"))
                    .cast("int").alias("days_to_first_todo")))


def onboarding_funnel(users: DataFrame, lists: DataFrame, todos: DataFrame) -> DataFrame:
    """Per registration month, how many accounts took each step after all steps before it.

    The steps are to register, to make a list, to write a todo (in any list)
    and to have one finished. Lists and todos are reduced to a row for each
    creator before the join. Accounts without a registration time don't count.
    """
    makers = lists.select(F.col("creator_id").alias("_maker")).distinct()
    writers = todos.groupBy(F.col("creator_id").alias("_writer")).agg(
        F.coalesce(F.bool_or("is_finished"), F.lit(False)).alias("_finished"))
    made, wrote = F.col("_maker").isNotNull(), F.col("_writer").isNotNull()
    return (users.where("registration_dt is not null")
            .join(makers, F.col("id") == F.col("_maker"), "left")
            .join(writers, F.col("id") == F.col("_writer"), "left")
            .groupBy(F.trunc("registration_dt", "month").alias("month"))
            .agg(F.count("*").alias("registered"), F.count_if(made).alias("made_list"),
                 F.count_if(made & wrote).alias("wrote_todo"),
                 F.count_if(made & wrote & F.col("_finished")).alias("finished_todo")))


def description_normalized_series(todos: DataFrame) -> DataFrame:
    """Todos per creation day and stock name, however it was typed; all other texts are "Other"."""
    typed = normalized(F.col("description"))
    name = F.coalesce(*(F.when(typed == name.lower(), F.lit(name)) for name in TODO_NAMES), F.lit("Other"))
    return (todos.groupBy(date_of("created_at").alias("day"), name.alias("task_name"))
            .agg(F.count("*").alias("todo_count")))


def completion_by_list_title(lists: DataFrame, todos: DataFrame) -> DataFrame:
    """Finished share of todos grouped by their list's exact title.

    Todos are reduced to one row per list before the join, so the join and the
    title grouping work on lists, not todos.
    """
    per_list = (todos.groupBy("list_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_finished")).alias("_f")))
    joined = lists.select("id", "title").join(per_list, F.col("id") == per_list["list_id"], "left")
    grouped = joined.groupBy("title").agg(
        F.count(F.lit(1)).alias("lists"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("todos"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("finished_todos"))
    return grouped.withColumn(
        "completion_pct",
        F.try_divide(F.lit(100.0) * F.col("finished_todos"), F.col("todos").cast("double")))


def finished_durations(todos: DataFrame) -> DataFrame:
    """Finished todos with a finish time not before creation, and their hours to finish."""
    return (todos.where(F.col("is_finished") & F.col("finished_at").isNotNull()
                        & (F.col("finished_at") >= F.col("created_at")))
            .withColumn("hours", hours_between("created_at", "finished_at")))


def todo_finish_time_stats(todos: DataFrame) -> DataFrame:
    return (finished_durations(todos).groupBy("description")
            .agg(F.count(F.lit(1)).alias("finished_todos"), F.avg("hours").alias("avg_hours"),
                 F.max("hours").alias("max_hours")))


def top_creators(todos: DataFrame, as_of: dt.date, k: int = 10, days: int = 30) -> DataFrame:
    """The k creators with the most todos in [T-days, T-1]; ties go to the smaller id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so no
    task ever holds more than k candidates per partition.
    """
    t = as_date(as_of)
    counts = (created_between(todos, t - dt.timedelta(days=days), t)
              .groupBy("creator_id").agg(F.count(F.lit(1)).alias("todo_count")))
    top = counts.orderBy(F.desc("todo_count"), F.asc("creator_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("todo_count"), F.asc("creator_id")))
    return top.select(rank.cast("int").alias("rank"), "creator_id", "todo_count")


def retention_cohorts(users: DataFrame, todos: DataFrame, as_of: dt.date) -> DataFrame:
    """Weekly retention: per Monday-started registration week, members active in each later week.

    Activity is reduced to distinct (user, week) pairs before joining users, and
    the (cohort, week_offset) grid is built from the cohorts, whose number is
    bounded by the calendar.
    """
    t = as_date(as_of)
    members = (users.where(F.col("registration_dt") < day_start(t))
               .select(F.col("id").alias("_uid"),
                       week_start(date_of("registration_dt")).alias("cohort_week")))
    sizes = members.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.floor(
            (F.datediff(F.lit(t), "cohort_week") - 7) / 7).cast("int"))).alias("week_offset"))
    grid = grid.where((F.col("week_offset") >= 0)
                      & (F.date_add("cohort_week", F.col("week_offset") * 7 + 6) < F.lit(t)))
    weeks = (created_between(todos, end_day=t).where(F.col("creator_id").isNotNull())
             .select("creator_id", week_start(date_of("created_at")).alias("_week"))
             .distinct())
    active = (weeks.join(members, weeks["creator_id"] == members["_uid"], "inner")
              .select("cohort_week",
                      (F.datediff("_week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .where(F.col("week_offset") >= 0)
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int").alias("week_offset"),
                    "cohort_size", F.coalesce("active_users", F.lit(0)).cast("bigint")
                    .alias("active_users")))


def shared_list_groups(lists: DataFrame, todos: DataFrame) -> DataFrame:
    """Groups of users linked by writing todos into each other's lists.

    Todos are first reduced to distinct (writer, list) pairs and then to
    distinct (writer, owner) links, so a prolific writer contributes one link
    per owner rather than one per todo.
    """
    writes = (todos.where(F.col("creator_id").isNotNull() & F.col("list_id").isNotNull())
              .select("creator_id", "list_id").distinct())
    owners = lists.where(F.col("creator_id").isNotNull()).select(
        F.col("id").alias("_lid"), F.col("creator_id").alias("_owner"))
    links = (lookup(writes, "list_id", owners, "_lid", "inner")
             .where(F.col("creator_id") != F.col("_owner"))
             .select(F.col("creator_id").alias("a"), F.col("_owner").alias("b")))
    members = connected_components(links).checkpoint(eager=True)
    # One group can hold most users, so its members are matched to its size by broadcast.
    sizes = members.groupBy(F.col("component").alias("_group")).agg(
        F.count(F.lit(1)).alias("group_size"))
    return (lookup(members, "component", sizes, "_group", "inner")
            .select(F.col("node").alias("user_id"), F.col("component").alias("group_id"),
                    "group_size"))


def weekly_active_users(todos: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct active users per Monday-started week, for every complete week before T.

    Weeks run from the first week with activity to the last week that ends
    before T; quiet weeks give 0. Activity is reduced to distinct (user, week)
    pairs first, so the count per week is a plain row count.
    """
    t = as_date(as_of)
    weeks = (created_between(todos, end_day=t).where(F.col("creator_id").isNotNull())
             .select("creator_id", week_start(date_of("created_at")).alias("week_start"))
             .distinct())
    counts = weeks.groupBy("week_start").agg(F.count(F.lit(1)).alias("_n"))
    bounds = counts.agg(F.min("week_start").alias("_first"))
    last = F.date_sub(week_start(F.lit(t)), 7)
    calendar_weeks = bounds.where(F.col("_first") <= last).select(F.explode(F.sequence(
        F.col("_first"), F.greatest("_first", last),
        F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (calendar_weeks.join(counts, "week_start", "left")
            .select("week_start", F.coalesce("_n", F.lit(0)).cast("bigint").alias("active_users")))


def open_todo_backlog(todos: DataFrame, as_of: dt.date) -> DataFrame:
    """Per creator, the todos created before T that are not finished, and the oldest one's age."""
    t = as_date(as_of)
    open_rows = created_between(todos, end_day=t).where(
        F.col("creator_id").isNotNull() & ~F.coalesce(F.col("is_finished"), F.lit(False)))
    return (open_rows.groupBy(F.col("creator_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("open_todos"),
                 date_of(F.min("created_at")).alias("oldest_open_date"))
            .withColumn("oldest_open_age_days",
                        F.datediff(F.lit(t), "oldest_open_date").cast("int")))


def todo_flow_series(todos: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Todos created, closed and still open for every date in [start, end].

    A finished todo closes on its finish date, or on its creation date if the
    finish time is missing or earlier. One pass counts both kinds of events per
    date; what came before ``start`` counts on the day before it.
    """
    start, end = as_date(start), as_date(end)
    before = start - dt.timedelta(days=1)
    closed = F.when(F.col("is_finished"), date_of(F.greatest("created_at", "finished_at")))
    events = F.array(*(F.struct(day.alias("day"), F.lit(made).alias("made"), F.lit(1 - made).alias("closed"))
                       for day, made in ((date_of("created_at"), 1), (closed, 0))))
    per_day = (created_between(todos, end_day=end + dt.timedelta(days=1)).select(F.inline(events))
               .where("day is not null").groupBy(F.greatest("day", F.lit(before)).alias("_day"))
               .agg(F.sum("made").alias("_made"), F.sum("closed").alias("_closed")))
    # The window spans the calendar, not the data.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    made, shut = F.coalesce("_made", F.lit(0)), F.coalesce("_closed", F.lit(0))
    return (calendar(todos.sparkSession, before, (end - before).days + 1, "day")
            .join(per_day, F.col("day") == F.col("_day"), "left")
            .select("day", made.alias("created_todos"), shut.alias("closed_todos"),
                    F.sum(made - shut).over(running).alias("open_todos"))
            .where(F.col("day") >= F.lit(start)))
