"""Named queries over a folder of source tables.

Each function takes a session and the folder holding ``app_user.parquet``,
``app_list.parquet``, ``app_todo.parquet`` and the other source extracts, reads
what it needs with the declared schemas and returns a lazy DataFrame. Reporting
queries take ``as_of``, the date whose start is "now"; it defaults to the
extract date of the application snapshot the tables come from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise import schemas
from listwise.functions import dates
from listwise.operators import activity, checks, rollup, sketches
from listwise.operators import generate as gen
from listwise.plans import accounts, analytics, churn, jobs, kpis, loading, segments
from listwise.session import scratch_dir
from listwise.sources import sinks
from listwise.sources.tables import load_sources, read_stored, read_table

# Extract date of the application snapshot: its "today" is 2026-12-01 00:00.
SNAPSHOT_DATE = dt.date(2026, 12, 1)
# First reporting date of the KPI history.
HISTORY_START = dt.date(2024, 1, 1)
# Seed of the generators when none is given.
DEFAULT_SEED = 42
# Last complete day of the snapshot.
HISTORY_END = dt.date(2026, 11, 30)
# Secret of the copy for development when none is given; choose another for data that leaves the cluster.
DEFAULT_SECRET = "development copy"


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = load_sources(spark, source_dir)
    return {"app_user": src.users, "app_list": src.lists, "app_todo": src.todos}


# Warehouse rollups and their parts

def agg_daily_user_todo(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.daily_rollup(src.todos, src.users, rollup.AS_WRITTEN)


def agg_daily_user_todo_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.daily_rollup(src.todos, src.users, rollup.CORRECTED)


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.user_dimension(src.todos, src.users, rollup.AS_WRITTEN)


def dim_user_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.user_dimension(src.todos, src.users, rollup.CORRECTED)


def todo_user_left_join(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.todo_user_left_join(src.todos, src.users)


def coalesce_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.coalesce_keys(src.todos, src.users)


def group_by_expressions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.group_by_expressions(src.todos, src.users)


def lookup_creator(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.lookup_creator(src.lists, src.users)


def lookup_list_and_creator(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return rollup.lookup_list_and_creator(src.todos, src.lists, src.users)


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.count_rows(read_table(spark, source_dir, "app_todo"))


def count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.count_distinct_lists(read_table(spark, source_dir, "app_todo"))


def max_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.max_date(read_table(spark, source_dir, "app_todo"))


def sum_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.sum_counts(read_table(spark, source_dir, "app_todo"))


def conditional_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.conditional_count(read_table(spark, source_dir, "app_todo"))


def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.project_alias(read_table(spark, source_dir, "app_user"))


def derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.derive_column(read_table(spark, source_dir, "app_todo"))


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.case_when(read_table(spark, source_dir, "app_todo"))


def timestamp_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.timestamp_to_date(read_table(spark, source_dir, "app_todo"))


def filter_finished_before_created(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup.filter_finished_before_created(read_table(spark, source_dir, "app_todo"))


def preview_head(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return rollup.preview_head(read_table(spark, source_dir, "app_user"), n)


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "app_todo")


# KPIs

def kpi_dau(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return kpis.dau(read_table(spark, source_dir, "app_todo"), as_of)


def kpi_mau(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
            days: int = 30) -> DataFrame:
    return kpis.mau(read_table(spark, source_dir, "app_todo"), as_of, days)


def kpi_new_registrations(spark: SparkSession, source_dir: str,
                          as_of: dt.date = SNAPSHOT_DATE, days: int = 7) -> DataFrame:
    return kpis.new_registrations(read_table(spark, source_dir, "app_user"), as_of, days)


def kpi_churned_users(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
                      days: int = 30) -> DataFrame:
    return kpis.churned_users(read_table(spark, source_dir, "app_todo"), as_of, days)


def kpi_returned_users(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
                       gap: int = 30, days: int = 30) -> DataFrame:
    return kpis.returned_users(read_table(spark, source_dir, "app_todo"), as_of, gap, days)


def kpi_avg_lists_per_user(spark: SparkSession, source_dir: str,
                           as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    src = load_sources(spark, source_dir)
    return kpis.avg_lists_per_user(src.users, src.lists, as_of)


def kpi_avg_todos_per_user(spark: SparkSession, source_dir: str,
                           as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    src = load_sources(spark, source_dir)
    return kpis.avg_todos_per_user(src.users, src.todos, as_of)


def kpi_stickiness(spark: SparkSession, source_dir: str,
                   as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return kpis.stickiness(read_table(spark, source_dir, "app_todo"), as_of)


def kpi_list_completion(spark: SparkSession, source_dir: str,
                        as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    src = load_sources(spark, source_dir)
    return kpis.list_completion(src.lists, src.todos, as_of)


def kpi_new_user_cohort(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
                        min_days: int = 4, of_days: int = 7) -> DataFrame:
    src = load_sources(spark, source_dir)
    return kpis.new_user_cohort(src.users, src.todos, as_of, min_days, of_days)


def kpi_active_users_series(spark: SparkSession, source_dir: str,
                            as_of: dt.date = SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    return kpis.active_users_series(read_table(spark, source_dir, "app_todo"), as_of, days)


def kpi_tasks_by_name_series(spark: SparkSession, source_dir: str,
                             as_of: dt.date = SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    return kpis.tasks_by_name_series(read_table(spark, source_dir, "app_todo"), as_of, days)


def kpi_daily_history(spark: SparkSession, source_dir: str, start: dt.date = HISTORY_START,
                      end: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return kpis.daily_history(read_table(spark, source_dir, "app_todo"), start, end)


def kpi_dashboard_row(spark: SparkSession, source_dir: str,
                      as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    src = load_sources(spark, source_dir)
    return kpis.dashboard(src.users, src.lists, src.todos, as_of)


# Analytics

def retention_cohorts(spark: SparkSession, source_dir: str,
                      as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    src = load_sources(spark, source_dir)
    return analytics.retention_cohorts(src.users, src.todos, as_of)


def active_days_distribution(spark: SparkSession, source_dir: str,
                             as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return analytics.active_days_distribution(read_table(spark, source_dir, "app_todo"), as_of)


def time_to_first_todo(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return analytics.time_to_first_todo(src.users, src.todos)


def onboarding_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return analytics.onboarding_funnel(src.users, src.lists, src.todos)


def description_normalized_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.description_normalized_series(read_table(spark, source_dir, "app_todo"))


def completion_by_list_title(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return analytics.completion_by_list_title(src.lists, src.todos)


def todo_finish_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.todo_finish_time_stats(read_table(spark, source_dir, "app_todo"))


def top_creators(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
                 k: int = 10) -> DataFrame:
    return analytics.top_creators(read_table(spark, source_dir, "app_todo"), as_of, k)


def activity_spells(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
                    gap: int = 30) -> DataFrame:
    return activity.spells(read_table(spark, source_dir, "app_todo"), as_of, gap)


def weekly_active_users(spark: SparkSession, source_dir: str,
                        as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return analytics.weekly_active_users(read_table(spark, source_dir, "app_todo"), as_of)


def open_todo_backlog(spark: SparkSession, source_dir: str,
                      as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return analytics.open_todo_backlog(read_table(spark, source_dir, "app_todo"), as_of)


def todo_flow_series(spark: SparkSession, source_dir: str, start: dt.date = HISTORY_START,
                     end: dt.date = HISTORY_END) -> DataFrame:
    return analytics.todo_flow_series(read_table(spark, source_dir, "app_todo"), start, end)


# Validation

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(_tables(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_primary_key(_tables(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(read_table(spark, source_dir, "app_user"))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_foreign_key(_tables(spark, source_dir))


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_max_length(_tables(spark, source_dir))


def check_temporal_order(spark: SparkSession, source_dir: str,
                         as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    src = load_sources(spark, source_dir)
    return checks.temporal_violations(src.users, src.lists, src.todos, as_of)


def validate_sources(spark: SparkSession, source_dir: str,
                     as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return checks.validation_report(_tables(spark, source_dir), as_of)


def check_export_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_export_order(read_table(spark, source_dir, "user_export"))


def dedupe_todos(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dedupe_rows(read_table(spark, source_dir, "app_todo"))


# Scalar time functions

def relative_dates(spark: SparkSession, source_dir: str,
                   as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Today, now (midnight starting today) and 36 months ago, as one row."""
    users = read_table(spark, source_dir, "app_user")
    return users.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(dates.as_date(as_of)).alias("today"), dates.day_start(as_of).alias("now"),
        dates.months_before(as_of, 36).alias("three_years_ago"))


def add_days_clamped(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
                     days: int = 30) -> DataFrame:
    users = read_table(spark, source_dir, "app_user")
    return users.select(F.col("id").alias("user_id"),
                        dates.add_days_clamped("registration_dt", days, as_of)
                        .alias("login_estimate"))


def epoch_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    export = read_table(spark, source_dir, "user_export")
    return export.select("id", dates.epoch_seconds_to_ntz("registration_dt").alias("registration_ts"),
                         dates.epoch_seconds_to_ntz("last_login_dt").alias("last_login_ts"))


# Generators; output columns take the types of the application table they stand in for.

def id_range(spark: SparkSession, source_dir: str, n: int | None = None,
             first_id: int = 1) -> DataFrame:
    todos = read_stored(spark, source_dir, "app_todo")
    return gen.id_range(spark, 1_000_000 if n is None else n, first_id).select(
        F.col("id").cast(todos.schema["id"].dataType))


def gen_users(spark: SparkSession, source_dir: str, n: int | None = None, first_id: int = 1,
              as_of: dt.date = SNAPSHOT_DATE, seed: int = DEFAULT_SEED) -> DataFrame:
    users = read_stored(spark, source_dir, "app_user")
    return sinks.conform(gen.users(spark, 200_000 if n is None else n, as_of, seed, first_id),
                         users.schema)


def gen_lists(spark: SparkSession, source_dir: str, n: int | None = None, first_id: int = 1,
              seed: int = DEFAULT_SEED) -> DataFrame:
    users = read_table(spark, source_dir, "app_user")
    lists = read_table(spark, source_dir, "app_list")
    return sinks.conform(gen.lists(users, 500_000 if n is None else n, seed, first_id),
                         schemas.APP_LIST)


def gen_todos(spark: SparkSession, source_dir: str, n: int | None = None, first_id: int = 1,
              seed: int = DEFAULT_SEED) -> DataFrame:
    src = load_sources(spark, source_dir)
    return sinks.conform(gen.todos(src.users, src.lists, 2_000_000 if n is None else n, seed,
                                   first_id), schemas.APP_TODO)


def gen_flat_users(spark: SparkSession, source_dir: str, n: int | None = None,
                   as_of: dt.date = SNAPSHOT_DATE, seed: int = DEFAULT_SEED) -> DataFrame:
    exported = read_stored(spark, source_dir, "user_export")
    return sinks.conform(gen.flat_users(spark, 100_000 if n is None else n, as_of, seed),
                         exported.schema)


def gen_flat_lists(spark: SparkSession, source_dir: str, n: int | None = None,
                   n_users: int | None = None, as_of: dt.date = SNAPSHOT_DATE,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    exported = read_stored(spark, source_dir, "list_export")
    owners = 50_000 if n_users is None else n_users
    return sinks.conform(gen.flat_lists(spark, 100_000 if n is None else n, owners, as_of, seed),
                         exported.schema)


def gen_category(spark: SparkSession, source_dir: str, n: int | None = None,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    lists = read_stored(spark, source_dir, "app_list")
    return gen.category(spark, 700_000 if n is None else n, seed, gen.LIST_TITLES).select(
        "id", F.col("value").cast(lists.schema["title"].dataType))


def gen_boolean(spark: SparkSession, source_dir: str, n: int | None = None, pct: float = 25,
                seed: int = DEFAULT_SEED) -> DataFrame:
    todos = read_stored(spark, source_dir, "app_todo")
    return gen.boolean(spark, 1_000_000 if n is None else n, pct, seed).select(
        "id", F.col("value").cast(todos.schema["is_finished"].dataType))


def gen_foreign_key(spark: SparkSession, source_dir: str, n: int | None = None, lo: int = 1,
                    hi: int = 1_000, seed: int = DEFAULT_SEED) -> DataFrame:
    todos = read_stored(spark, source_dir, "app_todo")
    return gen.foreign_key(spark, 1_000_000 if n is None else n, lo, hi, seed).select(
        "id", F.col("value").cast(todos.schema["creator_id"].dataType))


def gen_timestamp_between(spark: SparkSession, source_dir: str,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    return gen.timestamps_between(read_table(spark, source_dir, "app_user"), seed)


def gen_identity_columns(spark: SparkSession, source_dir: str, n: int | None = None,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    users = read_stored(spark, source_dir, "app_user")
    schema = users.schema
    out = gen.identity_columns(spark, 1_000_000 if n is None else n, seed)
    return out.select("id", F.col("user_name").cast(schema["user_name"].dataType),
                      "full_name", F.col("email").cast(schema["email"].dataType),
                      F.col("password_hash").cast(schema["password_hash"].dataType))


# Jobs that write tables; each run stages its tables under the session's checkpoint folder.

def create_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    users = read_stored(spark, source_dir, "app_user")
    return jobs.create_warehouse(spark, scratch_dir(spark, "dwh"), "dwh", users)


def create_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {name: read_stored(spark, source_dir, name) for name in ("app_user", "app_list", "app_todo")}
    return jobs.create_source_tables(spark, scratch_dir(spark, "app"), tables)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    tables = jobs.refresh_warehouse(spark, src.users, src.todos, scratch_dir(spark, "dwh"),
                                    rollup.AS_WRITTEN)
    return spark.table(tables.dimension)


def refresh_warehouse_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    tables = jobs.refresh_warehouse(spark, src.users, src.todos, scratch_dir(spark, "dwh"),
                                    rollup.CORRECTED)
    return spark.table(tables.dimension)


def kpi_dashboard(spark: SparkSession, source_dir: str,
                  as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    src = load_sources(spark, source_dir)
    table = jobs.upsert_kpi_report(spark, src.users, src.lists, src.todos, as_of,
                                   scratch_dir(spark, "dwh"))
    return spark.table(table).where(F.col("as_of") == F.lit(dates.as_date(as_of)))


def quarantine_invalid_todos(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return jobs.quarantine_todos(src.todos, src.users, src.lists, scratch_dir(spark, "quarantine"))[1]


def merge_duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounts.merge_duplicate_accounts(load_sources(spark, source_dir), scratch_dir(spark, "people"))


def pseudonymize_sources(spark: SparkSession, source_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    return accounts.pseudonymize(load_sources(spark, source_dir), secret, scratch_dir(spark, "pseudonyms"))


def delete_unused_accounts(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
                           months: int = 12) -> DataFrame:
    return accounts.delete_unused_accounts(load_sources(spark, source_dir), as_of, scratch_dir(spark, "used"), months)


def load_valid_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_valid_sources(load_sources(spark, source_dir), scratch_dir(spark, "valid"))


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    export = read_table(spark, source_dir, "user_export")
    path = f"{scratch_dir(spark, 'csv')}/user_export"
    sinks.write_csv(export, path)
    return sinks.read_csv(spark, path, schemas.USER_EXPORT)


def generate_and_load(spark: SparkSession, source_dir: str,
                      as_of: dt.date = SNAPSHOT_DATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generates as many users, lists and todos as the given tables hold, then loads them."""
    src = load_sources(spark, source_dir)
    sizes = kpis.merge_single_rows([
        src.users.agg(F.count(F.lit(1)).alias("u")), src.lists.agg(F.count(F.lit(1)).alias("l")),
        src.todos.agg(F.count(F.lit(1)).alias("t"))]).first()
    return jobs.generate_and_load(spark, scratch_dir(spark, "generated"), sizes["u"], sizes["l"],
                                  sizes["t"], as_of, seed,
                                  namespace=f"generated_{seed}")


# Estimates in bounded memory, graph groups and churn risk

def approx_mau(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE,
               days: int = 30) -> DataFrame:
    return sketches.approx_mau(read_table(spark, source_dir, "app_todo"), as_of, days)


def approx_active_users_series(spark: SparkSession, source_dir: str,
                               as_of: dt.date = SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    return sketches.approx_active_users_series(read_table(spark, source_dir, "app_todo"),
                                               as_of, days)


def approx_finish_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    durations = analytics.finished_durations(read_table(spark, source_dir, "app_todo"))
    return sketches.approx_quantiles(durations, "hours")


def shared_list_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return analytics.shared_list_groups(src.lists, src.todos)


def churn_risk_model(spark: SparkSession, source_dir: str,
                     as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    src = load_sources(spark, source_dir)
    return churn.churn_scores(src.todos, src.users, src.lists, as_of)


def user_segments(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE, k: int = 4) -> DataFrame:
    src = load_sources(spark, source_dir)
    return segments.user_segments(src.users, src.todos, as_of, k)
