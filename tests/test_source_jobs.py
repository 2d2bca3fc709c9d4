"""Guarded loads, imports, deletions, dimension history, segments and open todos on small tables
with known answers (names, addresses and passwords are made up for the tests)."""

import datetime as dt
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from listwise import schemas
from listwise.operators import checks, rollup
from listwise.plans import accounts, analytics, history, loading, segments
from listwise.sources.tables import Sources

from fixtures import GOLDEN_AS_OF, TODOS, frames, ts

D = dt.date
AT = ts("2024-01-02 00:00:00")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="listwise-test-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def account(i, name, email, **other):
    return (i, name, email, other.get("password", "h"), AT, other.get("login", AT), False)


def test_accounts_load_in_order_of_their_ids(spark, scratch):
    users = [account(1, "a", "1"), account(2, "a", "2"),   # 2 is out, so 3 may have its e-mail
             account(3, "b", "2"), account(4, "b", "4"), account(5, "c", "4"), account(6, "c", "6"),
             account(7, None, "7"), account(8, "d", "7"), account(9, "e" * 65, "9"), account(10, "A", "1 "),
             account(11, "f", "11", login=None)]
    lists = [(1, "x", AT, 1), (2, "x", AT, 2), (3, "x", AT, 99), (4, "x" * 65, AT, 2), (5, None, AT, 1)]
    todos = [(1, "t", AT, None, False, 1, 1), (2, "t", AT, None, False, 1, 2), (3, "t", AT, None, False, 4, 1),
             *[(4, "t", AT, None, False, 1, 1)] * 3, (4, "s", AT, None, False, 1, 1), (4, "s", AT, None, False, 2, 1),
             (5, "t" * 256, AT, None, False, 99, 1), (None, "t", AT, None, False, 1, 1)]
    found = loading.load_valid_sources(Sources(*frames(spark, users, lists, todos)), scratch)
    assert _rows(found) == sorted([
        ("app_user", 2, "not_unique", 1), ("app_user", 4, "not_unique", 1), ("app_user", 6, "not_unique", 1),
        ("app_user", 7, "null_required", 1), ("app_user", 9, "too_long", 1), ("app_user", 11, "null_required", 1),
        ("app_list", 2, "unknown_parent", 1), ("app_list", 3, "unknown_parent", 1), ("app_list", 4, "too_long", 1),
        ("app_list", 5, "null_required", 1), ("app_todo", 2, "unknown_parent", 1),
        ("app_todo", 3, "unknown_parent", 1), ("app_todo", 4, "not_unique", 3), ("app_todo", 4, "unknown_parent", 1),
        ("app_todo", 5, "too_long", 1), ("app_todo", None, "null_required", 1)], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_tables_keep_every_constraint(spark, data_dir, scratch, folder):
    tables = {n: spark.read.parquet(f"{data_dir}/{folder}/{n}.parquet") for n in schemas.SOURCE_TABLES}
    rejected = loading.load_valid_sources(Sources(*tables.values()), scratch)
    counts = {r[0]: r[1] for r in rejected.groupBy("table_name").agg(F.sum("row_count")).collect()}
    loaded = {n: spark.read.parquet(f"{scratch}/{n}").where("state = 'loaded'") for n in tables}
    assert all(loaded[n].count() + counts[n] == tables[n].count() for n in tables)
    assert checks.validation_report(loaded, D(2026, 12, 1)).where("check_name <> 'temporal_order'").count() == 0
    # One after the other, an account loads if no loaded one has its name or its e-mail.
    names, emails, expected = set(), set(), set()
    clean = tables["app_user"].where(F.length("user_name").between(0, 64) & F.length("email").between(0, 64)
                                     & (F.length("password_hash") <= 128)).dropna()
    for r in clean.orderBy("id").collect():
        if r["user_name"] not in names and r["email"] not in emails:
            names.add(r["user_name"])
            emails.add(r["email"])
            expected.add(r["id"])
    assert {r["id"] for r in loaded["app_user"].select("id").collect()} == expected


def test_unused_accounts_go_and_what_others_wrote_stays(spark, scratch):
    old, new = ts("2022-01-01 00:00:00"), ts("2024-02-01 00:00:00")
    users = [(i, "n", "e", "h", old, login, False) for i, login in
             [(1, None), (2, old), (3, new), (4, ts("2023-03-01 00:00:00")), (5, ts("2023-02-28 23:59:59"))]]
    users.append((6, "n", "e", "h", None, None, False))
    lists = [(1, "own", old, 1), (2, "shared", old, 1), (3, "strangers", old, 2), (4, "kept", old, 3), (5, "lost", old, 77)]
    todos = [(1, "t", old, None, False, 1, 1), (2, "t", old, None, False, 4, 2), (3, "t", old, None, False, 3, 2),
             (4, "t", old, None, False, 77, 3), *[(5, "t", old, None, False, 2, 4)] * 2, (6, "t", old, None, False, 77, 5)]
    found = accounts.delete_unused_accounts(Sources(*frames(spark, users, lists, todos)), GOLDEN_AS_OF, scratch)
    assert _rows(found) == [(1, old, 1, 1, 1), (2, old, 2, 1, 0), (5, ts("2023-02-28 23:59:59"), 0, 0, 0)]
    assert [r[0] for r in _rows(spark.read.parquet(f"{scratch}/app_user"))] == [3, 4, 6]
    assert _rows(spark.read.parquet(f"{scratch}/app_list")) == [
        (2, "shared", old, 3), (4, "kept", old, 3), (5, "lost", old, 77)]
    assert [r[0] for r in _rows(spark.read.parquet(f"{scratch}/app_todo"))] == [2, 3, 6]


def test_dimension_history_keeps_replaced_versions(spark, scratch):
    namespace = f"h_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{scratch}'")
    table = f"{namespace}.versions"
    history.create_dimension_history(spark, table, f"{scratch}/versions")
    users, _, todos = frames(spark)
    first = rollup.user_dimension(todos, users, rollup.CORRECTED)
    more = spark.createDataFrame([(50, "Call", AT, None, False, 2, 1)], schemas.APP_TODO)
    second = rollup.user_dimension(todos.union(more), users, rollup.CORRECTED)
    history.record_dimension(first, table, D(2024, 3, 1))
    history.record_dimension(first, table, D(2024, 3, 2))
    history.record_dimension(second, table, D(2024, 3, 3))
    found = _rows(history.dimension_versions(spark, table))
    assert [(r[0], r[3], r[6], r[7]) for r in found] == [
        (1, 4, D(2024, 3, 1), None), (2, 1, D(2024, 3, 1), D(2024, 3, 3)), (2, 2, D(2024, 3, 3), None),
        (3, 5, D(2024, 3, 1), None), (4, 0, D(2024, 3, 1), None), (5, 3, D(2024, 3, 1), None)]
    history.record_dimension(second, table, D(2024, 3, 3))
    assert _rows(history.dimension_versions(spark, table)) == found
    history.record_dimension(first, table, D(2024, 3, 3))  # the same night again, after the todo was withdrawn
    assert history.dimension_versions(spark, table).where("valid_to is not null").count() == 0
    with pytest.raises(ValueError):
        history.record_dimension(first, table, D(2024, 2, 1))


def test_segments_are_near_the_best_division(spark, data_dir):
    users, todos = (spark.read.parquet(f"{data_dir}/sf0.01/{n}.parquet") for n in ("app_user", "app_todo"))
    as_of = D(2026, 12, 1)
    habits = {r[0]: r[1:] for r in segments.work_habits(users, todos, as_of).collect()}
    found = {r[0]: r[1] for r in segments.user_segments(users, todos, as_of).collect()}
    assert found.keys() == habits.keys() and set(found.values()) == {1, 2, 3, 4}
    points = np.array([habits[i] for i in found])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def cost(own):
        return sum(((points[own == s] - points[own == s].mean(axis=0)) ** 2).sum() for s in set(own))

    draw, best = np.random.default_rng(0), np.inf
    for _ in range(100):
        centers = points[draw.choice(len(points), 4, replace=False)]
        for _ in range(50):
            own = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array([points[own == s].mean(axis=0) if (own == s).any() else centers[s] for s in range(4)])
        best = min(best, cost(own))
    assert cost(np.array(list(found.values()))) <= 1.05 * best
    assert segments.user_segments(users, todos.limit(0), as_of).count() == 0


def test_open_todos_follow_from_created_and_closed_ones(spark):
    _, _, todos = frames(spark)
    rows = _rows(analytics.todo_flow_series(todos, D(2024, 1, 25), D(2024, 1, 31)))
    # One todo closes before the series starts; one with a finish time but no flag never closes.
    assert [r[1:] for r in rows] == [(1, 0, 1), (0, 0, 1), (1, 0, 2), (0, 0, 2), (3, 1, 4), (3, 0, 7), (1, 1, 7)]
