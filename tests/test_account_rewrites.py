"""Merged accounts, copies without personal data, repaired batches and the onboarding funnel on
small tables with known answers (names, addresses and passwords are made up for the tests)."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from listwise import schemas
from listwise.plans import accounts, analytics, kpis, repair
from listwise.sources.tables import Sources

from fixtures import GOLDEN_AS_OF, LISTS, TODOS, USERS, frames, ts


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="listwise-test-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


TWINS = [(10, "a", " Ann@Example.org\t", "h", ts("2023-12-01 00:00:00"), None, False),
         (11, "b", "ann@example.org \n", "h", ts("2024-01-05 00:00:00"), ts("2024-03-05 00:00:00"), False),
         (12, "c", " \t", "h", ts("2024-01-05 00:00:00"), None, False),
         (13, "d", "", "h", ts("2024-01-05 00:00:00"), None, False),
         (14, "e", None, "h", ts("2024-01-05 00:00:00"), None, False),
         (15, "f", "Ånn@example.org", "h", ts("2024-01-05 00:00:00"), None, False),
         (16, "g", "ånn@example.org", "h", ts("2024-01-05 00:00:00"), None, False)]


def test_merged_accounts_own_all_lists_and_todos(spark, scratch):
    lists = [*LISTS, (20, "Own", ts("2024-01-02 00:00:00"), 11), (21, "Lost", ts("2024-01-02 00:00:00"), 99)]
    todos = [*TODOS, (30, "Call", ts("2024-01-02 00:00:00"), None, False, 10, 20)] + [
        (31, "Call", ts("2024-01-02 00:00:00"), None, False, 99, 20)] * 2
    sources = Sources(*frames(spark, USERS + TWINS, lists, todos))
    people = {r["user_id"]: tuple(r)[1:] for r in accounts.merge_duplicate_accounts(sources, scratch).collect()}
    assert set(people) == {1, 2, 3, 4, 5, 12, 13, 14, 15, 16}
    assert people[1] == (3, ts("2023-12-01 00:00:00"), ts("2024-03-05 00:00:00"), 3, 5)
    assert people[14] == (1, ts("2024-01-05 00:00:00"), None, 0, 0)
    assert dict(_rows(spark.read.parquet(f"{scratch}/account_person"))) == {
        i: i for i in people} | {10: 1, 11: 1}
    owner = {10: 1, 11: 1}
    assert _rows(spark.read.parquet(f"{scratch}/app_list")) == sorted(
        [(*r[:3], owner.get(r[3], r[3])) for r in lists], key=str)
    assert _rows(spark.read.parquet(f"{scratch}/app_todo")) == sorted(
        [(*r[:5], owner.get(r[5], r[5]), r[6]) for r in todos], key=str)


def test_copy_without_personal_data_gives_the_same_numbers(spark, scratch):
    more = [(6, "ann", None, "h1", ts("2024-01-01 00:00:00"), None, False),
            (7, "Ann", "ann@example.org ", "h1", ts("2024-01-01 00:00:00"), None, False)]
    todos = [*TODOS, (14, "call ", ts("2024-01-31 09:00:00"), None, False, 3, 3)]
    sources = Sources(*frames(spark, USERS + more, todos=todos))
    copy = accounts.pseudonymize(sources, "one", f"{scratch}/one")
    again = accounts.pseudonymize(sources, "one", f"{scratch}/again")
    other = accounts.pseudonymize(sources, "two", f"{scratch}/two")
    assert copy.columns == sources.users.columns and _rows(copy) == _rows(again)
    rows, stored = {r["id"]: r for r in copy.collect()}, {r[0]: r for r in USERS + more}
    others = {r["id"]: r for r in other.collect()}
    for i, row in rows.items():
        assert (row["registration_dt"], row["last_login_dt"], row["is_admin"]) == stored[i][4:]
        assert len(row["password_hash"]) == 64 and row["password_hash"] != others[i]["password_hash"]
        assert row["email"] is None or (row["email"].count("@") == 1 and len(row["email"]) <= 64)
        assert row["user_name"] not in (stored[i][1], others[i]["user_name"])
    assert rows[1]["user_name"] == rows[6]["user_name"] != rows[7]["user_name"]
    assert rows[6]["email"] is None and rows[1]["email"] != rows[7]["email"]
    assert len({r["password_hash"] for r in rows.values()}) == len(rows)
    copied = [spark.read.parquet(f"{scratch}/one/{name}.parquet") for name in ("app_user", "app_list", "app_todo")]
    assert _rows(kpis.dashboard(*copied, GOLDEN_AS_OF)) == _rows(
        kpis.dashboard(sources.users, sources.lists, sources.todos, GOLDEN_AS_OF))
    texts = {r["id"]: r["description"] for r in copied[2].collect()}
    assert texts[1] == "Call" and len(texts[14]) == 64
    assert _rows(copied[2].drop("description")) == _rows(sources.todos.drop("description"))


def test_repaired_batch_is_appended_once(spark, scratch):
    namespace = f"r_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{scratch}'")
    table = f"{namespace}.app_todo"
    repair.create_loaded_todos(spark, table, f"{scratch}/app_todo")
    stored = spark.createDataFrame(TODOS, schemas.APP_TODO)
    stored.select("*", F.col("id").alias("batch_id"), F.lit("initial").alias("load")).write.insertInto(table)
    at = ts("2024-03-01 00:00:00")
    rows = [TODOS[0], TODOS[1], TODOS[1],                       # stored already
            (1, "Zoo", at, None, False, 1, 1), (1, None, at, None, True, 1, 1),  # ids of other todos
            (50, "Kept", at, None, False, 1, 1), (50, "Kept", at, None, False, 1, 1),
            (60, "B", at, None, False, 1, 1), (60, "A", at, None, False, 1, 1)]
    batch = spark.createDataFrame(rows, schemas.APP_TODO)
    first = _rows(repair.repair_todo_batch(batch, table, "monday"))
    assert [r[:3] for r in first] == [(50, 50, "Kept"), (61, 1, None), (62, 1, "Zoo"), (63, 60, "A"), (64, 60, "B")]
    later = batch.where("id = 60").withColumn("description", F.lit("later"))
    assert [r[:2] for r in _rows(repair.repair_todo_batch(later, table, "tuesday"))] == [(60, 60)]
    assert _rows(repair.repair_todo_batch(batch.orderBy(F.desc("description")), table, "monday")) == first
    assert spark.table(table).count() == len(TODOS) + 6
    assert repair.repair_todo_batch(batch.limit(0), table, "empty").count() == 0


def test_funnel_counts_only_those_who_took_the_step_before(spark):
    users, lists, todos = frames(spark)
    todos = todos.where("creator_id <> 1 or is_finished is false").unionByName(todos.where("creator_id = 3"))
    assert _rows(analytics.onboarding_funnel(users, lists, todos)) == [
        (dt.date(2024, 1, 1), 4, 3, 3, 1), (dt.date(2024, 2, 1), 1, 1, 0, 0)]
