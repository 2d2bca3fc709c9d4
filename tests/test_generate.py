"""Generated tables: exact sizes, shares within tolerance, layout-independent, and valid."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listwise.operators import checks
from listwise.operators import generate as gen
from listwise.plans import queries

AS_OF = dt.date(2026, 12, 1)
SEED = 7


@pytest.fixture(scope="module")
def users(spark):
    return gen.users(spark, 20_000, AS_OF, SEED).checkpoint(eager=True)


@pytest.fixture(scope="module")
def lists(users):
    return gen.lists(users, 40_000, SEED).checkpoint(eager=True)


@pytest.fixture(scope="module")
def todos(users, lists):
    return gen.todos(users, lists, 100_000, SEED).checkpoint(eager=True)


def test_id_range_is_exact(spark):
    assert gen.id_range(spark, 0).count() == 0
    ids = gen.id_range(spark, 1234, first_id=10).agg(
        F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(ids) == (1234, 1234, 10, 1243)


def test_users_are_unique_bounded_and_ordered(users):
    cap = dt.datetime(2026, 12, 1)
    start = dt.datetime(2023, 12, 1)
    row = users.agg(
        F.count("*").alias("n"), F.countDistinct("user_name").alias("names"),
        F.countDistinct("email").alias("emails"), F.max(F.length("email")).alias("longest"),
        F.min("registration_dt").alias("first"), F.max("last_login_dt").alias("last"),
        F.count_if(F.col("last_login_dt") < F.col("registration_dt")).alias("inverted"),
        F.avg(F.col("is_admin").cast("double")).alias("admins"),
        F.count_if(~F.col("password_hash").rlike("^[0-9a-f]{64}$")).alias("bad_hash")).first()
    assert (row.n, row.names, row.emails) == (20_000, 20_000, 20_000)
    assert row.longest <= 64 and row.inverted == 0 and row.bad_hash == 0
    assert start <= row.first and row.last <= cap
    assert abs(row.admins - 0.01) < 0.003
    span = (cap - start).total_seconds()
    quarters = (users.select(F.floor((F.unix_seconds(F.col("registration_dt").cast("timestamp"))
                                      - F.unix_seconds(F.lit(start).cast("timestamp")))
                                     / (span / 4)).alias("q"))
                .groupBy("q").count().collect())
    for q in quarters:
        if q.q < 4:
            assert abs(q["count"] / 20_000 - 0.25) < 0.02


def test_same_rows_on_any_layout(spark, users):
    other = gen.users(spark, 20_000, AS_OF, SEED).repartition(3)
    assert users.exceptAll(other).isEmpty() and other.exceptAll(users).isEmpty()
    different = gen.users(spark, 20_000, AS_OF, SEED + 1)
    assert not users.exceptAll(different).isEmpty()


def test_lists_and_todos_follow_every_rule(users, lists, todos):
    tables = {"app_user": users, "app_list": lists, "app_todo": todos}
    report = checks.validation_report(tables, AS_OF)
    assert report.collect() == []
    shares = {r.description: r["count"] / 100_000 for r in todos.groupBy("description").count().collect()}
    assert set(shares) == set(gen.TODO_NAMES)
    assert all(abs(v - 0.2) < 0.01 for v in shares.values())
    finished = todos.agg(F.avg(F.col("is_finished").cast("double"))).first()[0]
    assert abs(finished - 0.25) < 0.01
    unfinished_with_time = todos.where(~F.col("is_finished") & F.col("finished_at").isNotNull())
    assert unfinished_with_time.isEmpty()


def test_single_column_generators(spark):
    flags = gen.boolean(spark, 200_000, 25, SEED).agg(F.avg(F.col("value").cast("double"))).first()[0]
    assert abs(flags - 0.25) < 0.005
    assert gen.boolean(spark, 1000, 0, SEED).where("value").isEmpty()
    assert gen.boolean(spark, 1000, 100, SEED).where("not value").isEmpty()
    keys = gen.foreign_key(spark, 200_000, 1, 100, SEED).groupBy("value").count().collect()
    assert {r.value for r in keys} == set(range(1, 101))
    assert all(1600 <= r["count"] <= 2400 for r in keys)
    words = gen.category(spark, 70_000, SEED).groupBy("value").count().collect()
    assert {r.value for r in words} == set(gen.LIST_TITLES)


def test_export_records(spark):
    records = gen.flat_users(spark, 20_000, AS_OF, SEED)
    row = records.agg(
        F.count_if(~F.col("name").rlike("^[A-Z][a-z]+ [A-Z][a-z]+$")).alias("bad_names"),
        F.count_if(F.length("password") != 8).alias("bad_passwords"),
        F.count_if(F.size(F.split("email", "@")) != 2).alias("bad_emails"),
        F.avg((F.col("last_login_dt") < F.col("registration_dt")).cast("double")).alias("inverted"),
        F.max("registration_dt").alias("latest")).first()
    assert (row.bad_names, row.bad_passwords, row.bad_emails) == (0, 0, 0)
    assert abs(row.inverted - 0.5) < 0.02
    assert row.latest <= int(dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc).timestamp())
    lists = gen.flat_lists(spark, 20_000, 500, AS_OF, SEED).agg(
        F.min("creator_id"), F.max("creator_id"), F.avg("creator_id")).first()
    assert lists[0] == 1 and lists[1] == 500 and abs(lists[2] - 250.5) / 250.5 < 0.01


def test_generator_size_does_not_follow_the_mirrored_table(spark, tmp_path):
    from listwise.plans import queries

    spark.range(200_005).select("id").write.parquet(f"{tmp_path}/app_user.parquet")
    assert queries.gen_users(spark, str(tmp_path)).count() == 200_000
    assert queries.gen_users(spark, str(tmp_path), n=37).count() == 37


def test_generated_columns_take_the_types_of_the_files(spark, tmp_path):
    todos = spark.createDataFrame([(1, True, 2)], "id int, is_finished boolean, creator_id int")
    todos.write.parquet(str(tmp_path / "app_todo.parquet"))
    assert dict(queries.id_range(spark, str(tmp_path), 5).dtypes) == {"id": "int"}
    assert dict(queries.gen_foreign_key(spark, str(tmp_path), 5).dtypes)["value"] == "int"
