"""Table jobs: full replacement survives failures, guarded appends, upserts and round trips."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from listwise import schemas
from listwise.operators import rollup
from listwise.plans import jobs
from listwise.sources import sinks

from fixtures import GOLDEN_AS_OF, TODOS, frames, ts


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="listwise-test-")


def _ns():
    return f"t_{uuid.uuid4().hex[:10]}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_is_repeatable_and_keeps_old_contents_on_failure(spark, scratch):
    users, _, todos = frames(spark)
    ns = _ns()
    tables = jobs.refresh_warehouse(spark, users, todos, scratch, rollup.AS_WRITTEN, ns)
    first_dim = _rows(spark.table(tables.dimension))
    first_agg = _rows(spark.table(tables.rollup))
    assert first_dim == _rows(rollup.user_dimension(todos, users, rollup.AS_WRITTEN))
    jobs.refresh_warehouse(spark, users, todos, scratch, rollup.AS_WRITTEN, ns)
    assert _rows(spark.table(tables.dimension)) == first_dim
    broken = todos.withColumn("created_at", F.when(F.col("id") > 0, F.raise_error(F.lit("boom"))))
    with pytest.raises(Exception):
        jobs.refresh_warehouse(spark, users, broken, scratch, rollup.AS_WRITTEN, ns)
    assert _rows(spark.table(tables.dimension)) == first_dim
    assert _rows(spark.table(tables.rollup)) == first_agg


def test_refresh_switches_both_tables_or_none(spark, scratch, monkeypatch):
    users, _, todos = frames(spark)
    ns = _ns()
    tables = jobs.refresh_warehouse(spark, users, todos, scratch, rollup.AS_WRITTEN, ns)
    before = _rows(spark.table(tables.rollup))
    switch = sinks.point_table_at

    def failing(session, table, path):
        if table == tables.dimension:
            raise OSError("catalog is away")
        switch(session, table, path)

    monkeypatch.setattr(sinks, "point_table_at", failing)
    with pytest.raises(OSError):
        jobs.refresh_warehouse(spark, users, todos.where("id < 5"), scratch, rollup.AS_WRITTEN, ns)
    assert _rows(spark.table(tables.rollup)) == before


def test_corrected_refresh_has_every_account(spark, scratch):
    users, _, todos = frames(spark)
    tables = jobs.refresh_warehouse(spark, users, todos, scratch, rollup.CORRECTED, _ns())
    assert spark.table(tables.dimension).count() == users.count()


def test_batch_is_appended_only_when_clean(spark, scratch):
    users, lists, todos = frames(spark)
    ns = _ns()
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{scratch}'")
    table = f"{ns}.app_todo"
    sinks.create_table(spark, table, schemas.APP_TODO, f"{scratch}/app_todo")
    todos.write.insertInto(table)
    bad = spark.createDataFrame([(1, "Call", ts("2024-02-01 00:00:00"), None, False, 1, 1),
                                 (40, "Call", ts("2024-02-01 00:00:00"), None, False, 1, 1)],
                                schemas.APP_TODO)
    report = jobs.append_todo_batch(spark, bad, table, users, lists)
    assert _rows(report) == [(1, "id_already_stored")]
    assert spark.table(table).count() == len(TODOS)
    good = bad.where("id = 40")
    assert jobs.append_todo_batch(spark, good, table, users, lists).isEmpty()
    assert spark.table(table).count() == len(TODOS) + 1


def test_incremental_merge_equals_full_rebuild(spark, scratch):
    users, _, todos = frames(spark)
    batch = spark.createDataFrame([
        (30, "Call", ts("2024-01-29 12:00:00"), None, True, 1, 2),
        (31, "Call", ts("2024-02-10 12:00:00"), None, False, 2, 2),
        (31, "Call", ts("2024-02-10 12:00:00"), None, False, 2, 2)], schemas.APP_TODO)
    table = f"{_ns()}_rollup"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('_rollup')[0]} LOCATION '{scratch}'")
    table = f"{table.split('_rollup')[0]}.rollup"
    jobs.create_rollup_table(spark, table, f"{scratch}/rollup", users)
    initial = rollup.daily_rollup(todos, users, rollup.CORRECTED)
    sinks.conform(initial, spark.table(table).schema).write.insertInto(table)
    untouched_before = _rows(spark.table(table).where(F.col("date") != dt.date(2024, 1, 29)))
    jobs.merge_batch_into_rollup(spark, table, batch, todos, users)
    cols = [f.name for f in schemas.AGG_DAILY_USER_TODO.fields]
    expected = rollup.daily_rollup(todos.unionByName(batch), users, rollup.CORRECTED)
    assert _rows(spark.table(table).select(*cols)) == _rows(expected.select(*cols))
    after = _rows(spark.table(table).where(~F.col("date").isin(dt.date(2024, 1, 29),
                                                               dt.date(2024, 2, 10))))
    assert after == untouched_before


def test_kpi_report_upsert_keeps_other_dates(spark, scratch):
    users, lists, todos = frames(spark)
    ns = _ns()
    table = jobs.upsert_kpi_report(spark, users, lists, todos, GOLDEN_AS_OF, scratch, ns)
    jobs.upsert_kpi_report(spark, users, lists, todos, dt.date(2024, 2, 1), scratch, ns)
    jobs.upsert_kpi_report(spark, users, lists, todos, GOLDEN_AS_OF, scratch, ns)
    dates = sorted(r.as_of for r in spark.table(table).collect())
    assert dates == [dt.date(2024, 2, 1), GOLDEN_AS_OF]
    assert spark.table(table).where(F.col("as_of") == GOLDEN_AS_OF).first().dau == 2


def test_csv_round_trip_keeps_awkward_strings(spark, scratch):
    # made-up export rows with commas, quotes, backslashes and a line break
    rows = [(1, 'Ann "Nan" Lee', "a,b@example.org", '\\"x,y\'', 10, 5, True),
            (2, "Bo\nLine", "bo@example.org", "p\\\\q", 1, 2, False),
            (3, "", None, ",", 0, 0, False),
            (4, "  spaces\t", "\\N", "\\\\N", 0, 0, False)]
    export = spark.createDataFrame(rows, schemas.USER_EXPORT)
    sinks.write_csv(export, f"{scratch}/users")
    back = sinks.read_csv(spark, f"{scratch}/users", schemas.USER_EXPORT)
    assert _rows(back) == sorted(rows)
    header = spark.read.text(f"{scratch}/users").first().value
    assert header == "id,name,email,password,registration_dt,last_login_dt,is_admin"


def test_quarantine_splits_every_row_once(spark, scratch):
    users, lists, todos = frames(spark)
    with_repeat = todos.unionByName(todos.where("id = 2"))
    clean, bad = jobs.quarantine_todos(with_repeat, users, lists, f"{scratch}/todos")
    assert clean.columns == todos.columns and bad.columns == [*todos.columns, "reasons"]
    assert clean.count() + bad.count() == with_repeat.count()
    assert bad.where("id = 2").count() == 2


def test_generate_and_load_appends_new_ids_on_rerun(spark, scratch):
    ns = _ns()
    first = jobs.generate_and_load(spark, scratch, 50, 100, 400, dt.date(2026, 12, 1), 3, ns).first()
    second = jobs.generate_and_load(spark, scratch, 50, 100, 400, dt.date(2026, 12, 1), 4, ns).first()
    assert tuple(first) == (50, 100, 400) and tuple(second) == (100, 200, 800)
    ids = spark.table(f"{ns}.app_todo").agg(F.countDistinct("id")).first()[0]
    assert ids == 800


def test_generate_and_load_generates_each_todo_once(spark, scratch, monkeypatch):
    generated = spark.sparkContext.accumulator(0)
    todos = jobs.gen.todos

    def counted(*args):
        frame = todos(*args)

        def count(batches):
            for batch in batches:
                generated.add(batch.num_rows)
                yield batch

        return frame.mapInArrow(count, frame.schema)

    monkeypatch.setattr(jobs.gen, "todos", counted)
    loaded = jobs.generate_and_load(spark, scratch, 50, 100, 400, dt.date(2026, 12, 1), 3, _ns()).first()
    assert loaded["todos"] == 400
    assert generated.value == 400
