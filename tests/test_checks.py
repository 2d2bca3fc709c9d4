"""Validation jobs find planted violations and nothing on clean rows."""

import datetime as dt
import unicodedata

import pytest

from listwise import schemas
from listwise.operators import checks

from fixtures import GOLDEN_AS_OF, LISTS, TODOS, USERS, frames, ts


def _tables(spark, users=USERS, lists=LISTS, todos=TODOS):
    u, l, t = frames(spark, users, lists, todos)
    return {"app_user": u, "app_list": l, "app_todo": t}


def test_clean_fixture_passes(spark):
    report = checks.validation_report(_tables(spark), GOLDEN_AS_OF)
    # user 5 last logged in at 01:00 on the reporting date itself, after its midnight
    assert [tuple(r) for r in report.collect()] == [("temporal_order", "user_login_after_today", 1)]


def test_planted_violations(spark):
    decomposed = unicodedata.normalize("NFD", "José")
    users = USERS + [
        (6, None, "ANN@example.org", "x" * 129, ts("2024-01-05 00:00:00"), ts("2024-01-04 00:00:00"), False),
        (7, "ann", " ann@example.org", "h7", ts("2024-01-05 00:00:00"), None, None),
        (8, decomposed, unicodedata.normalize("NFC", "josé@example.org"), "h8",
         ts("2024-01-05 00:00:00"), ts("2024-05-01 00:00:00"), False),
    ]
    lists = LISTS + [(6, "x" * 65, ts("2023-01-01 00:00:00"), 77)]
    todos = TODOS + [TODOS[0], (14, "d" * 256, ts("2024-01-02 00:00:00"), ts("2024-01-01 00:00:00"),
                                True, 1, 99)]
    tables = _tables(spark, users, lists, todos)
    nulls = {(r.table_name, r.column_name): r.null_count
             for r in checks.check_not_null(tables).collect()}
    assert len(nulls) == 17
    assert nulls[("app_user", "user_name")] == 1 and nulls[("app_user", "last_login_dt")] == 1
    assert nulls[("app_user", "is_admin")] == 1 and ("app_todo", "finished_at") not in nulls
    assert sum(nulls.values()) == 3
    assert [tuple(r) for r in checks.check_primary_key(tables).collect()] == [("app_todo", 1, 2)]
    shared = {(r.column_name, r.shared_value): r.occurrences
              for r in checks.check_unique(tables["app_user"]).collect()}
    assert shared == {("user_name", "ann"): 2}
    orphans = sorted(tuple(r) for r in checks.check_foreign_key(tables).collect())
    assert orphans == [("list_creator", 6, 77), ("todo_list", 14, 99)]
    lengths = sorted(tuple(r) for r in checks.check_max_length(tables).collect())
    assert lengths == [("app_list", "title", 6, 65), ("app_todo", "description", 14, 256),
                       ("app_user", "password_hash", 6, 129)]
    rules = {(r.rule, r.id) for r in checks.temporal_violations(
        tables["app_user"], tables["app_list"], tables["app_todo"], GOLDEN_AS_OF).collect()}
    assert ("user_login_before_registration", 6) in rules
    assert ("user_login_after_today", 8) in rules
    assert ("todo_finished_before_created", 14) in rules
    assert ("todo_before_list", 14) not in rules  # its list does not exist
    report = {(r.check_name, r.rule): r.violations
              for r in checks.validation_report(tables, GOLDEN_AS_OF).collect()}
    assert report[("primary_key", "app_todo")] == 1
    assert report[("foreign_key", "todo_list")] == 1
    with pytest.raises(checks.ValidationError):
        checks.assert_valid(checks.validation_report(tables, GOLDEN_AS_OF))


def test_decomposed_accent_counts_two_code_points(spark):
    name = unicodedata.normalize("NFD", "é") * 33  # 66 code points, 33 letters
    users = [(1, name, "a@example.org", "h", ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00"), False)]
    tables = _tables(spark, users, [], [])
    assert [tuple(r) for r in checks.check_max_length(tables).collect()] == [
        ("app_user", "user_name", 1, 66)]


def test_quarantine_reasons_are_sorted_and_complete(spark):
    todos = TODOS + [TODOS[1], (20, None, ts("2024-01-01 00:00:00"), None, False, 55, 1)]
    u, l, t = frames(spark, USERS, LISTS, todos)
    flagged = {(r.id, tuple(r.reasons)) for r in checks.quarantine_reasons(t, u, l).collect()}
    assert (2, ("repeated_id",)) in flagged
    assert (20, ("null_required", "todo_before_list", "unknown_creator")) in flagged
    assert (13, ()) in flagged
    assert (1, ()) in flagged


def test_batch_rules(spark):
    u, l, stored = frames(spark)
    batch = spark.createDataFrame([
        (1, "Call", ts("2024-02-01 00:00:00"), None, False, 1, 1),
        (50, "Call", ts("2024-02-01 00:00:00"), None, False, 1, 1),
        (50, "Start", ts("2024-02-01 00:00:00"), None, False, 1, 1),
        (51, "Call", ts("2024-02-01 00:00:00"), None, None, 9, 9),
        (52, "Call", ts("2024-02-01 00:00:00"), None, False, 2, 2),
    ], schemas.APP_TODO)
    got = sorted(tuple(r) for r in checks.batch_violations(batch, stored, u, l).collect())
    assert got == [(1, "id_already_stored"), (50, "repeated_in_batch"), (51, "null_required"),
                   (51, "unknown_creator"), (51, "unknown_list")]


def test_dedupe_keeps_differing_rows_with_one_id(spark):
    rows = TODOS + [TODOS[0], TODOS[0], (1, "Other", ts("2024-01-29 08:00:00"), None, True, 1, 1)]
    _, _, t = frames(spark, USERS, LISTS, rows)
    out = checks.dedupe_rows(t)
    assert out.count() == len(TODOS) + 1
    assert out.where("id = 1").count() == 2


def test_export_order(spark):
    export = spark.createDataFrame([(1, "A B", "a@b.c", "p", 10, 5, True),
                                    (2, "C D", "c@d.e", "q", 10, 10, False)], schemas.USER_EXPORT)
    assert [tuple(r) for r in checks.check_export_order(export).collect()] == [(1, 10, 5)]


def test_temporal_rules_ignore_missing_parents(spark):
    users = [(1, "a", "a@x.org", "h", ts("2024-01-02 00:00:00"), ts("2024-01-01 00:00:00"), False)]
    lists = [(1, "L", ts("2023-12-01 00:00:00"), 2)]
    todos = [(1, "Call", ts("2023-11-01 00:00:00"), None, False, 3, 1)]
    u, l, t = frames(spark, users, lists, todos)
    got = sorted(tuple(r) for r in checks.temporal_violations(u, l, t, dt.date(2024, 3, 1)).collect())
    assert got == [("todo_before_list", 1), ("user_login_before_registration", 1)]
