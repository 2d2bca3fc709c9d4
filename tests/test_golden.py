"""Hand-checked results on a five-user fixture: both warehouse modes and every KPI boundary."""

import datetime as dt

import pytest

from listwise.operators import activity, rollup
from listwise.plans import analytics, kpis

from fixtures import GOLDEN_AS_OF, frames

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


def test_daily_rollup_both_modes(tables):
    users, _, todos = tables
    expected = {  # (user, date): (todos, lists, finished as written, finished corrected)
        (1, D(2024, 1, 29)): (3, 2, 3, 1), (1, D(2024, 2, 29)): (1, 1, 1, 1),
        (2, D(2024, 1, 30)): (1, 1, 1, 0), (3, D(2024, 1, 24)): (1, 1, 1, 1),
        (3, D(2024, 1, 25)): (1, 1, 1, 0), (3, D(2024, 1, 27)): (1, 1, 1, 0),
        (3, D(2024, 1, 30)): (1, 1, 1, 0), (3, D(2024, 1, 31)): (1, 1, 1, 1),
        (5, D(2024, 1, 30)): (1, 1, 1, 0), (5, D(2024, 2, 29)): (1, 1, 1, 0),
        (5, D(2024, 3, 1)): (1, 1, 1, 0)}
    ref = {(r.user_id, r.date): (r.todo_count, r.list_count, r.finished_count)
           for r in rollup.daily_rollup(todos, users, "as_written").collect()}
    fixed = {(r.user_id, r.date): r.finished_count
             for r in rollup.daily_rollup(todos, users, "corrected").collect()}
    assert ref == {k: v[:3] for k, v in expected.items()}
    assert fixed == {k: v[3] for k, v in expected.items()}


def test_user_dimension_both_modes(tables):
    users, _, todos = tables
    ref = {r.user_id: (r.last_login_date, r.total_todo, r.total_list, r.total_finished_todo)
           for r in rollup.user_dimension(todos, users, "as_written").collect()}
    assert ref == {1: (D(2024, 2, 29), 4, 3, 4), 2: (D(2024, 1, 30), 1, 1, 1),
                   3: (D(2024, 1, 31), 5, 5, 5), 5: (D(2024, 3, 1), 3, 3, 3)}
    fixed = {r.user_id: (r.last_login_date, r.total_todo, r.total_list, r.total_finished_todo)
             for r in rollup.user_dimension(todos, users, "corrected").collect()}
    assert fixed == {1: (D(2024, 2, 29), 4, 2, 2), 2: (D(2024, 2, 15), 1, 1, 0),
                     3: (D(2024, 1, 31), 5, 1, 2), 4: (D(2024, 2, 23), 0, 0, 0),
                     5: (D(2024, 3, 1), 3, 1, 0)}


def test_unknown_creator_kept_with_null_registration(spark, tables):
    users, _, todos = tables
    orphan = spark.createDataFrame(
        [(99, "Call", dt.datetime(2024, 1, 5, 8), None, False, 42, 1)], todos.schema)
    rows = rollup.daily_rollup(todos.unionByName(orphan), users).where("user_id = 42").collect()
    assert [(r.user_id, r.registration_dt, r.date, r.todo_count) for r in rows] == [
        (42, None, D(2024, 1, 5), 1)]


def test_single_number_kpis(tables):
    users, lists, todos = tables
    t = GOLDEN_AS_OF
    assert kpis.dau(todos, t).first().dau == 2
    assert kpis.mau(todos, t).first().mau == 3
    assert kpis.new_registrations(users, t).first().new_registrations == 1
    assert kpis.churned_users(todos, t).first().churned_users == 1
    assert kpis.returned_users(todos, t).first().returned_users == 1
    assert tuple(kpis.avg_lists_per_user(users, lists, t).first()) == (5, 5, 1.0)
    assert tuple(kpis.avg_todos_per_user(users, todos, t).first()) == (12, 5, 12 / 5)
    assert tuple(kpis.stickiness(todos, t).first()) == (2, 3, 2 / 3)
    assert tuple(kpis.new_user_cohort(users, todos, t).first()) == (3, 1)


def test_dashboard_equals_single_kpis(tables):
    users, lists, todos = tables
    row = kpis.dashboard(users, lists, todos, GOLDEN_AS_OF).first().asDict()
    assert row == {"as_of": GOLDEN_AS_OF, "dau": 2, "mau": 3, "new_registrations": 1,
                   "churned_users": 1, "returned_users": 1, "avg_lists_per_user": 1.0,
                   "avg_todos_per_user": 12 / 5, "stickiness": 2 / 3, "cohort_users": 3,
                   "engaged_users": 1}


def test_list_completion_uses_flag_not_finish_time(tables):
    _, lists, todos = tables
    got = {r.list_id: r.completion_pct for r in kpis.list_completion(lists, todos, GOLDEN_AS_OF).collect()}
    assert got[1] == pytest.approx(200 / 3)
    assert (got[2], got[3], got[4], got[5]) == (0.0, 40.0, 0.0, None)


def test_series_fill_quiet_days(tables):
    _, _, todos = tables
    series = {r.day: r.active_users for r in kpis.active_users_series(todos, GOLDEN_AS_OF).collect()}
    assert len(series) == 30
    assert series[D(2024, 1, 31)] == 1 and series[D(2024, 2, 29)] == 2
    assert sum(series.values()) == 3
    names = sorted(tuple(r) for r in kpis.tasks_by_name_series(todos, GOLDEN_AS_OF).collect())
    assert names == [(D(2024, 1, 31), "Call", 1), (D(2024, 2, 29), "Call", 1),
                     (D(2024, 2, 29), "Planning", 1)]


def test_history_matches_single_date_kpis(tables):
    _, _, todos = tables
    history = kpis.daily_history(todos, D(2024, 1, 20), D(2024, 3, 2)).collect()
    assert len(history) == (D(2024, 3, 2) - D(2024, 1, 20)).days + 1
    for row in history:
        single = kpis.stickiness(todos, row.as_of).first()
        assert (row.dau, row.mau) == (single.dau, single.mau), row


def test_top_creators_break_ties_by_id(tables):
    _, _, todos = tables
    top = [tuple(r) for r in analytics.top_creators(todos, GOLDEN_AS_OF, 2).collect()]
    assert top == [(1, 1, 1), (2, 3, 1)]


def test_spells_split_on_gaps_over_30_days(tables):
    _, _, todos = tables
    got = sorted(tuple(r) for r in activity.spells(todos, GOLDEN_AS_OF).collect())
    assert got == [(1, D(2024, 1, 29), D(2024, 1, 29), 1), (1, D(2024, 2, 29), D(2024, 2, 29), 1),
                   (2, D(2024, 1, 30), D(2024, 1, 30), 1), (3, D(2024, 1, 24), D(2024, 1, 31), 5),
                   (5, D(2024, 1, 30), D(2024, 2, 29), 2)]
    late_starts = [r for r in got if r[1] >= D(2024, 1, 31) and r[1] != min(
        x[1] for x in got if x[0] == r[0])]
    assert len(late_starts) == kpis.returned_users(todos, GOLDEN_AS_OF).first().returned_users


def test_dashboard_and_weeks_without_enough_history(tables):
    users, lists, todos = tables
    first_day = dt.date(2024, 1, 24)
    row = kpis.dashboard(users, lists, todos, first_day).first()
    assert row.avg_todos_per_user == kpis.avg_todos_per_user(
        users, todos, first_day).first().avg_todos_per_user == 0
    assert analytics.weekly_active_users(todos, dt.date(2024, 1, 26)).count() == 0


def test_grouping_by_expressions_keeps_unknown_creators(spark, tables):
    users, _, todos = tables
    unknown = spark.createDataFrame([(98, "Call", dt.datetime(2024, 1, 5, 8), None, False, 42, 1),
                                     (99, "Call", dt.datetime(2024, 1, 5, 9), None, False, None, 1)], todos.schema)
    rows = rollup.group_by_expressions(todos.unionByName(unknown), users).collect()
    found = {(r.user_id, r.date): (r.registration_dt, r.row_count) for r in rows}
    assert len(found) == len(rows) == 13
    assert found[1, D(2024, 1, 29)] == (dt.datetime(2024, 1, 1, 9), 3)
    assert found[42, D(2024, 1, 5)] == found[None, D(2024, 1, 5)] == (None, 1)


def test_first_todos_completion_and_backlog(tables):
    users, lists, todos = tables
    assert sorted(tuple(r) for r in analytics.time_to_first_todo(users, todos).collect()) == [
        (1, D(2024, 1, 29), 28), (2, D(2024, 1, 30), 29), (3, D(2024, 1, 24), 0), (4, None, None), (5, D(2024, 1, 30), 0)]
    assert {r.title: tuple(r)[1:] for r in analytics.completion_by_list_title(lists, todos).collect()} == {
        "Grocery": (1, 3, 2, pytest.approx(200 / 3)), "Learn": (1, 4, 0, 0.0), "Meditate": (1, 5, 2, 40.0),
        "Bake Cake": (1, 1, 0, 0.0), "Write Blog": (1, 0, 0, None)}
    assert sorted(tuple(r) for r in analytics.open_todo_backlog(todos, GOLDEN_AS_OF).collect()) == [
        (1, 2, D(2024, 1, 29), 32), (2, 1, D(2024, 1, 30), 31), (3, 3, D(2024, 1, 25), 36), (5, 2, D(2024, 1, 30), 31)]


def test_retention_of_registration_weeks(tables):
    users, _, todos = tables
    rows = {(r.cohort_week, r.week_offset): (r.cohort_size, r.active_users)
            for r in analytics.retention_cohorts(users, todos, D(2024, 2, 5)).collect()}
    first, third, last = D(2024, 1, 1), D(2024, 1, 22), D(2024, 1, 29)
    assert rows == {(first, n): (2, 2 if n == 4 else 0) for n in range(5)} | {
        (third, 0): (1, 1), (third, 1): (1, 1), (last, 0): (1, 1)}
