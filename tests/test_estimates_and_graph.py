"""Bounded-memory estimates stay within tolerance; components match a union-find."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from listwise.operators import sketches
from listwise.operators.graph import connected_components
from listwise.plans import analytics, churn, kpis
from listwise.sources.tables import read_table

from conftest import data_root

AS_OF = dt.date(2026, 12, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_estimates_within_tolerance(spark, folder):
    todos = read_table(spark, f"{data_root()}/{folder}", "app_todo")
    exact = kpis.mau(todos, AS_OF).first().mau
    estimate = sketches.approx_mau(todos, AS_OF).first().mau_estimate
    assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact
    repeated = todos.unionByName(todos)
    assert sketches.approx_mau(repeated, AS_OF).first().mau_estimate == estimate
    exact_days = {r.day: r.active_users for r in kpis.active_users_series(todos, AS_OF).collect()}
    for r in sketches.approx_active_users_series(todos, AS_OF).collect():
        want = exact_days[r.day]
        got = r.active_users_estimate
        assert got == want if want < 100 else abs(got - want) <= 0.05 * want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_pick_values_of_near_rank(spark, folder):
    todos = read_table(spark, f"{data_root()}/{folder}", "app_todo")
    hours = sorted(r.hours for r in analytics.finished_durations(todos).select("hours").collect())
    n = len(hours)
    for r in sketches.approx_quantiles(analytics.finished_durations(todos), "hours").collect():
        ranks = [i for i, h in enumerate(hours) if h == r.hours]
        assert ranks, "estimate is not an input value"
        assert min(abs(i + 1 - r.quantile * n) for i in ranks) <= 0.01 * n + 1


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "hours double")
    rows = sketches.approx_quantiles(empty, "hours").collect()
    assert [(r.quantile, r.hours) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for p in pairs for x in p if p[0] != p[1]}
    return {x: find(x) for x in nodes}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    pairs += [(i, i + 1) for i in range(400, 460)]  # a long path
    pairs += [(500, 500), (501, 502), (502, 501)]   # a self-loop and a repeated edge
    expected = _union_find(pairs)
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {k: min(n for n, c in expected.items() if c == v) for k, v in expected.items()}


def test_components_with_a_hub_holding_most_edges(spark):
    # A hub with 2,000 spokes holds most edges from the first round on; a path and a
    # separate pair hang off it, and the hub is not the smallest id of its component.
    pairs = [(1000, leaf) for leaf in range(2000, 4000)]
    pairs += [(3999, 5000)] + [(i, i + 1) for i in range(5000, 5040)] + [(5040, 7)]
    pairs += [(8000, 8001), (8001, 8000)]
    expected = _union_find(pairs)
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {k: min(n for n, c in expected.items() if c == v) for k, v in expected.items()}
    assert set(got.values()) == {7, 8000}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_scores_rank_those_who_leave_first(spark, folder):
    users, lists, todos = (read_table(spark, f"{data_root()}/{folder}", n) for n in ("app_user", "app_list", "app_todo"))
    labels = {r["user_id"]: r["label"] for r in churn.churn_labels(todos, AS_OF).collect()}
    scores = {r["user_id"]: r["churn_probability"] for r in churn.churn_scores(todos, users, lists, AS_OF).collect()}
    assert scores.keys() == labels.keys()
    left, stayed = ([scores[i] for i in labels if labels[i] == label] for label in (1.0, 0.0))
    area = sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed))
    assert area >= 0.65
