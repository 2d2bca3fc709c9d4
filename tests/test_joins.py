"""The hot-key lookup returns exactly what the plain join returns."""

import pytest
from pyspark.sql import functions as F

from listwise.operators import checks, rollup
from listwise.operators.joins import hot_keys, lookup

from fixtures import GOLDEN_AS_OF, frames


@pytest.fixture(scope="module")
def tables(spark):
    # key 1 holds a third of the rows, key 2 a tenth; key 99 has no dimension row
    fact = spark.range(3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 10 == 1, 2)
        .when(F.col("id") % 97 == 5, None).when(F.col("id") % 89 == 7, 99)
        .otherwise(F.col("id") % 50 + 3).cast("bigint").alias("k"))
    dim = spark.range(1, 60).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("v"))
    return fact, dim


def test_hot_keys_are_found(tables):
    fact, _ = tables
    assert set(hot_keys(fact, "k", 0.05)) == {1, 2}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_equals_plain_join(tables, how):
    fact, dim = tables
    got = lookup(fact, "k", dim, "dk", how, hot_share=0.05)
    want = fact.join(dim, fact["k"] == dim["dk"], how)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.count() == want.count()


def test_hot_keys_edge_cases(spark):
    empty = spark.createDataFrame([], "k long")
    assert hot_keys(empty, "k") == []
    only_nulls = spark.createDataFrame([(None,), (None,)], "k long")
    assert hot_keys(only_nulls, "k") == []
    # 100 rows: key 7 holds exactly 10% (the threshold), key 8 one row less.
    rows = [(7,)] * 10 + [(8,)] * 9 + [(1000 + i,) for i in range(81)]
    assert hot_keys(spark.createDataFrame(rows, "k long"), "k", 0.1) == [7]
    # Every key at the threshold: the list stays within 1 / share + 1 keys.
    flat = spark.createDataFrame([(i,) for i in range(50)], "k long")
    assert len(hot_keys(flat, "k", 0.25)) <= 5


def test_lookup_with_any_given_key_list_equals_plain_join(tables):
    fact, dim = tables
    want = fact.join(dim, fact["k"] == dim["dk"], "left")
    for hot in ([], [2], [1, 2, 999]):
        got = lookup(fact, "k", dim, "dk", "left", hot_share=0.05, hot=hot)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    with pytest.raises(ValueError):
        lookup(fact, "k", dim, "dk", "left", hot_share=0.5, hot=[1, 2, 3, 4])


def test_lookups_read_the_todos_once(spark, tmp_path):
    users, lists, todos = frames(spark)
    todos.write.parquet(str(tmp_path / "app_todo"))
    stored = spark.read.parquet(str(tmp_path / "app_todo"))
    for found in (rollup.lookup_list_and_creator(stored, lists, users),
                  checks.temporal_violations(users, lists, stored, GOLDEN_AS_OF)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parquet") == 1
