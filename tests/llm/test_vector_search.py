"""Vector search against brute force, with ties, repeats, long vectors and unusable ones."""

import numpy as np
from pyspark.sql import functions as F

from listwise.llm import vector_search
from listwise.llm.vector_search import top_products


def test_few_blocks_of_many_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 3)
    test_top_products_match_brute_force(spark)


def test_top_products_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(0, 20, (600, 8)) * draw.choice([0.1, 1, 30], (600, 1))).astype(int)
    vectors[100:300] = vectors[7]
    vectors[5] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [1, None]), (None, [1] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
             for r in top_products(table, F.col("vec_id") % 20 == 0, top=15).collect()}
    expected = {}
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:15]
        expected |= {(query, rank): (i, scores[i]) for rank, i in enumerate(order, 1)}
    assert found == expected
    assert top_products(table.limit(0), F.lit(True)).count() == 0
