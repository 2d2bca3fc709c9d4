"""Exact search for the largest inner products, in buckets of vectors of similar length.

Candidates are grouped by length, and large groups are split into blocks; so
are the queries. Each query first takes a lower bound for its k-th best score
from one block of long vectors. It is then sent only to blocks whose longest
vector can reach that bound. There the bound gives a least cosine, and either
the short vectors are left out, or those whose value in the query's largest
coordinate rules such a cosine out, whichever leaves fewer products to verify.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwise.session import checkpoint_root

TOP = 20
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
CHUNK = 256
SLACK = 1e-9


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; by floating point where that is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if most * queries.shape[1] < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the highest scores, ties to smaller ids; ids come sorted."""
    if len(scores) <= top:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - top)[len(scores) - top]
    over = np.flatnonzero(scores > least)
    return np.concatenate([over, np.flatnonzero(scores == least)[:top - len(over)]])


def _search_block(queries: pa.Table, candidates: pa.Table, top: int) -> pa.Table:
    """Up to ``top`` rows (query_id, vec_id, score) for each query of the block."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.rename_columns(["vec_id", "vector", "block"]).sort_by("vec_id")
        ids, vectors = candidates.column("vec_id").to_numpy(), _matrix(candidates)
        query_ids, wanted = queries.column("vec_id").to_numpy(), _matrix(queries)
        bounds = queries.column("bound").to_numpy()
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        query_lengths = np.linalg.norm(wanted.astype(np.float64), axis=1)
        units = vectors / np.maximum(lengths, 1)[:, None]
        ranked = np.argsort(units, axis=0)
        by_length = np.sort(lengths)

        def keep(query: int, places: np.ndarray, scores: np.ndarray) -> None:
            fits = (scores >= bounds[query]) & (ids[places] != query_ids[query])
            places, scores = places[fits], scores[fits]
            best = _best(ids[places], scores, top)
            found.append((np.full(len(best), query_ids[query]), ids[places][best], scores[best]))

        least_length = np.where(bounds > 0, bounds / np.maximum(query_lengths, SLACK), 0) - SLACK
        long_enough = len(ids) - np.searchsorted(by_length, least_length)
        dense = []
        for query in np.flatnonzero(long_enough):
            cosine = least_length[query] / max(by_length[-1], SLACK)
            if cosine > 0:
                unit = wanted[query] / query_lengths[query]
                focus = int(np.abs(unit).argmax())
                middle = unit[focus] * min(cosine, 1)
                reach = np.sqrt(max(0, 1 - cosine ** 2) * max(0, 1 - unit[focus] ** 2)) + SLACK
                low, high = middle - reach, middle + reach
                # Above the least cosine the range moves towards the query's own coordinate.
                if abs(unit[focus]) >= cosine:
                    low, high = (low, 1.0) if unit[focus] > 0 else (-1.0, high)
                order = ranked[:, focus]
                column = units[order, focus]
                start, stop = np.searchsorted(column, low - SLACK), np.searchsorted(column, high + SLACK)
                if stop - start < long_enough[query] // 8:
                    places = np.sort(order[start:stop])
                    keep(query, places, _products(wanted[query:query + 1], vectors[places])[0])
                    continue
            dense.append(query)
        for start in range(0, len(dense), CHUNK):
            own = np.array(dense[start:start + CHUNK])
            places = np.flatnonzero(lengths >= least_length[own].min())
            for query, scores in zip(own, _products(wanted[own], vectors[places])):
                keep(query, places, scores)
    columns = zip(*found) if found else ([np.zeros(0, np.int64)],) * 3
    return pa.table([pa.array(np.concatenate(list(c)).astype(np.int64)) for c in columns],
                    names=["query_id", "vec_id", "score"])


def _top_rows(queries: DataFrame, candidates: DataFrame, top: int) -> DataFrame:
    """Best ``top`` candidates of each query, ranked, over the blocks that both sides share."""
    rows = (queries.groupBy("block").cogroup(candidates.toDF("other_id", "other", "at").groupBy("at"))
            .applyInArrow(lambda q, c: _search_block(q, c, top), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """query_id, rank from 1, vec_id and score of each query's highest integer inner products.

    ``vectors`` has vec_id and vector (array of whole numbers); the rows where
    ``is_query`` holds are searched against all others. Ties go to the smaller
    vec_id. Rows with a null id, a null or empty vector, or a null inside it
    take no part, and vectors meet only those of their own dimension. A row
    that repeats a vec_id is searched for and found like any other, except by
    queries with that id. Without usable rows the result is empty.
    """
    checkpoint_root(vectors.sparkSession)
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = (vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)
                          & ~F.exists("vector", lambda x: x.isNull()))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>")
                    .alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                    F.size("vector").alias("width"), F.sqrt(size).alias("length"),
                    F.floor(F.log2(F.greatest(size, F.lit(0.5)))).cast("int").alias("length_class"))
            .checkpoint())
    # A row for each dimension and power of two of the squared length: a small table by its nature.
    classes = sorted(rows.groupBy("width", "length_class").agg(
        F.count("*").alias("rows"), F.sum(F.col("is_query").cast("long")).alias("queries"),
        F.max("length").alias("longest")).collect())
    if not classes:
        return (rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                            F.lit(0).cast("long").alias("score")))
    layout, seeds, first = [], [], 0
    for width in sorted({c["width"] for c in classes}):
        own = [c for c in classes if c["width"] == width]
        parts = -(-sum(c["queries"] for c in own) // QUERY_ROWS) or 1
        blocks = [(c["length_class"], -(-c["rows"] // BLOCK_ROWS), c["longest"]) for c in own]
        total, at = sum(n for _, n, _ in blocks), 0
        for length_class, count, longest in blocks:
            layout.append((width, length_class, first, at, count, total, parts, longest))
            at += count
        seeds += [first + part * total + total - 1 for part in range(parts)]
        first += total * parts
    spark = vectors.sparkSession
    grid = F.broadcast(spark.createDataFrame(
        layout, "width int, length_class int, first long, at long, count long, total long, parts long, "
                "longest double"))
    placed = rows.join(grid, ["width", "length_class"])
    share = F.xxhash64("vec_id")
    candidates = placed.select("vec_id", "vector", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda part: F.col("first") + part * F.col("total") + F.col("at") + F.pmod(share, "count")))
        .alias("block"))
    row = F.col("first") + F.pmod(share, "parts") * F.col("total")
    queries = placed.where("is_query").select("vec_id", "vector", "width", "length", "total", row.alias("row"))
    unbound = F.lit(-(1 << 62)).cast("long").alias("bound")
    seeded = queries.select("vec_id", "vector", (F.col("row") + F.col("total") - 1).alias("block"), unbound)
    bounds = (_top_rows(seeded, candidates.where(F.col("block").isin(seeds)), top)
              .where(F.col("rank") == top).select(F.col("query_id").alias("of"), "score"))
    # Blocks of one length class share its longest vector, which no inner product can outreach.
    in_reach = F.col("bound") <= F.col("length") * F.col("longest") * (1 + SLACK)
    bounded = (queries.join(bounds, F.col("vec_id") == F.col("of"), "left")
               .select("vec_id", "vector", "width", "length", "row", F.coalesce("score", unbound).alias("bound"))
               .join(grid.select("width", "at", "count", "longest"), "width").where(in_reach)
               .select("vec_id", "vector", F.explode(F.sequence(
                   F.col("row") + F.col("at"), F.col("row") + F.col("at") + F.col("count") - 1)).alias("block"), "bound"))
    return _top_rows(bounded, candidates, top).select("query_id", "rank", "vec_id", "score")
