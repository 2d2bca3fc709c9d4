"""Exact k-means over integer vectors that only looks again at vectors whose assignment may change.

A vector is assigned to its nearest centroid. The gap between its distances to
the second nearest and to the nearest says how far centroids may drift before
that can change. Vectors lie in blocks, and in each block every cluster keeps a
heap of them, ordered by gap plus the drift accumulated when it was measured.
After each round only those are popped whose gap the drift has used up, and
their distances are computed anew, in exact integers.

Blocks stay where they are: a round sends home only the sums of vectors that
moved. What a round leaves (clusters and heaps) is cached with its lineage, so
lost executors repeat the rounds for their own blocks alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from listwise.session import checkpoint_root

ROUNDS = 10
BLOCK_ROWS = 4096
# Share of the distances that gaps are narrowed by, far above the rounding errors of floats.
MARGIN = 1e-9


class Assigned(NamedTuple):
    """State of a block after a round; ``moved`` has counts and sums to add to each cluster."""

    clusters: np.ndarray
    heaps: list[list[tuple[float, int]]]
    moved: np.ndarray


class Drift(NamedTuple):
    """Centroids of a round, and for each the drift that used up its vectors' gaps so far."""

    centroids: np.ndarray
    total: np.ndarray


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _vectors(row: Row, size: int) -> np.ndarray:
    return np.frombuffer(row["vectors"], np.int64).reshape(-1, size)


def _assign(vectors: np.ndarray, before: Assigned | None, drift: Drift) -> Assigned:
    """Pop the vectors whose gap has expired and give each its nearest centroid."""
    centroids, total = drift
    moved = np.zeros((len(centroids), 1 + vectors.shape[1]), np.int64)
    if before is None:
        clusters, heaps = np.full(len(vectors), -1), [[] for _ in centroids]
        popped = np.arange(len(vectors))
    else:
        clusters, heaps = before.clusters.copy(), [heap.copy() for heap in before.heaps]
        found = []
        for heap, used in zip(heaps, total):
            while heap and heap[0][0] <= used:
                found.append(heapq.heappop(heap)[1])
        popped = np.array(found, np.int64)
    if len(popped):
        squares = _squared_distances(vectors[popped], centroids)
        nearest = squares.argmin(axis=1)  # the first of equal ones
        near = np.sqrt(squares[np.arange(len(popped)), nearest])
        squares[np.arange(len(popped)), nearest] = np.iinfo(np.int64).max
        second = np.sqrt(squares.min(axis=1))
        keys = second - near - MARGIN * (second + near + 1) + total[nearest]
        for key, place, cluster in zip(keys.tolist(), popped.tolist(), nearest.tolist()):
            heapq.heappush(heaps[cluster], (key, place))
        old = clusters[popped]
        clusters[popped] = nearest
        for cluster in range(len(centroids)):
            for sign, side in ((1, nearest), (-1, old)):
                own = vectors[popped[(side == cluster) & (nearest != old)]]
                moved[cluster] += sign * np.append(len(own), own.sum(axis=0))
    return Assigned(clusters, heaps, moved)


def _after(drift: Drift, centroids: np.ndarray) -> Drift:
    """A gap shrinks by the drift of its own centroid and the largest drift of another."""
    moves = np.sqrt(((centroids - drift.centroids) ** 2).sum(axis=1)) * (1 + MARGIN)
    others = [max(np.delete(moves, c), default=0.0) for c in range(len(moves))]
    return Drift(centroids, drift.total + moves + others)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of at most ``BLOCK_ROWS`` vectors each, as ids and one run of numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            vectors = part.column("vector").flatten().to_numpy().astype(np.int64)
            ids = part.column("vec_id")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([vectors.tobytes()])],
                names=["ids", "vectors"])


def cluster_vectors(vectors: DataFrame, starts: list[list[int]],
                    rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """Each vector's vec_id, cluster and squared distance (long), and the last centroids.

    ``vectors`` has vec_id and vector, an array of as many integers as each of
    ``starts``, the first centroids; none is null. Each round assigns every
    vector to the nearest centroid, of equal ones the first, and moves the
    centroids to the floor of their vectors' mean; one without vectors stays.
    At the end all vectors are assigned once more. Repeated rows count as often
    as they occur, and an empty table gives no rows and leaves ``starts``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    key = vectors.schema["vec_id"].dataType.simpleString()
    centroids = np.array(starts, np.int64).reshape(len(starts), -1)
    width = centroids.shape[1]
    blocks = (vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
              .mapInArrow(_blocks, f"ids array<{key}>, vectors binary").checkpoint())
    rows = blocks.rdd
    drift = Drift(centroids, np.zeros(len(centroids)))
    sums = np.zeros((len(centroids), 1 + width), np.int64)
    state = None
    for turn in range(rounds + 1):
        step = spark.sparkContext.broadcast(drift)
        if state is None:
            new = rows.map(lambda row, step=step: _assign(_vectors(row, width), None, step.value))
        else:
            new = rows.zip(state).map(lambda pair, step=step: _assign(
                _vectors(pair[0], width), pair[1], step.value))
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        sums = sums + new.map(lambda block: block.moved).treeAggregate(np.zeros_like(sums), np.add, np.add)
        if state is not None:
            state.unpersist()
        state = new
        if turn < rounds:
            filled = sums[:, :1] > 0
            means = sums[:, 1:] // np.maximum(sums[:, :1], 1)
            drift = _after(drift, np.where(filled, means, drift.centroids))
    last = drift.centroids

    def assigned(pair: tuple[Row, Assigned]) -> Iterator[tuple]:
        row, block = pair
        own = _vectors(row, width)
        distances = ((own - last[block.clusters]) ** 2).sum(axis=1)
        return zip(row["ids"], block.clusters.tolist(), distances.tolist())

    found = rows.zip(state).flatMap(assigned)
    columns = f"vec_id {key}, cluster int, distance long"
    return spark.createDataFrame(found, columns, verifySchema=False).checkpoint(), last.tolist()
