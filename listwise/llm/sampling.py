"""Bounded samples of labelled documents, and training in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def sample_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the rows, or all if there are fewer; which ones follows from their keys."""
    total = rows.count()
    if total <= most:
        return rows
    parts = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(parts))
                      < int(parts * most / total))


def fair_shares(sizes: dict[str, int], most: int) -> dict[str, int]:
    """Rows for each group, ``most`` at most in all: small groups whole, the others alike."""
    shares, left = {}, most
    for done, (name, size) in enumerate(sorted(sizes.items(), key=lambda item: (item[1], item[0]))):
        shares[name] = min(size, left // (len(sizes) - done))
        left -= shares[name]
    return shares


def sample_groups(rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """About ``most`` of the rows, shared fairly among the values of ``group``, of which there are few."""
    sizes = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    if sum(sizes.values()) <= most:
        return rows
    parts = 1 << 40
    rates = [(name, int(parts * share / sizes[name])) for name, share in fair_shares(sizes, most).items()]
    limits = F.broadcast(rows.sparkSession.createDataFrame(rates, "_group string, _below long"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(parts)) < F.col("_below")
    return rows.join(limits, F.col(group) == F.col("_group")).where(drawn).select(rows.columns)


def fit_in_one_task(sample: DataFrame, order: str,
                    fit: Callable[[Iterator[pa.RecordBatch]], Any]) -> Any:
    """The model that ``fit`` makes of a bounded sample, streamed through one task in hash order."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.dumps(fit(iter(batches)))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    one = sample.repartition(1).sortWithinPartitions(F.xxhash64(order), order)
    row = one.mapInArrow(run, "model binary").first()
    return pickle.loads(row["model"]) if row else fit(iter([]))  # an empty table may have no task
