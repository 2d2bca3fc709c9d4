"""Packs the token ids of documents into training sequences of a fixed capacity.

Documents are dealt to tasks by id, and each task packs what it gets with
bounded-space online best fit: a fixed number of sequences is open, a piece
goes where it leaves the least room, and when none has room the fullest
sequence closes for a new one. The open sequences are kept in a bitset with a
bit for each amount of free space, so finding the best fit is a shift.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.llm.text import gather_ranges, text_slices
from listwise.llm.tokens import WordEncoder

CAPACITY = 4096
OPEN_SEQUENCES = 256
END_ID = 1
# Text per packing task: over a thousand sequences, beside which the open ones left at its end are few.
TASK_BYTES = 16 << 20


class OpenSequences:
    """Open sequences by free space; ``place`` says where a piece goes."""

    def __init__(self, capacity: int, most: int, ids: Iterator[int]):
        self._capacity, self._most, self._ids = capacity, most, ids
        self._spaces = 0
        self._open: dict[int, list[int]] = {}
        self._count = 0

    def _take(self, space: int) -> int:
        same = self._open[space]
        sequence = same.pop()
        if not same:
            self._spaces ^= 1 << space
        self._count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece of 1 to capacity tokens."""
        if fitting := self._spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self._capacity, next(self._ids)
        if left := space - length:
            if self._count == self._most:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            self._open.setdefault(left, []).append(sequence)
            self._spaces |= 1 << left
            self._count += 1
        return sequence, self._capacity - space


def _pack(batches: Iterable[pa.RecordBatch], tokenizer: str, capacity: int, open_sequences: int,
          end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer)
    bins = OpenSequences(capacity, open_sequences, count(TaskContext.get().partitionId() << 40))
    for batch in text_slices(batches):
        ids, bounds = encoder.encode(batch.column("text"))
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        sizes = np.diff(bounds) + 1
        pieces = -(-sizes // capacity)
        piece = gather_ranges(np.zeros(len(pieces), np.int64), pieces)
        start = piece * capacity
        length = np.minimum(np.repeat(sizes, pieces) - start, capacity)
        placed = np.array([bins.place(n) for n in length.tolist()], np.int64).reshape(-1, 2)
        ends = np.concatenate([[0], np.cumsum(length)]) * 4
        raw = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(length),
            [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), pieces))),
             pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
             pa.array(placed[:, 0]), pa.array(placed[:, 1]), raw.cast(pa.binary())],
            names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   open_sequences: int = OPEN_SEQUENCES, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, sequence_id, offset, ids.

    ``docs`` has doc_id and text; other columns are not read. A document is its
    ids and then ``end_id``; only one longer than ``capacity`` is cut, into full
    pieces and a rest. ``ids`` holds the piece's ids as little-endian unsigned
    32-bit numbers (``numpy.frombuffer(ids, "<u4")``). A null or empty text is
    ``end_id`` alone, a repeated row is packed again, an empty table gives no
    rows.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    key = docs.schema["doc_id"].dataType.simpleString()
    # Rows reach each task in one order, so a task that runs again packs alike.
    return (docs.repartition(max(1, math.ceil(size / TASK_BYTES)), "doc_id")
            .sortWithinPartitions("doc_id", F.xxhash64("text"))
            .mapInArrow(lambda batches: _pack(batches, tokenizer, capacity, open_sequences, end_id),
                        f"doc_id {key}, piece int, start long, length long, sequence_id long, "
                        "offset long, ids binary"))
