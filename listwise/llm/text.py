"""Arrow helpers that the text operators share: bounded slices of batches and split words."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``most`` bytes of text.

    Memory then follows the slice, not the batch. A longer text is a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """The words of several texts; text i has ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    names: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, each as its place among the distinct words.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    coded = flat.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, before[offsets])


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values, 0 for a text without any."""
    totals = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class RangeHashes:
    """64-bit hashes of any ranges of a sequence of numbers: polynomials taken from running sums."""

    def __init__(self, data: np.ndarray):
        base = 0x9E3779B97F4A7C15
        scale = np.full(len(data) + 1, base, np.uint64)
        scale[0] = 1
        terms = (data.astype(np.uint64) + np.uint64(1)) * np.cumprod(scale)[:-1]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        scale[1:] = pow(base, -1, 1 << 64)
        self._unscale = np.cumprod(scale)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._unscale[starts]
                   + (ends - starts).astype(np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of the bytes of each string; there must be no nulls."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:][:len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    return RangeHashes(data).of(offsets[:-1], offsets[1:])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of the batches, cut so that no run of equal values in the first is split.

    The rows must come sorted by that column.
    """
    held: list[np.ndarray] = []
    for batch in batches:
        new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        held = [np.concatenate(pair) for pair in zip(held, new)] if held else new
        last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if last:
            yield [column[:last] for column in held]
            held = [column[last:] for column in held]
    if held:
        yield held
