"""Removes passages that earlier text already holds, found by windows of consecutive words.

A count-min sketch first estimates how often each window occurs: two rows of
cells, each counting 0, 1 or "more". What is counted is the window's anchor,
the word sequence of half its length with the least hash: equal windows have
equal anchors, and neighbouring windows mostly share one, which makes the
sketch several times smaller. Every task fills a sketch of its own, and the
merged one never counts too few. So only windows that it calls repeated are
grouped exactly, by a 96-bit hash, and none that repeats is lost. The sketch is
bounded; over a corpus that fills it, more windows are grouped than need be,
with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.llm.text import RangeHashes, gather_ranges, mix, text_slices
from listwise.session import checkpoint_root

WINDOW_WORDS = 20
# Cells of both rows together, at most: two bits each while counting, one bit once merged.
MOST_CELLS = 1 << 30
BLOCK_BYTES = 1 << 17
SLICE = 2 << 20
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Windows(NamedTuple):
    """The words of some texts, as byte ranges of ``data``, and all windows that lie in one text.

    ``anchors`` has the hash of each window's anchor, ``counted`` that of each
    place in the texts that is some window's anchor.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    words: np.ndarray
    first: np.ndarray
    anchors: np.ndarray
    counted: np.ndarray


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest (``best``) of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = best(values[:-span], values[span:]), 2 * span
    rest = width - span
    return best(values[:-rest], values[rest:]) if rest else values


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges in ascending order, part by part, as hashing takes many times their size."""
    parts, at = [np.zeros(0, np.uint64)], 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, side="right")))
        begin, end = starts[at], ends[stop - 1]
        parts.append(RangeHashes(data[begin:end]).of(starts[at:stop] - begin, ends[at:stop] - begin))
        at = stop
    return np.concatenate(parts)


def _windows(texts: pa.Array, size: int) -> Windows:
    texts = pc.fill_null(texts, "")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds.astype(np.int64) - bounds[0]
    filled = ~WHITE_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(filled & (cut[:-1] | ~np.concatenate([[False], filled[:-1]])))
    ends = np.flatnonzero(filled & (cut[1:] | ~np.concatenate([filled[1:], [False]]))) + 1
    owner = np.searchsorted(bounds, starts, side="right") - 1
    words = _word_hashes(data, starts, ends)
    if len(words) < size:
        none = np.zeros(0, np.uint64)
        return Windows(data, bounds, starts, ends, owner, words, none.astype(np.int64), none, none)
    span = (size + 1) // 2
    places = np.arange(len(words) - span + 1)
    sequences = RangeHashes(words).of(places, places + span)
    least = _sliding(np.minimum, sequences, size - span + 1)
    inside = owner[:len(least)] == owner[size - 1:]
    # A place is an anchor if a window around it has no smaller hash.
    around = np.pad(np.where(inside, least, 0), size - span)
    counted = sequences[_sliding(np.maximum, around, size - span + 1) == sequences]
    first = np.flatnonzero(inside)
    return Windows(data, bounds, starts, ends, owner, words, first, least[first], counted)


def _cells(hashes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The cell of each hash in either row of a sketch with ``width`` cells a row."""
    for row in range(2):
        yield (hashes >> np.uint64(32 * row) & np.uint64(width - 1)).astype(np.int64) + row * width


def _holds(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def _set(bits: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of ascending cells."""
    if len(cells):
        places = cells >> 3
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        bits[places[starts]] |= np.bitwise_or.reduceat(
            np.left_shift(1, cells & 7).astype(np.uint8), starts)


def _count(batches: Iterable[pa.RecordBatch], size: int, width: int) -> Iterator[pa.RecordBatch]:
    """One task's sketch: blocks of the cells that counted once at least, and more than once."""
    once, more = np.zeros(width // 4, np.uint8), np.zeros(width // 4, np.uint8)
    for batch in text_slices(batches, most=SLICE):
        for cells in _cells(_windows(batch.column("text"), size).counted, width):
            cells.sort()
            new = np.diff(cells, prepend=-1) != 0
            again = cells[~new]
            cells = cells[new]
            _set(more, cells[_holds(once, cells)])
            _set(more, again)
            _set(once, cells)
    for block in range(-(-len(once) // BLOCK_BYTES)):
        parts = [bits[block * BLOCK_BYTES:][:BLOCK_BYTES] for bits in (once, more)]
        if parts[0].any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), *(pa.array([pa.compress(p, "zstd", asbytes=True)]) for p in parts)],
                names=["block", "once", "more"])


def _merge(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The cells of each block that all tasks together counted more than once; blocks come sorted."""
    block, once, more = None, np.zeros(length, np.uint8), np.zeros(length, np.uint8)

    def merged() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.array([pa.compress(more, "zstd", asbytes=True)])],
            names=["block", "more"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != block:
                if block is not None:
                    yield merged()
                block, once, more = row["block"], np.zeros_like(once), np.zeros_like(more)
            counted, again = (np.frombuffer(pa.decompress(row[name], length, "zstd"), np.uint8)
                              for name in ("once", "more"))
            more |= again | once & counted
            once |= counted
    if block is not None:
        yield merged()


def repeated_cells(docs: DataFrame, size: int, width: int) -> np.ndarray:
    """A bit for each sketch cell: whether the windows of all texts hit it more than once."""
    length = min(BLOCK_BYTES, width // 4)
    blocks = (docs.select("text")
              .mapInArrow(lambda b: _count(b, size, width), "block long, once binary, more binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(lambda b: _merge(b, length), "block long, more binary"))
    bits = np.zeros(width // 4, np.uint8)
    for row in blocks.toLocalIterator():
        bits[row["block"] * length:][:length] = np.frombuffer(
            pa.decompress(row["more"], length, "zstd"), np.uint8)
    return bits


def _repeated(windows: Windows, bits: np.ndarray) -> np.ndarray:
    """Indexes of the windows that the sketch calls repeated."""
    first, second = _cells(windows.anchors, len(bits) * 4)
    found = np.flatnonzero(_holds(bits, first))
    return found[_holds(bits, second[found])]


def _window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    return RangeHashes(words).of(first, first + size).view(np.int64)


def _covered(windows: Windows, found: np.ndarray, kept: pa.Array, size: int) -> np.ndarray:
    """Whether each word lies in a window that also starts earlier.

    ``kept`` lists for each text the hashes of the windows that no earlier text holds.
    """
    hashes = _window_hashes(windows.words, windows.first[found], size)
    owner = windows.owner[windows.first[found]]
    own = np.repeat(np.arange(len(kept)), pc.fill_null(pc.list_value_length(kept), 0).to_numpy())
    owners = np.concatenate([own, owner])
    keys = np.concatenate([kept.flatten().to_numpy(), hashes])
    order = np.lexsort((keys, owners))  # stable: a text's own list comes first, then its windows in order
    new = (np.diff(owners[order], prepend=-1) != 0) | (np.diff(keys[order], prepend=0) != 0)
    new[:1] = True
    listed = order < len(own)
    stays = np.zeros(len(order), bool)
    stays[order[1:][listed[:-1] & ~new[1:]]] = True
    begin = windows.first[found[~stays[len(own):]]]
    entered, left = (np.bincount(at, minlength=len(windows.starts) + 1) for at in (begin, begin + size))
    return np.cumsum(entered - left)[:-1] > 0


def drop_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS,
                           most_cells: int = MOST_CELLS) -> DataFrame:
    """The documents without the words that repeat earlier text; adds n_words and n_removed.

    Words are what lies between ASCII white space. A word goes if a window of
    ``window_words`` words that covers it also starts earlier: in a document
    with a smaller doc_id, or before it in the same one. Windows are judged on
    the texts as given. A removed word takes the white space after it along;
    all else, other columns included, stays as it is. A null text stays null
    and has no words. Rows that share a doc_id don't repeat each other, rows
    with a null one stay whole and repeat nothing, and an empty table gives no
    rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    known = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .where("doc_id is not null and text is not null"))
    octets = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Several cells for each anchor, so that few share both of theirs with others.
    width = min(max(1 << (octets // 4).bit_length(), 1 << 12), most_cells) // 2
    sketch = spark.sparkContext.broadcast(repeated_cells(known, window_words, width))
    key = docs.schema["doc_id"].dataType.simpleString()

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            windows = _windows(batch.column("text"), window_words)
            first = windows.first[_repeated(windows, sketch.value)]
            check = _window_hashes(mix(windows.words + np.uint64(1)), first, window_words) >> 32
            yield pa.RecordBatch.from_arrays(
                [pa.array(_window_hashes(windows.words, first, window_words)),
                 pa.array(check.astype(np.int32)),
                 batch.column("doc_id").take(pa.array(windows.owner[first]))],
                names=["window", "check", "doc_id"])

    kept = (known.mapInArrow(candidates, f"window long, check int, doc_id {key}")
            .groupBy("window", "check").agg(F.min("doc_id").alias("_of"))
            .groupBy("_of").agg(F.collect_list("window").alias("_kept")))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            texts = batch.column("text")
            windows = _windows(texts, window_words)
            words = np.bincount(windows.owner, minlength=len(texts))
            gone = _covered(windows, _repeated(windows, sketch.value), batch.column("_kept"), window_words)
            gone &= batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[windows.owner]
            removed = np.bincount(windows.owner[gone], minlength=len(texts))
            if gone.any():
                after = np.minimum(np.append(windows.starts[1:], len(windows.data)),
                                   windows.bounds[windows.owner + 1])[gone]
                begin = windows.starts[gone]
                keep = np.ones(len(windows.data), bool)
                keep[gather_ranges(begin, after - begin)] = False
                bounds = np.concatenate([[0], np.cumsum(keep)])[windows.bounds].astype(np.int32)
                left = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds),
                                                   pa.py_buffer(windows.data[keep]))
                texts = pc.if_else(pa.array(removed > 0), left, texts)
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(words), pa.array(removed)],
                names=[*names, "n_words", "n_removed"])

    names = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    joined = (docs.select(names).withColumn("text", F.col("text").cast("string"))
              .join(kept, F.col("doc_id") == F.col("_of"), "left").drop("_of"))
    return joined.mapInArrow(clean, joined.drop("_kept").schema.add("n_words", "long")
                             .add("n_removed", "long"))
