"""Near-duplicate documents by SimHash fingerprints, found through covering anchors.

Every text gets a 64-bit fingerprint, and documents whose fingerprints differ
in few bits are linked. To find the links without comparing all fingerprints,
each half of a fingerprint (31 of its 32 bits) is sent to anchors: the words
of a Hamming code, which lie at most one bit from any 31-bit value. Two
fingerprints within ``2 * t`` bits agree on one half up to ``t`` bits. Then a
value between the two lies within ``ceil(t / 2)`` bits of both, and the anchor
covering it within that and the covering radius of 1, so both are sent there.
Exact copies share one fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.llm.bounded import broadcast_if_small
from listwise.llm.text import text_slices, whole_groups
from listwise.operators.graph import connected_components
from listwise.operators.joins import lookup
from listwise.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CHUNK = 1 << 17
CODE_BITS = 31


def _shingle_hashes(text: str, size: int) -> list[int]:
    words = text.encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return []
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    last = min(size, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], SEED)
            for s, e in zip((ends - lengths).tolist(), (ends[last:] - 1).tolist())]


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the bits set in over half of its hashes; 0 for a text without any."""
    counts = np.zeros((len(bounds) - 1, 64), np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = int(np.searchsorted(bounds, start, side="right")) - 1
        stop = int(np.searchsorted(bounds, start + len(part), side="left"))
        inner = np.clip(bounds[first:stop] - start, 0, None)
        own = np.flatnonzero(np.diff(np.append(inner, len(part))))
        counts[first + own] += np.add.reduceat(bits, inner[own], axis=0, dtype=np.int32)
    over = 2 * counts > np.diff(bounds)[:, None]
    return np.packbits(over, axis=1, bitorder="little").view(np.int64)[:, 0]


def _fingerprint(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = [np.array(_shingle_hashes(t or "", size), np.uint64)
                 for t in batch.column("text").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(h) for h in found])]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(_majority_bits(np.concatenate(found), bounds))],
            names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and 64-bit fingerprint (long) of every whole text; 0 without words."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda batches: _fingerprint(batches, shingle_words),
                           f"doc_id {key}, fingerprint long")


def _anchors(halves: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Code words within ``reach`` bits (1 or 2) of 31-bit values, and each one's value index.

    Bit p of a value (from 1) adds p to its syndrome, and a code word's syndrome is 0. So from a
    value with syndrome s the code words nearby are found by flipping bit s, or two bits p and
    p ^ s.
    """
    syndrome = np.zeros(len(halves), np.int64)
    for place in range(1, CODE_BITS + 1):
        syndrome ^= np.where(halves >> (place - 1) & 1, place, 0)
    flip = np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
    found, owners = [halves ^ flip], [np.arange(len(halves))]
    for place in range(1, CODE_BITS + 1) if reach > 1 else ():
        other = syndrome ^ place
        own = np.flatnonzero((other > place) & (syndrome > 0))
        found.append(halves[own] ^ (1 << (place - 1)) ^ (1 << (other[own] - 1)))
        owners.append(own)
    return np.concatenate(found), np.concatenate(owners)


def _deal(batches: Iterable[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once for every anchor near one of its halves."""
    mask = (1 << CODE_BITS) - 1
    for batch in batches:
        values = batch.column("fingerprint").to_numpy()
        for half in range(2):
            anchors, owners = _anchors(values >> (32 * half) & mask, reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors * 2 + half), pa.array(values[owners])],
                names=["anchor", "fingerprint"])


def _links_of_group(values: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the values within ``most`` bits of each other connect: a tree for
    each component, not all pairs."""
    left = values
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            value = frontier.pop()
            near = np.bitwise_count((left ^ value).view(np.uint64)) <= most
            found = left[near]
            yield from ((int(value), int(f)) for f in found)
            frontier.extend(found)
            left = left[~near]


def _compare(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each anchor; rows come sorted by anchor."""
    for anchors, values in whole_groups(batches):
        starts = np.flatnonzero(np.diff(anchors, prepend=anchors[0] - 1 if len(anchors) else 0))
        sizes = np.diff(np.append(starts, len(anchors)))
        pairs = starts[sizes == 2]
        near = np.bitwise_count((values[pairs] ^ values[pairs + 1]).view(np.uint64)) <= most
        a, b = values[pairs[near]], values[pairs[near] + 1]
        more = np.array([link for s, n in zip(starts[sizes > 2], sizes[sizes > 2])
                         for link in _links_of_group(values[s:s + n], most)],
                        np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a, more[:, 0]])),
                                          pa.array(np.concatenate([b, more[:, 1]]))],
                                         names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's doc_id, fingerprint (long) and component_id.

    Documents link when their fingerprints differ in at most ``max_bits`` (up
    to 5) bits; component_id is the smallest doc_id that links reach, itself
    included. Texts without words have fingerprint 0 and link like any other.
    Rows with a null doc_id keep their place and take their component from the
    others. Repeated rows repeat in the result; an empty table gives no rows.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("anchors reach pairs of up to 5 bits")
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"),
                                                 F.lit(1).alias("one")).drop("one"))
    reach = 1 + -(-(max_bits // 2) // 2)
    links = (classes.select("fingerprint")
             .mapInArrow(lambda batches: _deal(batches, reach), "anchor long, fingerprint long")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long"))
    groups = connected_components(links).withColumnRenamed("component", "group")
    grouped = (classes.join(groups, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id",
                       F.coalesce("group", "fingerprint").alias("group"))).checkpoint()
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = (lookup(grouped, "group", smallest.withColumnRenamed("group", "of"), "of", "inner")
             .select(F.col("fingerprint").alias("print"), "component_id"))
    return (lookup(prints, "fingerprint", named, "print", "inner")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group the smallest doc_id stays.

    Rows that repeat a doc_id stay or go together, and rows with a null one stay.
    """
    copies = (near_duplicates(docs, shingle_words, max_bits).where("doc_id > component_id")
              .select("doc_id").distinct().checkpoint())
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)
