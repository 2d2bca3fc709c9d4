"""Removes lines that repeat across documents, exactly or within a few edits.

Equal lines of any length are found by their hash. Long lines within ``t`` edits are found by a
segment partition: a line is cut into ``t + 1`` segments, of which at least one
survives ``t`` edits unchanged, near its old place. So each line is sent to a
bucket for each of its own segments, and for each of its substrings that could
be a segment of a line up to ``t`` characters shorter. Lines that meet similar
ones in a bucket are verified by edit distance, computed for many pairs at once
with a bit for each diagonal of the band.

No bucket returns its pairs. Its lines come in order, and each is compared with
those that lead: it follows the first one near it, or else leads as well. A line
that leads in all its buckets stays, one that follows a line that stays goes,
and the others take another round. So every line that goes has a near one left,
and no two that stay are near. Large buckets are split by the segments of what
their lines hold beside the shared one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.llm.bounded import broadcast_if_small
from listwise.llm.text import RangeHashes, gather_ranges, hash_strings, mix, text_slices
from listwise.operators.joins import lookup
from listwise.session import checkpoint_root

MIN_CHARS = 24
MAX_EDITS = 2
SLICE = 2 << 20
VERIFY_CELLS = 1 << 21
# Buckets up to this size are searched for similar lines before any text is read.
NEAR_ROWS = 16
# Larger buckets are split before their lines are compared.
SPLIT_ROWS = 1000
OWNER_ROUNDS = 3


class Lines(NamedTuple):
    """All lines of some texts, without white space at their ends; ``owner`` is the text's index."""

    whole: pa.Array
    names: pa.Array
    owner: np.ndarray
    hashes: np.ndarray
    filled: np.ndarray
    long: np.ndarray


def _lines(texts: pa.Array, min_chars: int) -> Lines:
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    whole = lists.flatten()
    names = pc.utf8_trim_whitespace(whole)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    sizes = pc.utf8_length(names).to_numpy()
    return Lines(whole, names, owner, hash_strings(names).view(np.int64), sizes > 0,
                 sizes >= max(min_chars, 1))


def _first_of_each(owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each line is the first of its kind in its text."""
    order = np.lexsort((hashes, owners))
    new = (np.diff(owners[order], prepend=-1) != 0) | (np.diff(hashes[order], prepend=0) != 0)
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    return first


def _line_rows(batches: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """doc_id and hash of the distinct lines of each text but blank ones."""
    for batch in text_slices(batches, most=SLICE):
        lines = _lines(batch.column("text"), min_chars)
        own = np.flatnonzero(_first_of_each(lines.owner, lines.hashes) & lines.filled)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(lines.owner[own])), pa.array(lines.hashes[own])],
            names=["doc_id", "line"])


def _pair_parities(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A bit for each of 64 kinds of letter pairs: whether a line has an odd number of them."""
    pairs = mix(codes[:-1].astype(np.uint64) << np.uint64(32) | codes[1:]) >> np.uint64(58)
    running = np.zeros(len(codes) + 1, np.uint64)
    np.bitwise_xor.accumulate(np.uint64(1) << pairs, out=running[1:-1])
    return (running[np.maximum(ends - 1, starts)] ^ running[starts]).view(np.int64)


class Letters(NamedTuple):
    """The characters of several lines; line i has ``codes[starts[i]:starts[i] + sizes[i]]``."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _letters(names: pa.Array) -> Letters:
    sizes = pc.utf8_length(names).to_numpy().astype(np.int64)
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(names)], names), "")[0].as_py()
    return Letters(np.frombuffer(text.encode("utf-32-le"), np.uint32), np.cumsum(sizes) - sizes, sizes)


class Segment(NamedTuple):
    """A substring of ``size`` characters at ``at`` in each of the lines ``own``, and its bucket."""

    own: np.ndarray
    at: np.ndarray
    size: np.ndarray
    bucket: np.ndarray


def _segments(letters: Letters, edits: int) -> Iterator[Segment]:
    """All segments and possible segments of each line."""
    codes, starts, sizes = letters
    hashes = RangeHashes(codes)
    for shorter in range(edits + 1):
        target = sizes - shorter
        short, longer = target // (edits + 1), target % (edits + 1)
        for k in range(edits + 1):
            size = short + (k > edits - longer)
            place = k * short + np.maximum(0, k - (edits + 1 - longer))
            for move in range(max(-k, shorter - edits + k), min(k, shorter + edits - k) + 1):
                at = place + move
                own = np.flatnonzero((at >= 0) & (at + size <= sizes) & (target >= 0))
                begin = (starts + at)[own]
                yield Segment(own, at[own], size[own],
                              mix(hashes.of(begin, begin + size[own])
                                  + (target[own] * (edits + 1) + k).astype(np.uint64)))


def _segment_rows(batches: Iterable[pa.RecordBatch], min_chars: int, edits: int) -> Iterator[pa.RecordBatch]:
    """A row (bucket, line, parities) for each segment and possible segment of each long line."""
    seen = np.zeros(0, np.int64)
    for batch in text_slices(batches, most=SLICE):
        lines = _lines(batch.column("text"), min_chars)
        found, first = np.unique(np.where(lines.long, lines.hashes, 0), return_index=True)
        new = lines.long[first] & ~np.isin(found, seen, assume_unique=True)
        if len(seen) > 1 << 20:  # only saves repeats; later steps drop the rest
            seen = seen[:0]
        seen = np.concatenate([seen, found[new]])
        letters = _letters(lines.names.take(pa.array(first[new])))
        parities = _line_parities(letters)
        for segment in _segments(letters, edits):
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment.bucket.view(np.int64)), pa.array(found[new][segment.own]),
                 pa.array(parities[segment.own])], names=["bucket", "line", "parities"])


def _line_parities(letters: Letters) -> np.ndarray:
    codes, starts, sizes = letters
    return _pair_parities(codes, starts, starts + sizes) if len(codes) else sizes


def _similar(left: np.ndarray, right: np.ndarray, edits: int) -> np.ndarray:
    """Whether parities allow so few edits. One removes and adds up to two letter pairs each."""
    return np.bitwise_count((left ^ right).view(np.uint64)) <= 4 * edits


def _with_similar(buckets: np.ndarray, parities: np.ndarray, edits: int, most: int) -> np.ndarray:
    """Whether each row's bucket has a similar one, or over ``most`` rows; rows come sorted by bucket."""
    found = np.zeros(len(buckets), bool)
    left = np.arange(len(buckets))
    for lag in range(1, most + 1):
        left = left[:np.searchsorted(left, len(buckets) - lag)]
        left = left[buckets[left] == buckets[left + lag]]
        if not len(left):
            return found
        near = left[_similar(parities[left], parities[left + lag], edits)]
        found[near] = found[near + lag] = True
    for lag in range(most + 1):
        found[left + lag] = True
    return found


def _met(batches: Iterable[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """The lines that meet a similar one in a bucket, and all of a bucket with over ``NEAR_ROWS``.

    Rows come sorted by bucket and line; only the last few are held.
    """
    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        buckets, lines, parities = (np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns))
        fresh = (np.diff(buckets, prepend=0) != 0) | (np.diff(lines, prepend=0) != 0)
        fresh[:1] = True
        buckets, lines, parities = buckets[fresh], lines[fresh], parities[fresh]
        found = _with_similar(buckets, parities, edits, NEAR_ROWS)
        yield pa.RecordBatch.from_arrays([pa.array(lines[found])], names=["line"])
        held = [column[-NEAR_ROWS:] for column in (buckets, lines, parities)]


def _deal(batches: Iterable[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Each line once for every segment of ``rest``, with what ``rest`` holds beside it."""
    for batch in text_slices(batches, most=SLICE >> 3):
        rest = batch.column("rest")
        letters = _letters(rest)
        bucket = mix(batch.column("bucket").to_numpy().view(np.uint64))
        for own, at, size, found in _segments(letters, edits):
            part = rest.take(pa.array(own)).to_pylist()
            left = [text[:a] + text[a + n:] for text, a, n in zip(part, at.tolist(), size.tolist())]
            rows = batch.take(pa.array(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array((bucket[own] + found).view(np.int64)), *rows.columns[1:-1], pa.array(left, pa.string())],
                names=batch.schema.names)


def _follow(batches: Iterable[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Each line that follows another in its bucket, and which; rows come sorted by bucket and rank."""
    def links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        buckets, lines = (rows.column(name).to_numpy() for name in ("bucket", "line"))
        texts = rows.column("text").combine_chunks()
        parities = _line_parities(_letters(texts))
        left = np.flatnonzero((np.diff(buckets, prepend=0) != 0) | (np.diff(lines, prepend=0) != 0)
                              | (np.arange(len(lines)) == 0))
        left = left[_with_similar(buckets[left], parities[left], edits, SPLIT_ROWS)]
        while len(left):
            first = np.diff(buckets[left], prepend=~buckets[left[0]]) != 0
            leader = left[first][np.cumsum(first) - 1]
            near = np.zeros(len(left), bool)
            alike = np.flatnonzero(~first & _similar(parities[left], parities[leader], edits)
                                   & (lines[left] != lines[leader]))
            near[alike] = within_edits(texts.take(pa.array(left[alike])), texts.take(pa.array(leader[alike])), edits)
            yield pa.RecordBatch.from_arrays([pa.array(lines[left[near]]), pa.array(lines[leader[near]])],
                                             names=["line", "leader"])
            left = left[~first & ~near]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        last = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
        if last or (held and len(buckets) and held[-1].column("bucket")[-1].as_py() != buckets[0]):
            yield from links(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        if len(buckets):
            held.append(batch.slice(last))
    if held:
        yield from links(pa.Table.from_batches(held))


def _texts_of_lines(batches: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, most=SLICE):
        lines = _lines(batch.column("text"), min_chars)
        at = pa.array(np.flatnonzero(lines.long))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(lines.owner[lines.long])),
             pa.array(lines.hashes[lines.long]), lines.names.take(at)],
            names=["doc_id", "line", "text"])


def within_edits(left: pa.Array, right: pa.Array, edits: int) -> np.ndarray:
    """Whether each pair of strings is at most ``edits`` insertions, deletions and changes apart.

    Bit d of ``reached[e]`` says that after i characters of the left string, i + d - edits of the
    right one can be matched with e edits.
    """
    sizes = [pc.utf8_length(side).to_numpy().astype(np.int64) for side in (left, right)]
    result = np.zeros(len(left), bool)
    order = np.argsort(sizes[0], kind="stable")
    order = order[np.abs(sizes[0] - sizes[1])[order] <= edits]
    while len(order):
        widest = max(1, VERIFY_CELLS // (int(sizes[0][order[-1]]) + 1))
        own, order = order[-widest:], order[:-widest]
        width = int(sizes[0][own].max())
        grids = []
        for side, size, margin in ((left, sizes[0][own], 0), (right, sizes[1][own], edits)):
            text = "".join(side.take(pa.array(own)).to_pylist())
            grid = np.full((width + 3 * edits + 1, len(own)), margin and 0x110000, np.uint32)
            grid[gather_ranges(np.full(len(own), margin), size), np.repeat(np.arange(len(own)), size)] \
                = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            grids.append(grid)
        mine, other = grids
        band = np.uint8((1 << (2 * edits + 1)) - 1) if edits < 4 else np.uint16((1 << (2 * edits + 1)) - 1)
        kind = band.dtype.type
        start = kind(1 << edits)
        reached = [np.full(len(own), start << e & band, kind) for e in range(edits + 1)]
        goal = (1 << (sizes[1][own] - sizes[0][own] + edits)).astype(kind)
        for i in range(width + 1):
            ended = sizes[0][own] == i
            if ended.any():
                result[own[ended]] = np.any([r[ended] & goal[ended] for r in reached], axis=0)
            if i == width:
                break
            same = np.zeros(len(own), kind)
            for d in range(2 * edits + 1):
                same |= (other[i + d] == mine[i]).astype(kind) << kind(d)
            before = reached
            reached = [before[0] & same]
            for e in range(1, edits + 1):
                reached.append((before[e] & same | before[e - 1] | before[e - 1] >> kind(1)
                                | reached[e - 1] << kind(1)) & band)
    return result


def _followers(lines: DataFrame, ranks: list[str], edits: int) -> DataFrame:
    """Pairs line, leader: at most one for each line and bucket."""
    columns = "bucket long, line long, owner {}, stays boolean, text string, rest string".format(
        lines.schema["owner"].dataType.simpleString())
    dealt = lines.select(F.lit(0).cast("long").alias("bucket"), "line", "owner", "stays", "text",
                         F.col("text").alias("rest")).mapInArrow(lambda b: _deal(b, edits), columns)
    large = (dealt.groupBy("bucket").count().where(F.col("count") > SPLIT_ROWS)
             .select("bucket").checkpoint())
    if not large.isEmpty():
        large = broadcast_if_small(large)
        split = dealt.join(large, "bucket", "left_semi").mapInArrow(lambda b: _deal(b, edits), columns)
        dealt = dealt.join(large, "bucket", "left_anti").unionByName(split)
    return (dealt.drop("rest").repartition("bucket")
            .sortWithinPartitions("bucket", F.desc("stays"), *ranks, "line")
            .mapInArrow(lambda b: _follow(b, edits), "line long, leader long").distinct())


def near_lines(docs: DataFrame, owners: DataFrame, min_chars: int = MIN_CHARS,
               max_edits: int = MAX_EDITS) -> DataFrame:
    """Hashes (line) of the long lines to drop, each within ``max_edits`` edits of one that stays.

    ``owners`` has a document (owner) that holds each line; of near lines that
    of the smaller owner mostly stays.
    """
    met = (docs.select("text")
           .mapInArrow(lambda b: _segment_rows(b, min_chars, max_edits),
                       "bucket long, line long, parities long")
           .repartition("bucket").sortWithinPartitions("bucket", "line")
           .mapInArrow(lambda b: _met(b, max_edits), "line long").distinct())
    wanted = met.join(owners, "line").checkpoint()
    holders = docs.join(broadcast_if_small(wanted.select(F.col("owner").alias("doc_id")).distinct()),
                        "doc_id", "left_semi")
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = (holders.mapInArrow(lambda b: _texts_of_lines(b, min_chars),
                                f"doc_id {key}, line long, text string")
             .withColumnRenamed("doc_id", "owner")
             .join(broadcast_if_small(wanted), ["owner", "line"], "left_semi")
             .dropDuplicates(["line"]).checkpoint())
    open_lines, staying, gone = texts, texts.limit(0), texts.select("line").limit(0)
    turn = 0
    while not open_lines.isEmpty():
        # By owner first, then by hash, under which even long chains of near lines end in few rounds.
        ranks = ["owner"] if turn < OWNER_ROUNDS else []
        links = _followers(open_lines.withColumn("stays", F.lit(False))
                           .unionByName(staying.withColumn("stays", F.lit(True))), ranks, max_edits).checkpoint()
        staying = staying.unionByName(open_lines.join(links, "line", "left_anti")).checkpoint()
        near = (links.join(staying.select(F.col("line").alias("leader")), "leader", "left_semi")
                .select("line").distinct())
        gone = gone.unionByName(near).checkpoint()
        open_lines = (open_lines.join(links, "line", "left_semi")
                      .join(gone, "line", "left_anti").checkpoint())
        turn += 1
    return gone


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                max_edits: int = MAX_EDITS) -> DataFrame:
    """The documents without repeated lines, and ``dropped_lines``, how many each lost.

    Of equal lines the one in the document with the smallest doc_id stays, at
    its first place. Of lines up to ``max_edits`` edits apart some stay, mostly those
    of the smaller doc_id, so that each that goes has a near one left; lines under ``min_chars``
    characters are only compared for equality, as a few edits make other words
    of them. Blank lines stay. All other columns
    and the texts without a repeated line stay as they are; a null text stays
    null. Rows with a null doc_id lose only what repeats within them.
    """
    checkpoint_root(docs.sparkSession)
    text = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = text.where(F.col("doc_id").isNotNull())
    key = docs.schema["doc_id"].dataType.simpleString()
    lines = known.mapInArrow(lambda b: _line_rows(b, min_chars),
                             f"doc_id {key}, line long").checkpoint()
    owners = lines.groupBy("line").agg(F.min("doc_id").alias("owner")).checkpoint()
    near = near_lines(known, owners, min_chars, max_edits).select(F.col("line").alias("near"))
    kept_by = (owners.join(near, F.col("line") == F.col("near"), "left")
               .select(F.col("line").alias("of"), "owner", F.col("near").isNotNull().alias("near"))
               .checkpoint())
    repeats = (lookup(lines, "line", kept_by, "of", "inner").where("near or owner < doc_id")
               .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("_repeats")))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            found = _lines(batch.column("text"), min_chars)
            repeats = batch.column("_repeats")
            sizes = pc.fill_null(pc.list_value_length(repeats), 0).to_numpy()
            listed = repeats.flatten().to_numpy()
            owners = np.concatenate([np.repeat(np.arange(len(sizes)), sizes), found.owner])
            first = _first_of_each(owners, np.concatenate([listed, found.hashes]))
            keep = ~found.filled | first[len(listed):]
            dropped = np.bincount(found.owner[~keep], minlength=len(sizes))
            bounds = np.concatenate([[0], np.cumsum(np.bincount(found.owner[keep], minlength=len(sizes)))])
            left = pc.binary_join(pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), found.whole.filter(pa.array(keep))), "\n")
            text = pc.if_else(batch.column("text").is_null(), None, left)
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, batch.schema.field(at), text.cast(batch.schema.field(at).type))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(dropped.astype(np.int32))],
                names=[*names, "dropped_lines"])

    names = [name for name in docs.columns if name != "dropped_lines"]
    joined = (docs.select(names).withColumn("text", F.col("text").cast("string"))
              .join(repeats, F.col("doc_id") == F.col("_of"), "left").drop("_of"))
    return joined.mapInArrow(clean, joined.drop("_repeats").schema.add("dropped_lines", "integer"))
