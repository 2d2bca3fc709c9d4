"""Token counts that follow edits without encoding whole documents again.

A text is cut after white space into segments of some words, and a segment
tree over them holds how many characters and tokens lie below each node. An
edit descends to the segments that it touches, re-encodes only those (and the
next one, if a word now runs into it), and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.llm.text import text_slices
from listwise.llm.tokens import WordEncoder

SEGMENT_CHARS = 512
SLICE = 4 << 20
BLANKS = " \t\n\r\v\f"


def _segments(text: str) -> list[str]:
    """Pieces of at least ``SEGMENT_CHARS`` characters, each ending in white space but the last."""
    pieces, start = [], 0
    while start < len(text):
        stop = start + SEGMENT_CHARS
        while stop < len(text) and text[stop - 1] not in BLANKS:
            stop += 1
        pieces.append(text[start:stop])
        start = stop
    return pieces


def _tree(leaves: list[int]) -> list[int]:
    """A heap of sums: node i has children 2i and 2i + 1, the leaves fill its second half."""
    size = 1 << max(0, (len(leaves) - 1).bit_length())
    nodes = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
    return nodes


def _set_leaf(nodes: list[int], leaf: int, value: int) -> None:
    at = len(nodes) // 2 + leaf
    change = value - nodes[at]
    while change and at:
        nodes[at] += change
        at //= 2


def _leaf_at(chars: list[int], place: int) -> tuple[int, int]:
    """The leaf that holds a character, or the last with any, and where that leaf starts."""
    at, size, start = 1, len(chars) // 2, 0
    place = min(place, max(chars[1] - 1, 0))
    while at < size:
        at *= 2
        if place - start >= chars[at]:
            start += chars[at]
            at += 1
    return at - size, start


def _counts(encoder: WordEncoder, texts: list[str]) -> list[int]:
    counts, bounds = encoder.counts(pa.array(texts, pa.string()))
    return np.diff(np.concatenate([[0], np.cumsum(counts)])[bounds]).tolist()


def token_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of ``docs`` with ``chars`` and ``tokens``, the segment trees of each text.

    The token count of a text is ``tokens[1]``. A null or empty text counts 0.
    Columns of these names are replaced.
    """
    names = [name for name in docs.columns if name not in ("chars", "tokens")]
    docs = docs.select(names).withColumn("text", F.col("text").cast("string"))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in text_slices(batches, most=SLICE):
            pieces = [_segments(t or "") for t in batch.column("text").to_pylist()]
            counts = iter(_counts(encoder, [p for own in pieces for p in own]))
            chars = [_tree([len(p) for p in own]) for own in pieces]
            tokens = [_tree([next(counts) for _ in own]) for own in pieces]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chars, kind), pa.array(tokens, kind)],
                names=[*names, "chars", "tokens"])

    return docs.mapInArrow(build, docs.withColumns(
        {name: F.lit(None).cast("array<int>") for name in ("chars", "tokens")}).schema)


def apply_edits(indexed: DataFrame, tokenizer: str) -> DataFrame:
    """``indexed`` rows after their ``edits``, with ``encoded_chars``, how much was encoded again.

    ``edits`` is an array of structs (start, stop, text) in characters, applied
    one after the other: each replaces the characters from start up to stop of
    the text as it then is. Places beyond the end mean the end; null edits and
    null fields change nothing. A null text is edited like an empty one, and
    stays null without edits.
    """
    names = [name for name in indexed.columns if name != "encoded_chars"]

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in text_slices(batches, most=SLICE):
            texts, chars, tokens = (batch.column(n).to_pylist() for n in ("text", "chars", "tokens"))
            edits = [[e for e in own or [] if e and None not in e.values()]
                     for own in batch.column("edits").to_pylist()]
            encoded = [0] * len(texts)
            for turn in range(max(map(len, edits), default=0)):
                regions = []
                for i, own in enumerate(edits):
                    if turn < len(own):
                        texts[i], leaf, region = _edit(texts[i] or "", chars[i], tokens[i], own[turn])
                        encoded[i] += len(region)
                        regions.append((i, leaf, region))
                for (i, leaf, region), count in zip(regions, _counts(encoder, [r[2] for r in regions])):
                    _set_leaf(tokens[i], leaf, count)
            new = {"text": pa.array(texts, batch.schema.field("text").type),
                   "chars": pa.array(chars, pa.list_(pa.int32())),
                   "tokens": pa.array(tokens, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_arrays(
                [*(new.get(n, batch.column(n)) for n in names), pa.array(encoded, pa.int64())],
                names=[*names, "encoded_chars"])

    indexed = indexed.select(names)
    return indexed.mapInArrow(edit, indexed.withColumn("encoded_chars", F.lit(None).cast("long")).schema)


def _edit(text: str, chars: list[int], tokens: list[int], edit: dict) -> tuple[str, int, str]:
    """The new text, and the leaf and text of the region to encode; the trees' other leaves in the
    region become empty."""
    start = min(max(edit["start"], 0), len(text))
    stop = min(max(edit["stop"], start), len(text))
    first, begin = _leaf_at(chars, start)
    last, last_begin = _leaf_at(chars, max(start, stop - 1))
    size = len(chars) // 2
    end = last_begin + chars[size + last]
    region = text[begin:start] + edit["text"] + text[stop:end]
    while region and region[-1] not in BLANKS and end < len(text):  # a word runs on
        last += 1
        region += text[end:end + chars[size + last]]
        end += chars[size + last]
    for leaf in range(first + 1, last + 1):
        _set_leaf(chars, leaf, 0)
        _set_leaf(tokens, leaf, 0)
    _set_leaf(chars, first, len(region))
    if first and begin and text[begin - 1] not in BLANKS:
        raise AssertionError("a segment must start after white space")
    return text[:begin] + region + text[end:], first, region
