"""Document quality by logistic regression on hashed word n-grams.

Features are single words, word pairs, and runs of one and three word shapes;
a shape tells capitals, lower case, numbers and signs apart and whether the
word repeats the one before it. A text's value for a feature is the share of
its n-grams that are that feature, so a score is a mean of weights, however
long the text. Training follows the regularised leader (FTRL-proximal), one
document after the other, which keeps the weights sparse.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.llm.sampling import fit_in_one_task, sample_rows
from listwise.llm.text import hash_strings, mix, split_words, sums_by_text, text_slices

BITS = 20
SAMPLE_ROWS = 16_000
KEEP_SCORE = 0.3
SCALE = 8.0
RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 0.02, 0.1
SIGNS = r"[^\p{L}\p{M}\p{N}\s]+"


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, its hashed places and the bounds of each text's."""
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), SIGNS, r" \0 ")
    codes, names, bounds = split_words(apart)
    hashes = hash_strings(names) if len(names) else np.zeros(0, np.uint64)
    kinds = pc.if_else(pc.utf8_is_upper(names), 1, pc.if_else(pc.utf8_is_title(names), 2, 3))
    kinds = pc.if_else(pc.utf8_is_numeric(names), 4, kinds).to_numpy(zero_copy_only=False)
    signs = pc.match_substring_regex(names, "^" + SIGNS).to_numpy(zero_copy_only=False)
    shapes = np.where(signs, hashes, kinds.astype(np.uint64))[codes]
    starts = np.zeros(len(codes) + 1, bool)
    starts[bounds[:-1]] = True
    again = np.diff(codes, prepend=-1) == 0
    shapes = mix(shapes * np.uint64(2) + (again & ~starts[:-1]))
    words = hashes[codes]

    def n_grams(values: np.ndarray, size: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the runs of ``size`` values inside each text."""
        count = max(0, len(values) - size + 1)
        joined, inside = values[:count] + np.uint64(kind), np.ones(count, bool)
        for i in range(1, size):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + values[i:count + i]
            inside &= ~starts[i:count + i]
        before = np.concatenate([[0], np.cumsum(inside)])
        return ((mix(joined[inside]) >> np.uint64(64 - BITS)).astype(np.int64),
                before[np.minimum(bounds, count)])

    return [n_grams(words, 1, 1), n_grams(words, 2, 2), n_grams(shapes, 1, 3),
            n_grams(shapes, 3, 4)]


def _scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    margin = np.full(len(texts), bias)
    for places, bounds in _features(texts):
        margin += SCALE * (sums_by_text(weights[places], bounds)
                           / np.maximum(np.diff(bounds), 1))
    return 1 / (1 + np.exp(-margin))


def _train(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the weights that aren't zero, and the bias."""
    size = 1 << BITS
    pull, seen = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / (
            (SMOOTHING + np.sqrt(seen[at])) / RATE + L2)

    for batch in text_slices(batches):
        kinds = _features(batch.column("text"))
        for i, label in enumerate(batch.column("label").to_pylist()):
            own = [places[bounds[i]:bounds[i + 1]] for places, bounds in kinds]
            shares = [np.full(len(o), SCALE / max(len(o), 1)) for o in own]
            at, where = np.unique(np.concatenate([*own, [size]]), return_inverse=True)
            x = np.bincount(where, np.concatenate([*shares, [1.0]]))
            w = weights(at)
            slope = (1 / (1 + np.exp(-w @ x)) - label) * x
            grown = seen[at] + slope ** 2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(seen[at])) / RATE * w
            seen[at] = grown
    final = weights(slice(None))
    kept = np.flatnonzero(final[:size])
    return kept.astype(np.int32), final[kept].astype(np.float32), float(final[size])


def _scored(docs: DataFrame, labelled: DataFrame, sample_size: int) -> DataFrame:
    """``docs`` with the column score, replaced if there is one."""
    names = [name for name in docs.columns if name != "score"]
    docs = docs.select(names).withColumn("text", F.col("text").cast("string"))
    labels = (labelled.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("of"), F.col("quality").cast("int").alias("label")))
    sample = (docs.select("doc_id", "text")
              .join(F.broadcast(sample_rows(labels, "of", sample_size)), F.col("doc_id") == F.col("of"))
              .select("doc_id", "text", "label"))
    model = docs.sparkSession.sparkContext.broadcast(fit_in_one_task(sample, "doc_id", _train))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values, bias = model.value
        weights = np.zeros(1 << BITS, np.float32)
        weights[places] = values
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(_scores(batch.column("text"), weights, bias))],
                names=[*names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(None).cast("double")).schema)


def quality_scores(docs: DataFrame, labelled: DataFrame, sample_size: int = SAMPLE_ROWS,
                   keep_score: float = KEEP_SCORE) -> DataFrame:
    """doc_id, score from 0 to 1 (higher is better) and predicted (1 from ``keep_score`` on).

    The model learns from ``labelled`` (doc_id, quality 0 or 1), at most about
    ``sample_size`` rows of it chosen by id, and reads nothing of a document
    but its text. Null and empty texts get the score of the bias alone; without
    labels every score is 0.5. Rows without a label value are not learned from.
    """
    return (_scored(docs.select("doc_id", "text"), labelled, sample_size)
            .select("doc_id", "score", (F.col("score") >= keep_score).cast("int").alias("predicted")))


def drop_low_quality(docs: DataFrame, labelled: DataFrame, sample_size: int = SAMPLE_ROWS,
                     keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents, with all their columns, that ``quality_scores`` predicts 1 for."""
    own = {name: f"_column_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    scored = _scored(docs.withColumnsRenamed(own), labelled, sample_size)
    return (scored.where(F.col("score") >= keep_score).drop("score")
            .withColumnsRenamed({new: name for name, new in own.items()}))
