"""Language identification in two steps: the family, then the language within it.

Both steps let linear support vector machines vote, one for each pair of
families and one for each pair of languages of a family, so that closely
related languages are told apart by machines that saw only them. Features are
hashed runs of one to four bytes inside lower-cased words, as shares of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.llm.sampling import fit_in_one_task, sample_groups
from listwise.llm.text import mix, split_words, sums_by_text, text_slices

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Indo-Aryan": "bn gu hi mr ne pa sd si ur",
    "Turkic": "az kk ky tk tr tt ug uz",
    "Uralic": "et fi hu",
    "Semitic": "am ar he mt",
    "Malayo-Polynesian": "id jv mg ms tl",
}
BITS = 18
LONGEST = 4
SAMPLE_ROWS = 8_000
PASSES = 4
PENALTY = 1e-4
SCALE = 8.0
UNKNOWN = "und"


def family_of(lang: str) -> str:
    code = lang.lower().split("-")[0].split("_")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), lang)


class Machine(NamedTuple):
    """Tells label ``over`` (margin above 0) from ``under``."""

    over: str
    under: str


def _byte_runs(names: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashed runs of bytes in each word, and the bounds of each word's."""
    words = pc.binary_join_element_wise("", pc.utf8_lower(names), "", " ")
    offsets = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:offsets[-1]].astype(np.uint64)
    runs, joined = [], np.zeros(len(data), np.uint64)
    for size in range(1, LONGEST + 1):
        joined = joined[:len(data) - size + 1] * np.uint64(256) + data[size - 1:]
        ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])
        inside = np.zeros(len(joined) + 1, np.int64)
        np.add.at(inside, np.minimum(offsets[:-1], len(joined)), 1)
        np.add.at(inside, np.minimum(ends, len(joined)), -1)
        within = np.cumsum(inside)[:-1] > 0
        before = np.concatenate([[0], np.cumsum(within)])
        places = mix(joined[within] + np.uint64(size << 40)) >> np.uint64(64 - BITS)
        runs.append((places.astype(np.int64), before[np.minimum(offsets, len(joined))]))
    return runs


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """A row for each text and a column for each machine."""
    codes, names, bounds = split_words(texts)
    margins = np.zeros((len(texts), weights.shape[1]))
    if not len(names):
        return margins
    runs = _byte_runs(names)
    total = sum(np.diff(own) for _, own in runs)
    sizes = np.maximum(sums_by_text(total[codes], bounds), 1)
    for k in range(weights.shape[1]):
        of_word = sum(sums_by_text(weights[places, k], own) for places, own in runs)
        margins[:, k] = SCALE * sums_by_text(of_word[codes], bounds) / np.sqrt(sizes) / 8
    return margins


def _train(batches: Iterator[pa.RecordBatch]) -> tuple[list[str], list[Machine], np.ndarray]:
    """The languages, machines for pairs of families and of languages in a family, and their weights."""
    rows, labels = [], []
    for batch in text_slices(batches, most=1 << 20):
        codes, names, bounds = split_words(batch.column("text"))
        if not len(names):
            continue
        runs = _byte_runs(names)
        for i, lang in enumerate(batch.column("lang").to_pylist()):
            words, times = np.unique(codes[bounds[i]:bounds[i + 1]], return_counts=True)
            if not len(words):
                continue
            places = np.concatenate([p[o[w]:o[w + 1]] for p, o in runs for w in words])
            counts = np.concatenate([np.repeat(times, o[words + 1] - o[words]) for _, o in runs])
            at, where = np.unique(places, return_inverse=True)
            x = np.bincount(where, counts)
            rows.append((at.astype(np.int32), (SCALE * x / np.sqrt(x.sum()) / 8).astype(np.float32)))
            labels.append(lang)
    langs = sorted(set(labels))
    families: dict[str, list[str]] = {}
    for lang in langs:
        families.setdefault(family_of(lang), []).append(lang)
    machines = [Machine(*pair) for group in (sorted(families), *families.values())
                for pair in combinations(group, 2)]
    weights = np.zeros((1 << BITS, len(machines)), np.float32)
    between = len(families) * (len(families) - 1) // 2
    for k, (over, under) in enumerate(machines):
        names = [family_of(lang) for lang in labels] if k < between else labels
        own = [(*row, 1 if name == over else -1)
               for row, name in zip(rows, names) if name in (over, under)]
        weights[:, k] = _support_vector_weights(own)
    return langs, machines, weights


def _support_vector_weights(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Hinge loss by stochastic subgradients, averaged over the last half of the steps."""
    weights, total, shrunk = np.zeros(1 << BITS), np.zeros(1 << BITS), 1.0
    steps = PASSES * len(rows)
    order = np.random.default_rng(0)
    step = 0
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, x, side = rows[i]
            rate = 1 / (1 + PENALTY * step)
            step += 1
            shrunk *= 1 - rate * PENALTY
            if side * shrunk * (weights[at] @ x) < 1:
                change = rate * side * x / shrunk
                weights[at] += change
                total[at] += change * min(steps - step + 1, steps // 2 + 1)
    return total * shrunk / (steps // 2 + 1) if steps else total


def _vote(names: list[str], machines: list[Machine], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name that wins most pairs (ties: by margin) and its least margin."""
    votes = np.zeros((len(margins), len(names)))
    least = np.full((len(margins), len(names)), np.inf)
    for k, machine in enumerate(machines):
        if machine.over in names and machine.under in names:
            for name, margin in ((machine.over, margins[:, k]), (machine.under, -margins[:, k])):
                at = names.index(name)
                votes[:, at] += (margin > 0) + 0.1 * np.tanh(margin) / len(names)
                least[:, at] = np.minimum(least[:, at], margin)
    best = votes.argmax(axis=1)
    return best, least[np.arange(len(best)), best]


def predict_languages(docs: DataFrame, learned: DataFrame,
                      sample_size: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    The machines learn from ``learned`` (doc_id, text, lang), at most about
    ``sample_size`` of its rows with a language, chosen by id; rare languages
    are learned from all their rows, the others from equally many. Texts that are
    null or have no letter are ``und`` with score 0, and so is every text if
    nothing could be learned. Repeated rows repeat in the result.
    """
    learned = (learned.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
               .select("doc_id", F.col("text").cast("string").alias("text"), "lang"))
    model = docs.sparkSession.sparkContext.broadcast(
        fit_in_one_task(sample_groups(learned, "doc_id", "lang", sample_size), "doc_id", _train))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, machines, weights = model.value
        families = sorted({family_of(lang) for lang in langs})
        for batch in text_slices(batches):
            texts = batch.column("text")
            margins = _margins(texts, weights)
            found = np.full(len(texts), UNKNOWN, object)
            family, sure = _vote(families, machines, margins) if langs else (found, margins)
            least = np.zeros(len(texts))
            for i, name in enumerate(families):
                own = family == i
                members = [lang for lang in langs if family_of(lang) == name]
                best, margin = _vote(members, machines, margins[own])
                found[own] = np.array(members, object)[best]
                least[own] = np.minimum(sure[own], margin)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            lettered = letters.to_numpy(zero_copy_only=False) & (found != UNKNOWN)
            score = np.where(lettered, 1 / (1 + np.exp(-4 * np.minimum(least, 9))), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(lettered, found, UNKNOWN), pa.string()),
                 pa.array(score)], names=["doc_id", "lang_pred", "score"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(predict, f"doc_id {key}, lang_pred string, score double")
