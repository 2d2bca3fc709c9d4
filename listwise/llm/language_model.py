"""Log-likelihood of whole documents under a gated recurrent language model.

The network learns by truncated backpropagation through windows of words. It
predicts a word in two steps, first its class and then the word within it: the
frequent words have classes of their own, and all others share one, in which a
word is as likely as its count in the training documents says. While scoring,
the state is carried from window to window, so every word is predicted from
the whole document before it.

The word counts and the network's weights come from all training documents. In
each round every task trains the network on its own share of them, and the
weights are then averaged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.llm.text import hash_strings, mix, split_words, sums_by_text, text_slices
from listwise.session import checkpoint_root

ROUNDS = 2
UNITS = 16
CLASSES, CLASS_WORDS = 32, 32
ENDINGS = 256
COMMON_WORDS = 1 << 17
STREAMS, WINDOW = 256, 16
STREAM_TOKENS = 256  # at least, so that few texts give many small steps
SCORE_TOKENS = 1 << 13  # whose words are looked up together
RATE = 0.08
SLICE = 4 << 20
SCORE_SLICE = 8 << 20  # more texts advance together, so that each step costs less a word
END = hash_strings(pa.array([""]))[0]
HEAD = CLASSES * CLASS_WORDS


class Network(NamedTuple):
    """``inputs`` has a row for each frequent word and then for each ending of other words."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    words: np.ndarray


class Tokens(NamedTuple):
    """All words of some texts, each text's last followed by the end.

    ``codes`` are places in ``words`` and ``endings``: the hashes of the distinct
    words, the end's last, and codes for their last letters.
    """

    codes: np.ndarray
    words: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    codes, names, bounds = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    words = endings = np.zeros(0, np.uint64)
    if len(names):
        words = hash_strings(names)
        endings = mix(hash_strings(pc.binary_slice(names.cast(pa.binary()), -3))) % np.uint64(ENDINGS)
    return Tokens(np.insert(codes.astype(np.int64), bounds[1:], len(words)), np.append(words, END),
                  np.append(endings.astype(np.int64), 0), bounds + np.arange(len(bounds)))


class Places:
    """Finds hashes in a table of them: the place, or -1."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._sorted, hashes), len(self._sorted) - 1)
        return np.where(self._sorted[at] == hashes, self._order[at], -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


# Below, each column of a matrix belongs to one word, so that numpy's inner loops are long.


def _inputs(net: Network, given: np.ndarray) -> np.ndarray:
    """What the given words add to gates and candidate."""
    return np.ascontiguousarray(np.swapaxes(net.inputs[given], -1, -2))


def _step(net: Network, own: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what backpropagation needs: gates, candidate and its recurrent part."""
    carried = net.recurrent.T @ state
    gates = _sigmoid(own[:2 * UNITS] + carried[:2 * UNITS])
    part = carried[2 * UNITS:]
    new = np.tanh(own[2 * UNITS:] + gates[UNITS:] * part)
    return new + gates[:UNITS] * (state - new), gates, new, part


def _log_chance(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of the chosen row in each column."""
    logits = logits - logits.max(axis=0)
    return logits[chosen, np.arange(len(chosen))] - np.log(np.exp(logits).sum(axis=0))


def _error(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of the negative log-probability of the chosen row in each column."""
    chance = np.exp(logits - logits.max(axis=0))
    chance /= chance.sum(axis=0)
    chance[chosen, np.arange(len(chosen))] -= 1
    return chance


def _with_one(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states, np.ones((1, states.shape[1]), np.float32)])


def _by_class(places: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The indexes of all frequent words, sorted by class, and where in them each class lies."""
    order = np.argsort(places.astype(np.int16), kind="stable")  # 16 bits sort several times faster
    edges = np.searchsorted(places[order], np.arange(CLASSES + 1) * CLASS_WORDS)
    order, edges = order[edges[0]:], edges - edges[0]
    return order, [(int(k), slice(edges[k], edges[k + 1])) for k in np.flatnonzero(np.diff(edges))]


def _log_likelihood(net: Network, states: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log-probability of each word's class, and of the word within it if it is frequent."""
    states = _with_one(states)
    found = _log_chance(net.classes.T @ states, np.where(places < 0, CLASSES, places // CLASS_WORDS))
    order, classes = _by_class(places)
    states, within = states[:, order], places[order] % CLASS_WORDS
    for k, own in classes:
        found[order[own]] += _log_chance(net.words[k].T @ states[:, own], within[own])
    return found


def _slopes(net: Network, states: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood for states, class weights and word weights."""
    states = _with_one(states)
    error = _error(net.classes.T @ states, np.where(places < 0, CLASSES, places // CLASS_WORDS))
    back, class_slopes, words = error.T @ net.classes[:-1].T, states @ error.T, np.zeros_like(net.words)
    order, classes = _by_class(places)
    states, within = states[:, order], places[order] % CLASS_WORDS
    for k, own in classes:
        error = _error(net.words[k].T @ states[:, own], within[own])
        words[k] = states[:, own] @ error.T
        back[order[own]] += error.T @ net.words[k][:-1].T
    return back, class_slopes, words


def _window_gradient(net: Network, given: np.ndarray, wanted: np.ndarray, fresh: np.ndarray,
                     state: np.ndarray) -> tuple[np.ndarray, Network, np.ndarray]:
    """Gradient over one window of all streams, its ``inputs`` only for the rows that come first, and
    the state after the window. The state restarts where ``fresh``."""
    steps, streams = given.shape
    own, carries = _inputs(net, given), (~fresh).astype(np.float32)
    before, new, part = (np.empty((steps, UNITS, streams), np.float32) for _ in range(3))
    gates = np.empty((steps, 2 * UNITS, streams), np.float32)
    states = np.empty((UNITS, steps, streams), np.float32)
    for t in range(steps):
        before[t] = state * carries[t]
        state, gates[t], new[t], part[t] = _step(net, own[t], before[t])
        states[:, t] = state
    back, classes, words = _slopes(net, states.reshape(UNITS, -1), wanted.ravel())
    flows = np.ascontiguousarray(back.reshape(steps, streams, UNITS).swapaxes(1, 2))
    keep, reset = gates[:, :UNITS], gates[:, UNITS:]
    inner = (1 - keep) * (1 - new * new)
    # How a step's state follows the three parts of what its recurrent weights add up.
    slopes = np.stack([(before - new) * keep * (1 - keep), inner * part * reset * (1 - reset), inner * reset], axis=1)
    recurrent, flow = np.zeros_like(net.recurrent), np.zeros_like(state)
    for t in range(steps - 1, -1, -1):
        flows[t] += flow
        slopes[t] *= flows[t]
        slope = slopes[t].reshape(-1, streams)
        recurrent += before[t] @ slope.T
        flow = (flows[t] * keep[t] + net.recurrent @ slope) * carries[t]
    slopes[:, 2] = flows * inner  # the reset gate does not touch the word's own part
    by_word = slopes.reshape(steps, -1, streams).swapaxes(1, 2).reshape(-1, 3 * UNITS)
    order = np.argsort(given.astype(np.int16), axis=None, kind="stable")
    rows, starts = np.unique(given.ravel()[order], return_index=True)
    inputs = np.add.reduceat(by_word[order], starts)
    return rows, Network(inputs, recurrent, classes, words), state


def _first_network() -> Network:
    draw = np.random.default_rng(0)

    def weights(*shape: int) -> np.ndarray:
        return draw.normal(0, 0.1, shape).astype(np.float32)

    return Network(weights(HEAD + ENDINGS, 3 * UNITS), weights(UNITS, 3 * UNITS),
                   weights(UNITS + 1, CLASSES + 1), weights(CLASSES, UNITS + 1, CLASS_WORDS))


def _train(batches: Iterable[pa.RecordBatch], net: Network, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's part of a round: a network that starts as ``net`` and learns from all its texts."""
    table, seen = Places(frequent), 0
    net = Network(*(weight.copy() for weight in net))
    squares = Network(*(np.full_like(w, 1e-3) for w in net))
    for batch in text_slices(batches, most=SLICE):
        tokens = _tokens(batch.column("text"))
        end = len(tokens.words) - 1
        codes, places = np.concatenate([[end], tokens.codes]), table.of(tokens.words)
        given, places = np.where(places < 0, HEAD + tokens.endings, places)[codes], places[codes]
        streams = min(STREAMS, -(-len(tokens.codes) // STREAM_TOKENS))
        length = -(-len(tokens.codes) // streams)
        # The streams cover every token; the last ones overlap by less than a stream.
        starts = np.minimum(np.arange(streams) * length, len(tokens.codes) - length)
        state = np.zeros((UNITS, streams), np.float32)
        for first in range(0, length, WINDOW):
            at = starts + np.arange(first, min(first + WINDOW, length))[:, None]
            rows, slopes, state = _window_gradient(net, given[at], places[at + 1], codes[at] == end, state)
            for name, slope in zip(Network._fields, slopes):
                own = rows if name == "inputs" else slice(None)
                weight, square = getattr(net, name), getattr(squares, name)
                slope = slope / streams
                square[own] += slope ** 2
                weight[own] -= RATE * slope / np.sqrt(square[own])
        seen += len(tokens.codes)
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([pickle.dumps(net)], pa.binary())],
                                         names=["tokens", "net"])


def _trained(training: DataFrame, frequent: np.ndarray) -> Network:
    """A network that has seen every text once. After each round the tasks' networks are averaged."""
    net = _first_network()
    part = F.pmod(F.xxhash64(F.lit("round"), "doc_id"), F.lit(ROUNDS))
    for turn in range(ROUNDS):
        given = training.sparkSession.sparkContext.broadcast((net, frequent))
        found = (training.where(part == turn)
                 .mapInArrow(lambda b, given=given: _train(b, *given.value), "tokens long, net binary").rdd
                 .map(lambda row: (row["tokens"], [row["tokens"] * w.astype(np.float64)
                                                   for w in pickle.loads(row["net"])])))
        seen, sums = found.treeAggregate(
            (0, [0.0] * len(net)), *[lambda a, b: (a[0] + b[0], [x + y for x, y in zip(a[1], b[1])])] * 2)
        if seen:
            net = Network(*((total / seen).astype(np.float32) for total in sums))
    return net


def _score_texts(net: Network, tokens: Tokens, places: np.ndarray) -> np.ndarray:
    """Each text's log-likelihood but for the words within the class of the others.

    All texts advance together, the longest first, so those that go on are always the first ones.
    """
    starts, sizes = tokens.bounds[:-1], np.diff(tokens.bounds)
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
    edges = np.concatenate([[0], np.cumsum(active)])
    slots = edges[np.arange(len(places)) - np.repeat(starts, sizes)] + np.repeat(rank, sizes)
    codes = np.where(places < 0, HEAD + tokens.endings[tokens.codes], places)
    before = np.roll(codes, 1)
    before[starts] = codes[-1]  # every text begins after an end
    given, wanted = np.empty_like(before), np.empty_like(places)
    given[slots], wanted[slots] = before, places
    found = np.empty(len(places))
    state, first = np.zeros((UNITS, len(sizes)), np.float32), 0
    while first < len(active):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + SCORE_TOKENS, side="right")) - 1)
        block = slice(edges[first], edges[last])
        own, states = _inputs(net, given[block]), []
        for start, end in zip(edges[first:last] - edges[first], edges[first + 1:last + 1] - edges[first]):
            state = _step(net, own[:, start:end], state[:, :end - start])[0]
            states.append(state)
        found[block] = _log_likelihood(net, np.concatenate(states, axis=1), wanted[block])
        first = last
    return np.add.reduceat(found[slots], starts)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a slice of texts."""
    for batch in text_slices(batches, most=SLICE):
        tokens = _tokens(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(tokens.words.view(np.int64)), pa.array(np.bincount(tokens.codes))],
                                         names=["word", "n"])


def _common_words(words: DataFrame) -> DataFrame:
    """The most common words: all above a count that at most ``COMMON_WORDS`` of them reach."""
    size = F.floor(F.log2("n") * 16)
    found, least = 0, None
    for row in words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred
        if (found := found + row["count"]) > COMMON_WORDS:
            break
        least = row["size"]
    return words.where(size >= F.lit(least))


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    Words are what lies between ASCII white space, with A-Z in lower case, and
    every text ends with one more token. The model learns from all rows where
    ``learn`` holds. ``score`` is its log10 probability of the text,
    ``base_score`` that of word counts alone, with half a count added for every
    known word and one unknown; ``n_known`` counts the tokens that the training
    rows have. Null texts are empty. Repeated rows are scored, and learned from,
    each time; an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    training = docs.where("learn").select("doc_id", "text")
    words = (training.select("text").mapInArrow(_count_words, "word long, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    totals = words.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    distinct, total = totals["distinct"], totals["all"]
    top = _common_words(words).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    common, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    if not len(common):  # no training documents: one entry that no word has
        common, counts = np.array([~END]), np.zeros(1, np.int64)
    net = _trained(training, common[:HEAD])
    shared = spark.sparkContext.broadcast((common, net))
    tables = spark.sparkContext.broadcast(counts)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, net = shared.value
        logs, table = np.log10(tables.value + 0.5), Places(common)
        rows = count(TaskContext.get().partitionId() << 40)
        for batch in text_slices(batches, most=SCORE_SLICE):
            tokens = _tokens(batch.column("text"))
            places = table.of(tokens.words)[tokens.codes]
            frequent = np.where(places < HEAD, places, -1)
            bounds, rare = tokens.bounds, places < 0
            own = np.where(rare, 0, logs[places])
            rare_bounds = np.concatenate([[0], np.cumsum(rare)])[bounds]
            columns = {
                "row": pa.array([next(rows) for _ in range(batch.num_rows)], pa.int64()),
                "doc_id": batch.column("doc_id"), "learn": batch.column("learn"),
                "n_tokens": pa.array(np.diff(bounds)),
                "n_common": pa.array(np.diff(bounds) - np.diff(rare_bounds)),
                "n_other": pa.array(sums_by_text(frequent < 0, bounds).astype(np.int64)),
                "common_logs": pa.array(sums_by_text(own, bounds)),
                "other_logs": pa.array(sums_by_text(np.where(frequent < 0, own, 0), bounds)),
                "network": pa.array(_score_texts(net, tokens, frequent) / np.log(10)),
                "rare": pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()),
                                                 pa.array(tokens.words[tokens.codes[rare]].view(np.int64))),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    key = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(score, f"row long, doc_id {key}, learn boolean, n_tokens long, n_common long, "
                             "n_other long, common_logs double, other_logs double, network double, "
                             "rare array<long>").checkpoint()
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
            .groupBy(F.col("row").alias("of")).agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
                                                   F.count("n").alias("n_rare")))
    known_head = int((counts[:HEAD] > 0).sum())
    frequent = int(counts[:HEAD].sum())
    all_mass = total + 0.5 * (distinct + 1)
    other_mass = total - frequent + 0.5 * (distinct - known_head + 1)
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return (scored.drop("rare").join(rare, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_logs") + rare_logs - F.col("n_tokens") * float(np.log10(all_mass))).alias("base_score"),
        (F.col("network") + F.col("other_logs") + rare_logs
         - F.col("n_other") * float(np.log10(other_mass))).alias("score")))
