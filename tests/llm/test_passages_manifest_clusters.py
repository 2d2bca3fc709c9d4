"""Repeated passages, manifests and clusters against brute force on small made-up rows, odd ones included."""

import random
import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from listwise.llm import manifest
from listwise.llm.clustering import cluster_vectors
from listwise.llm.manifest import folded, leaf_digest, siblings, with_witnesses
from listwise.llm.substring_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered_words(texts, size):
    """For each text, whether each word lies in a window that also starts earlier."""
    seen, gone = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        out = [False] * len(words)
        for start in range(len(words) - size + 1):
            window = tuple(words[start:start + size])
            if window in seen:
                out[start:start + size] = [True] * size
            seen.add(window)
        gone.append((words, out))
    return gone


@pytest.mark.parametrize("most_cells", [1 << 12, 1 << 30])
def test_passages_match_all_windows_whatever_the_sketch_holds(spark, most_cells):
    draw = random.Random(6)
    pool = [" ".join(draw.choice(["aé", "b", "가c", "\x00d", "e\x1c"]) for _ in range(40)) for _ in range(9)]
    texts = [None, "", " \n\t", "one", "same " * 500, "same\n" * 30]
    texts += [draw.choice([" ", "\n \v"]).join(draw.choices([*pool, "new words here", "x" * 300], k=draw.randint(1, 6)))
              + draw.choice(["", "\n"]) for _ in range(60)]
    texts += [texts[10], " ".join(f"w{i}" for i in range(40_000))]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[10], "y")], "doc_id long, text string, n_words string").repartition(5)
    found = {r["doc_id"]: r for r in drop_repeated_passages(docs, 7, most_cells).collect()}
    for i, (words, gone) in enumerate(covered_words(texts, 7)):
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), sum(gone))
        assert WORD.findall(found[i]["text"] or "") == [w for w, g in zip(words, gone) if not g]
        assert any(gone) or found[i]["text"] == texts[i]
    assert found[None]["text"] == texts[10] and found[None]["n_removed"] == 0
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_removed_words_leave_the_white_space_before_them(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "Title\n\na b c\n\nend  of text ")], "doc_id int, text string")
    assert [r["text"] for r in drop_repeated_passages(docs, 3).orderBy("doc_id").collect()] == [
        "a b c", "Title\n\nend  of text "]


def hashed(texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """Root of the leaves, and the digests beside each on its way up."""
    nodes, beside = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    beside[leaf] += [digest for other, (digest, _) in enumerate(run) if other != place]
        nodes = [(hashed(d for d, _ in run), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], beside


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_matches_whole_trees_for_any_block(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    sizes = {None: 10, "": 1, "b": 28, "a": 81, "é": 3, "z": 2, "Z": 7}
    rows = [(i, name, None if i % 5 else f"t{i % 7}", "clash")
            for i, name in enumerate(n for n, size in sizes.items() for _ in range(size))]
    random.Random(7).shuffle(rows)
    table = (spark.createDataFrame(rows, "id long, part string, text string, root string").repartition(6)
             .withColumn("leaf", leaf_digest(F.col("id"), F.col("part"), F.col("text"))))
    found = with_witnesses(table, "part", "id", "leaf").select(
        "id", "leaf", "subroot", "root", siblings(F.col("witness")).alias("beside"),
        folded(F.col("leaf"), F.col("witness")).alias("folded"),
        folded(F.lit("other"), F.col("witness")).alias("wrong"))
    found = {r["id"]: r for r in found.collect()}
    parts = []
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    for name, own in groupby(order, key=lambda r: r[1]):
        own = list(own)
        leaves = [hashed("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]) for r in own]
        parts.append((own, leaves, *tree(leaves)))
    root, above = tree([subroot for _, _, subroot, _ in parts])
    assert len(found) == len(rows)
    for (own, leaves, subroot, beside), upper in zip(parts, above):
        for row, leaf, near in zip(own, leaves, beside):
            got = found[row[0]]
            assert (got["leaf"], got["subroot"], got["root"], got["folded"]) == (leaf, subroot, root, root)
            assert got["beside"] == "".join(near + upper) and got["wrong"] != root


def test_manifest_of_one_row_repeated_rows_and_none(spark):
    table = spark.createDataFrame([(1, "a", "x")], "id long, part string, leaf string")
    row = with_witnesses(table, "part", "id", "leaf").first()
    assert (row["witness"], row["subroot"], row["root"]) == ("", "x", "x")
    assert with_witnesses(table.union(table), "part", "id", "leaf").select("root").distinct().count() == 1
    assert with_witnesses(table.limit(0), "part", "id", "leaf").count() == 0


def plain_k_means(vectors, centroids, rounds):
    for turn in range(rounds + 1):
        squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
                                  if (nearest == c).any() else old for c, old in enumerate(centroids)])
    return nearest, squares[np.arange(len(vectors)), nearest], centroids


@pytest.mark.parametrize("spread", [1, 900])
def test_clusters_match_plain_rounds(spark, spread):
    draw = np.random.default_rng(8)
    vectors = draw.integers(-3, 4, (900, 3)) * spread + draw.integers(0, 4, (900, 1)) * 5
    vectors[50:90] = vectors[7]
    starts = np.concatenate([vectors[:5], vectors[:1], [[10 ** 6] * 3]])  # a repeated one, and one that stays empty
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<int>")
    rows, last = cluster_vectors(table.repartition(4), starts.tolist(), rounds=6)
    nearest, squares, centroids = plain_k_means(vectors, starts, 6)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows.collect()} == {
        i: (c, d) for i, (c, d) in enumerate(zip(nearest.tolist(), squares.tolist()))}
    assert last == centroids.tolist()
    rows, last = cluster_vectors(table.limit(0), starts.tolist())
    assert rows.count() == 0 and last == starts.tolist()
