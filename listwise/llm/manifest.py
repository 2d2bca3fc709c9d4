"""Merkle manifest of a table: one digest for all rows, and for each row a witness that it is in.

Rows are the leaves of one tree for each group, and the groups' roots those of
a tree above. A tree is cut into aligned blocks of leaves, one task streams
each block, and the blocks' roots are appended to the tree above in the same
way, until one is left. While a block is streamed, every leaf holds the part of
its witness that is known: when the run of nodes that an open subtree belongs
to is complete, its digests are added to the witnesses of the leaves below.

A witness has one step ``left*right/`` for each level, with the digests of the
nodes beside the leaf's own, whose place the star marks. ``folded`` turns a
leaf and its witness into the root again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwise.llm.bounded import broadcast_if_small
from listwise.session import checkpoint_root

ARITY = 3
LEVELS = 6
BLOCK = ARITY ** LEVELS


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values, each as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and a witness lead to."""
    return F.aggregate(F.filter(F.split(witness, "/"), lambda step: step != ""), leaf,
                       lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness in a row."""
    return F.translate(witness, "*/", "")


class OpenBlock:
    """A block of leaves under construction, with a run of open subtrees for each level."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self._runs: list[list[tuple[str, int]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        """Put a node, whose leaves start at ``first``, into the run of its level."""
        if level == len(self._runs):
            self._runs.append([])
        self._runs[level].append((digest, first))
        if len(self._runs[level]) == ARITY and level < LEVELS:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Extend the witnesses below a run by its digests, and append their parent."""
        run, self._runs[level] = self._runs[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for place, ((_, first), end) in enumerate(zip(run, ends)):
            step = f"{''.join(digests[:place])}*{''.join(digests[place + 1:])}/"
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def close(self, is_first: bool) -> str:
        """The block's root. Only a tree's first block may end below the full height, as all of it."""
        level = 0
        while level < LEVELS:
            if is_first and len(self._runs[level]) == 1 and not any(self._runs[level + 1:]):
                break
            if self._runs[level]:
                self._complete(level)
            level += 1
        return self._runs[level][0][0]


def _close_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group, number and root of each block of (group, index, digest) rows, which come sorted."""
    block, group, number = None, None, 0
    for batch in batches:
        groups, roots, numbers = [], [], []
        digests = batch.column("_digest").to_pylist()
        for row, (index, digest) in enumerate(zip(batch.column("_index").to_pylist(), digests)):
            if index % BLOCK == 0:
                if block:
                    groups.append(group)
                    numbers.append(number)
                    roots.append(block.close(number == 0))
                block, group, number = OpenBlock(), batch.column("_group").slice(row, 1), index // BLOCK
            block.append(digest)
        if roots:
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(groups), pa.array(numbers, pa.int64()), pa.array(roots)],
                names=["_group", "_index", "_digest"])
    if block:
        yield pa.RecordBatch.from_arrays(
            [group, pa.array([number], pa.int64()), pa.array([block.close(number == 0)])],
            names=["_group", "_index", "_digest"])


def _attach(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Each block's rows with their witnesses. A row with index -1 comes before them and has the
    witness of the block itself."""
    def finished(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := pa.Table.from_batches(held).combine_chunks().to_batches() if held else []:
            above, leaves = rows[0].slice(0, 1).to_pylist()[0], rows[0].slice(1)
            block = OpenBlock()
            for digest in leaves.column("_digest").to_pylist():
                block.append(digest)
            block.close(leaves.column("_index")[0].as_py() == 0)
            found = {"_witness": ["".join([*steps, above["_witness"]]) for steps in block.witnesses],
                     "_subroot": [above["_subroot"]] * len(leaves), "_root": [above["_root"]] * len(leaves)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[n], pa.string()) if n in found else leaves.column(n) for n in names],
                names=names)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        done = 0
        for head in np.flatnonzero(batch.column("_index").to_numpy() == -1):
            held.append(batch.slice(done, head - done))
            yield from finished([part for part in held if part.num_rows])
            held, done = [], head
        held.append(batch.slice(done))
    yield from finished([part for part in held if part.num_rows])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with ``_index``, their place from 0 within their ``_group``.

    They are sorted over all partitions and stored; a row's place follows from
    its place in the partition and from the group's counts in earlier ones.
    """
    parts = (rows.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
             .select("*", F.spark_partition_id().alias("_part"),
                     F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row"))
             .checkpoint())
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (parts.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
             .select(F.col("_group").alias("_of"), F.col("_part").alias("_in"),
                     (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
             .checkpoint())
    return (parts.join(broadcast_if_small(spans),
                       (F.col("_part") == F.col("_in")) & F.col("_group").eqNullSafe(F.col("_of")))
            .withColumn("_index", F.col("_row") + F.col("_shift"))
            .drop("_part", "_row", "_of", "_in", "_shift"))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return (nodes.repartition("_group", "_block")
            .sortWithinPartitions("_group", "_block", "_index"))


def _grow(nodes: DataFrame, most: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes with ``_witness``, ``_subroot`` and ``_root``.

    ``most`` is the size of the largest group; ``above`` gives these columns
    for the groups' roots.
    """
    nodes = nodes.withColumn("_block", F.floor(F.col("_index") / BLOCK))
    group = nodes.schema["_group"].dataType.simpleString()
    roots = (_in_blocks(nodes.select("_group", "_block", "_index", "_digest"))
             .mapInArrow(_close_blocks, f"_group {group}, _index long, _digest string").checkpoint())
    upper = _grow(roots, -(-most // BLOCK), above) if most > BLOCK else above(roots)
    heads = upper.select("_group", F.col("_index").alias("_block"), F.lit(-1).cast("long").alias("_index"),
                         "_witness", "_subroot", "_root")
    rows = _in_blocks(nodes.unionByName(heads, allowMissingColumns=True))
    names = rows.columns
    return rows.mapInArrow(lambda batches: _attach(batches, names), rows.schema).drop("_block")


def _under_one_root(subroots: DataFrame) -> DataFrame:
    """The groups' roots as leaves of the tree above, in the order of the groups."""
    nodes = _numbered(subroots.select(F.lit(0).alias("_group"), F.col("_group").alias("_name"), "_digest"),
                      "_name").checkpoint()
    grown = _grow(nodes, nodes.count(), lambda root: root.select(
        "_group", "_index", F.lit("").alias("_witness"), F.lit(None).cast("string").alias("_subroot"),
        F.col("_digest").alias("_root")))
    return grown.select(F.col("_name").alias("_group"), F.lit(0).cast("long").alias("_index"), "_witness",
                        F.col("_digest").alias("_subroot"), "_root")


def with_witnesses(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """The rows with ``witness``, ``subroot`` (of their group) and ``root`` (of all).

    In a group, rows ascend by the column ``order``, ties by the digest in
    ``leaf``; groups ascend too, null first. Repeated rows are leaves of their
    own, and an empty table gives no rows. Give narrow rows: they are sorted,
    stored and shuffled. Columns of ``rows`` named like a new one are replaced.
    """
    checkpoint_root(rows.sparkSession)
    kept = [name for name in rows.columns if name not in ("witness", "subroot", "root")]
    nodes = _numbered(rows.select(*kept, F.col(group).alias("_group"), F.col(leaf).alias("_digest")),
                      order, "_digest")
    most = nodes.agg(F.max("_index")).first()[0]
    grown = _grow(nodes, (most or 0) + 1, _under_one_root)
    return grown.select(*kept, *(F.col(f"_{name}").alias(name) for name in ("witness", "subroot", "root")))
