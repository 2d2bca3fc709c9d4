"""Connected components of a user graph with the alternating large-star / small-star method.

The method (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014) rewires edges towards the smallest node id of each neighbourhood
until every component is a star around its smallest id. Each round is a few
aggregations and joins over the edge list, and the number of rounds grows
with the logarithm of the node count, not the graph's diameter. Every round's
edges are checkpointed to the session's checkpoint folder, which keeps the
lineage short and lets a round survive lost executors.

The method makes its own hot keys: once a large component has converged, its
smallest id is the centre of a star holding every edge of the component. The
joins on a node therefore go through ``lookup``, which joins the edges of
such hub nodes against a broadcast of their few rows instead of sending them
all to one task. The hub nodes are counted once per round, on the stored
edges, and serve both steps of the round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.operators.joins import hot_keys, lookup


def _both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge {a, b} as the two rows (node, nbr)."""
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("nbr"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("nbr"))))


def _normalize(pairs: DataFrame) -> DataFrame:
    """Distinct undirected edges with a < b, self-loops dropped."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())


def hub_nodes(edges: DataFrame) -> list:
    """Nodes holding at least ``HOT_SHARE`` of all edge ends; a bounded list."""
    return hot_keys(_both_directions(edges), "node")


def large_star(edges: DataFrame, hubs: list | None = None) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbourhood id."""
    adj = _both_directions(edges)
    smallest = adj.groupBy(F.col("node").alias("_node")).agg(
        F.least(F.min("nbr"), F.first("node")).alias("m"))
    larger = adj.where(F.col("nbr") > F.col("node"))
    return _normalize(lookup(larger, "node", smallest, "_node", "inner", hot=hubs)
                      .select(F.col("nbr").alias("a"), F.col("m").alias("b")))


def small_star(edges: DataFrame, hubs: list | None = None) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    adj = _both_directions(edges).where(F.col("nbr") < F.col("node"))
    smallest = adj.groupBy(F.col("node").alias("_node")).agg(F.min("nbr").alias("m"))
    linked = (lookup(adj, "node", smallest, "_node", "inner", hot=hubs)
              .select(F.col("nbr").alias("a"), F.col("m").alias("b")))
    own = smallest.select(F.col("_node").alias("a"), F.col("m").alias("b"))
    return _normalize(linked.unionByName(own))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star: no node is both a centre (the smaller end of
    an edge) and a leaf (the larger end), and no leaf hangs on two centres."""
    centers = edges.select(F.col("a").alias("node")).distinct()
    leaves = edges.select(F.col("b").alias("node")).distinct()
    center_and_leaf = centers.join(leaves, "node", "left_semi").select("node")
    two_centers = (edges.groupBy(F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("_n"))
                   .where("_n > 1").select("node"))
    # One query answers both questions; a single witness row is enough.
    return center_and_leaf.unionByName(two_centers).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest id.

    ``pairs`` has columns a and b; direction, repeats and self-loops do not matter.
    """
    edges = _normalize(pairs).checkpoint(eager=True)
    while True:
        hubs = hub_nodes(edges)
        # Small-star reads its edges several times; stored, large-star runs once.
        edges = large_star(edges, hubs).checkpoint(eager=True)
        edges = small_star(edges, hubs).checkpoint(eager=True)
        if _is_star_forest(edges):
            break
    leaves = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    centers = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return leaves.unionByName(centers)
