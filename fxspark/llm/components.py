"""Connected components of a graph given as links, by alternating stars.

Each round points every node's larger neighbours at its smallest neighbour, and then every node and its smaller
neighbours likewise.  The number of rounds grows with the logarithm of the longest path.  Before the first round the links are gathered
into as few tasks as their number needs.  Each task replaces those that it holds by one link from each node to the smallest
node it reaches there, so that few links need no round at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.frames import cut_lineage

#: Links that a task holds at a time.
HELD_LINKS = 100_000


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links (a, b), each with the smallest node that it reaches through them."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    x, y = places[: len(a)], places[len(a) :]
    while True:
        low, high = np.minimum(parent[x], parent[y]), np.maximum(parent[x], parent[y])
        apart = low != high
        if not apart.any():
            return nodes, nodes[parent]
        np.minimum.at(parent, high[apart], low[apart])
        x, y = x[apart], y[apart]
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def reduced() -> pa.RecordBatch:
        nodes, roots = local_roots(*[np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1)])
        other = nodes != roots
        return pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(roots[other])], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= HELD_LINKS:
            yield reduced()
            held = []
    if held:
        yield reduced()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has either one edge, to the smallest node of its component, or only edges from others."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.filter("up + down > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable.  ``links`` has two long columns; nodes without links are absent."""
    first, second = links.columns
    pairs = cut_lineage(links.select(F.col(first).alias("a"), F.col(second).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL AND a <> b"))
    edges = cut_lineage(pairs.coalesce(pairs.count() // HELD_LINKS + 1).mapInArrow(_stars, "a long, b long").distinct())
    # Every edge runs from the larger node a to the smaller node b.
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = large.union(edges.join(edges.select(F.col("b").alias("u")).distinct(), F.col("a") == F.col("u"), "left_semi")).filter("a <> b").distinct()
        smallest = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        joined = edges.join(smallest, F.col("a") == F.col("u"))
        small = joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("u", "m"))
        edges = cut_lineage(small.distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
