"""Near-duplicate embeddings by sorted projection passes.

In each pass the signs of a vector's projections on random directions form a binary key.  The vectors of a label are ordered by that
key, and each is compared with the next ``WINDOW`` ones, also across the edges of tasks.  Close vectors share long beginnings
of their keys, so they meet in some pass.  The direction that all vectors of a label have in common is taken out first, since it
tells them apart least.  A larger label gets more passes, as many as its size and spread require for a pair at the
threshold to be missed with a chance of about ``MISSED``.

The pairs found form groups.  All vectors of a group are then compared in double precision, which gives the exact links and
groups within it, also for vectors that never met in a window.  Large groups are compared in pairs of blocks, small ones many at a
time.  Pairs are never written out: a task returns for each vector its number of links there and the smallest vector that it
reaches through them.

Vectors that are null, zero or hold null or non-finite components, and those with a null label, link with nothing.  A
shorter vector counts as if zeros followed.  Rows that share an id are one vector, the smallest of them; every row is returned.
An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.components import connected_components, local_roots
from fxspark.llm.frames import cut_lineage

#: Neighbours that a vector is compared with in each pass, bits of a key, and the chance to miss a pair at the threshold.
WINDOW = 32
KEY_BITS = 62
MISSED = 1e-4
#: Passes are planned for labels whose vectors share at most this part of their squared length.
MOST_COMMON = 0.5
#: Passes compare 32-bit components; what they find this far below the threshold is compared again in double precision.
SLACK = 1e-5
#: Components of all vectors of a block together, on average; vectors on each side of one matrix product; vectors of small groups compared together.
BLOCK = 1 << 20
TILE = 1024
BUNDLE = 2048


def _usable(vector: str) -> Column:
    """Whether a vector has a direction."""
    c = F.col(vector)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return c.isNotNull() & finite & F.exists(c, lambda x: x != 0)


def _unit(vector: str) -> Column:
    """A vector divided by its length; its largest component is divided out first, so that no square overflows."""
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x)))
    scaled = F.transform(F.array(largest), lambda m: F.transform(vector, lambda x: x / m))[0]
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(F.array(scaled), lambda v: F.transform(F.array(length(v)), lambda n: F.transform(v, lambda x: x / n))[0])[0]


def _planned(rows: DataFrame, threshold: float, missed: float) -> DataFrame:
    """Each label with its mean vector ``centre`` and the number of ``passes`` it needs."""
    means = rows.groupBy("label").agg(F.count("*").alias("size"), vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("centre"))
    common = F.least(F.aggregate("centre", F.lit(0.0), lambda total, x: total + x * x), F.lit(MOST_COMMON))
    # Two vectors at the threshold agree in one bit of a key with this chance, once the centre is taken out.
    agree = 1 - F.acos(F.greatest(F.lit(0.0), 1 - (1 - threshold) / (1 - common))) / math.pi
    # They meet if they agree in as many bits as it takes to split the label into windows.
    meet = F.pow(agree, F.log2(F.greatest(F.lit(1.0), F.col("size") / WINDOW)))
    passes = F.when(meet < 1, F.ceil(math.log(missed) / F.log1p(-meet))).otherwise(1)
    return means.select("label", "centre", F.greatest(passes, F.lit(1)).cast("int").alias("passes"))


def _pass_keys(rows: DataFrame) -> DataFrame:
    """Each vector once per pass of its label, with its key there."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, centres = (batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("vector", "centre"))
            passes, apart = batch.column("passes").to_numpy(), vectors - centres
            plain = pa.RecordBatch.from_arrays([batch.column("label"), batch.column("id"), batch.column("vector").cast(pa.list_(pa.float32()))], names=["label", "id", "vector"])
            for number in range(passes.max()):
                own = np.flatnonzero(passes > number)
                directions = np.random.default_rng([number, vectors.shape[1]]).standard_normal((vectors.shape[1], KEY_BITS))
                key = (apart[own] @ directions > 0) @ powers
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), number, np.int32)), pa.array(key), *plain.take(pa.array(own)).columns], names=["pass", "key", "label", "id", "vector"])

    return rows.select("label", "id", "vector", "centre", "passes").mapInArrow(keys, "pass int, key long, label long, id long, vector array<float>")


def _near(rows: pa.Table | pa.RecordBatch, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of close vectors at most ``WINDOW`` rows apart, of the same label and pass."""
    label, number, ids = (rows[name].to_numpy() for name in ("label", "pass", "id"))
    vectors = pa.table({"v": rows["vector"]})["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    first, second = [ids[:0]], [ids[:0]]
    for step in range(1, min(WINDOW, len(ids) - 1) + 1):
        close = np.einsum("ij,ij->i", vectors[:-step], vectors[step:]) >= least
        close &= (label[:-step] == label[step:]) & (number[:-step] == number[step:])
        first.append(ids[:-step][close])
        second.append(ids[step:][close])
    return local_roots(np.concatenate(first), np.concatenate(second))


def _window_links(keyed: DataFrame, least: float) -> DataFrame:
    """Links a, b between neighbours in key order, at most one per vector and batch.

    Each task also returns its first and last rows; those on both sides of an edge between two tasks are compared afterwards.
    """
    names = ["label", "pass", "key", "id", "vector"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, tail = TaskContext.get().partitionId(), 0, None

        def edge(rows: pa.Table, number: int) -> Iterator[pa.RecordBatch]:
            nothing = pa.nulls(len(rows), pa.int64())
            yield from pa.table({"a": nothing, "b": nothing, "edge": pa.array(np.full(len(rows), number, np.int32)), **{n: rows[n] for n in names}}).combine_chunks().to_batches()

        for batch in batches:
            rows = pa.Table.from_batches([batch]).select(names)
            if seen < WINDOW:
                yield from edge(rows.slice(0, WINDOW - seen), task)
            seen += len(rows)
            rows = rows if tail is None else pa.concat_tables([tail, rows]).combine_chunks()
            if len(rows):
                nodes, roots = _near(rows, least)
                blank = {n: pa.nulls(len(nodes), rows.schema.field(n).type) for n in names}
                yield from pa.table({"a": nodes, "b": roots, "edge": pa.nulls(len(nodes), pa.int32()), **blank}).to_batches()
            tail = rows.slice(max(0, len(rows) - WINDOW))
        if tail is not None:
            yield from edge(tail, task + 1)

    def across(rows: pa.Table) -> pa.Table:
        nodes, roots = _near(rows.sort_by([(n, "ascending") for n in names[:4]]), least)
        return pa.table({"a": nodes, "b": roots})

    ordered = keyed.repartitionByRange("label", "pass", "key", "id").sortWithinPartitions("label", "pass", "key", "id")
    found = cut_lineage(ordered.mapInArrow(links, "a long, b long, edge int, label long, pass int, key long, id long, vector array<float>"))
    edges = found.filter("edge IS NOT NULL").groupBy("edge").applyInArrow(across, "a long, b long")
    return found.filter("edge IS NULL").select("a", "b").union(edges)


def _block_pairs(members: DataFrame, block: int) -> DataFrame:
    """Each vector of a group once for every pair of blocks that its own block is in; ``first`` tells the pair's first block.

    Groups that fit in one block are bundled, so that small ones don't cost a call each.
    """
    bundles = max(1, members.count() // BUNDLE)
    large = members.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).filter("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    own = members.join(F.broadcast(large), "component", "left").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    bundle = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component"))
    return met.select(F.col("blocks").isNull().alias("whole"), bundle.alias("bundle"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      (F.col("own") <= F.col("other")).alias("first"), "component", "id", "vector")


def _joined(root: np.ndarray, linked: np.ndarray, rows: slice, columns: slice) -> np.ndarray:
    """``root``, the smallest place that each place reaches, after adding the links between two ranges of places."""
    while True:
        apart = linked & (root[rows, None] != root[columns])
        found = np.flatnonzero(apart.any(axis=1))
        if not len(found):
            return root
        nodes, least = local_roots(root[rows][found], root[columns][apart[found].argmax(axis=1)])
        moved = np.arange(len(root))
        moved[nodes] = least
        root = moved[root]


def _links(pairs: DataFrame, threshold: float) -> DataFrame:
    """Columns id, root and n: for each vector with links in a pair of blocks, the smallest id reached there and their number."""

    def compare(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by([("first", "descending"), ("id", "ascending")]).combine_chunks()
        ids = pair["id"].to_numpy()
        vectors = pair["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        group = pair["component"].to_numpy()
        same = pair["low"][0] == pair["high"][0]
        middle = int(np.count_nonzero(pair["first"].to_numpy()))
        counts, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i in range(0, middle, TILE):
            rows = slice(i, min(i + TILE, middle))
            for j in range(i if same else middle, len(ids), TILE):
                columns = slice(j, j + TILE)
                linked = (vectors[rows] @ vectors[columns].T >= threshold) & (group[rows, None] == group[columns])
                if same and i == j:
                    np.fill_diagonal(linked, False)
                if linked.any():
                    counts[rows] += linked.sum(axis=1)
                    if not same or i != j:
                        counts[columns] += linked.sum(axis=0)
                    root = _joined(root, linked, rows, columns)
        own = np.flatnonzero(counts)
        return pa.table({"id": ids[own], "root": ids[root[own]], "n": counts[own]})

    return pairs.groupBy("whole", "bundle", "low", "high").applyInArrow(compare, "id long, root long, n long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", missed: float = MISSED, block: int = BLOCK) -> DataFrame:
    """One row per row of ``vectors``: the id, n_links, component_id (smallest id of its group) and kept."""
    ready = vectors.filter(_usable(vector_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    rows = ready.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padding = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", padding)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = cut_lineage(rows.select("id", "row.label", F.col("row.vector").alias("vector")).withColumn("vector", _unit("vector")))

    near = _window_links(_pass_keys(rows.join(_planned(rows, threshold, missed), "label")), threshold - SLACK)
    groups = connected_components(near).withColumnRenamed("node", "id")
    members = cut_lineage(rows.join(groups, "id").select("component", "id", "vector"))
    links = cut_lineage(_links(_block_pairs(members, max(1, block // longest)), threshold))
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    found = connected_components(links.select("id", "root")).join(counts, F.col("node") == F.col("id")).select("node", "component", "n_links")
    own = F.col(id_col).cast("long")
    component = F.coalesce("component", own)
    joined = vectors.select(id_col).join(found, own == F.col("node"), "left")
    return joined.select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == own, F.lit(True)).alias("kept"))
