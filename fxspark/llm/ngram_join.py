"""Jaccard join of documents on word shingles, with token-combination prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold.  All shingles have one global
order: those of a single document first, then rare ones, frequent ones last.  Similar sets then share a shingle among the
first few of either set.

* A shingle that no other document has is no signature.  A document with many of them has no signature at all.
* A rare shingle in that prefix is a signature by itself.
* A frequent shingle would bring together far too many documents.  For these the prefix is extended until similar sets
  share several shingles in it, and pairs of frequent shingles are the signatures.  Pairs are formed within hash classes
  only, one class fewer than the shared shingles, so that one class must hold two of them; the number of pairs thus grows
  in proportion to the text.

Documents that share a signature are candidates.  Documents with equal word sequences are one node.  Links are verified
first between each document of a signature's list and two of them, one of which has the fewest rare shingles: among near
copies that is the one closest to their common source, so these links already settle large groups.

After that only documents that are still in different groups are compared.  Lists of rare shingles are short, and all such
pairs in them are.  Lists of frequent pairs can be of any length, as when many documents repeat one passage.  But two
documents that meet in these alone have no rare shingle in common, so they share at most their frequent ones, and these are
too few for most of them: each document meets only those of a size that its frequent shingles allow.  The groups are
therefore exactly those of all links, although the links inside a group are never all listed.

A sketch with one parity bit for each hash cell bounds the difference of two sets from below, which rules most candidates
out without error; the whole sets of the others are compared.

Sets are compared by 64-bit hashes of their shingles.  Shingle frequencies are counted over all documents in cells, whose
number grows with the documents up to a bound; collisions there change the order only, not the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fxspark.llm.components import connected_components
from fxspark.llm.frames import cut_lineage, frugal_steps, packed, written

#: Frequency cells: 2 to a power between these; they are counted in blocks of 65,536.
LEAST_CELL_BITS, MOST_CELL_BITS = 20, 28
#: Documents with a shingle from which it counts as frequent, above twice the mean of all cells.
FREQUENT = 20
#: Hashes that a task holds before it passes them on.
HELD = 200_000
#: Sizes in one band differ by less than this factor.
BAND = 1.02
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _MIX[1]
    h = (h ^ (h >> np.uint64(27))) * _MIX[2]
    return h ^ (h >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def sequence_hash(words: list[bytes]) -> int:
    return int.from_bytes(blake2b(b" ".join(words), digest_size=8).digest(), "big", signed=True)


def shingles(found: list[bytes], words: int) -> np.ndarray:
    """Distinct shingle hashes of a sequence of words, in ascending order.

    A sequence shorter than a shingle counts as one; an empty one has none.
    """
    h = np.fromiter(map(xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    if not len(h):
        return h
    width = min(words, len(h))
    mixed = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = _scramble(mixed + h[k : k + len(mixed)] + _MIX[0])
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def parity_sketch(h: np.ndarray) -> bytes:
    """For each of two to four times as many cells as the set has hashes, whether it holds an odd number of them."""
    cells = 8 << max(0, (len(h) // 4).bit_length())
    return np.packbits(np.bincount((h & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of hashes in only one of two sets, from their sketches."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _needed(size: int, percent: int) -> int:
    """Least overlap of a set of this size with any similar set."""
    return -(-percent * size // 100)


def signatures(h: np.ndarray, frequent: np.ndarray, percent: int, alone: np.ndarray | None = None) -> np.ndarray:
    """Signatures of one set, of which two similar sets share at least one; an empty set has none.

    Rare shingles are even signatures, combinations odd ones.  Similar sets that share no even one have no rare shingle in common.

    A set too small to be similar to a different one has a single signature, made of all its hashes.  Texts that repeat a
    phrase a different number of times have such equal sets.

    ``frequent`` marks the frequent hashes, ``alone`` those that no other set has.  Similar sets differ in size by less than
    a factor of two, so their numbers of hash classes, powers of two, differ by one step at most; the longer prefix allows for that.
    """
    size, one = len(h), np.uint64(1)
    if not size:
        return h
    single = 0 if alone is None else int(alone.sum())
    spare = size - _needed(size, percent)
    if single > spare:
        return h[:0]
    if 100 * size < percent * (size + 1):
        return _scramble(_scramble(h).sum(keepdims=True)) | one
    classes = 1 << max(0, (size // 32).bit_length() - 1)
    rare, common = h[~frequent if alone is None else ~frequent & ~alone] & ~one, h[frequent]
    extended = spare + 2 * classes + 1 - single
    if len(rare) >= extended:
        return rare[: spare + 1 - single]
    common = common[: extended - len(rare)]
    if len(common) < classes + 1:
        return rare
    kind = common & np.uint64(classes - 1)
    common = common[np.argsort(kind, kind="stable")]
    kind = common & np.uint64(classes - 1)
    pairs = []
    for step in range(1, len(common)):
        same = kind[step:] == kind[:-step]
        if not same.any():
            break
        pairs.append(_scramble(common[:-step][same] * _MIX[1] + common[step:][same]) | one)
    return np.concatenate([rare, *pairs])


def _node_sets(texts: DataFrame, words: int) -> DataFrame:
    """Every different word sequence once: columns node, n_shingles, sketch and hashes.

    Texts are moved to find equal ones, since they take less room than their hashes.
    """

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new: dict[int, int] = {}
            for place, text in enumerate(batch.column(0)):
                node = sequence_hash(split_words(text.as_py()))
                if node not in seen:
                    seen.add(node)
                    new[node] = place
            yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.int64()), batch.column(0).take(pa.array(list(new.values()), pa.int64()))], names=["node", "text"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def batch() -> pa.RecordBatch:
            sets = [h for _, h in held]
            columns = [pa.array([n for n, _ in held], pa.int64()), pa.array([len(h) for h in sets], pa.int64()), pa.array(map(parity_sketch, sets), pa.binary()), pa.array([h.tobytes() for h in sets], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["node", "n_shingles", "sketch", "hashes"])

        for part in batches:
            for node, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                if node not in seen:
                    seen.add(node)
                    held.append((node, shingles(split_words(text.as_py()), words)))
                    size += len(held[-1][1]) + 1
                if size > HELD:
                    yield batch()
                    held, size = [], 0
        if held:
            yield batch()

    spread = texts.mapInArrow(different, "node long, text string").repartition("node")
    return _written(spread.mapInArrow(rows, "node long, n_shingles long, sketch binary, hashes binary"))


def _hashes(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in column)


class _Cells:
    """A bounded number of cells for hashes, and bits for each of them."""

    def __init__(self, keys: int) -> None:
        self.bits = min(MOST_CELL_BITS, max(LEAST_CELL_BITS, keys.bit_length()))
        self.maps: np.ndarray | None = None

    def pack(self, keys: np.ndarray) -> pa.RecordBatch:
        """The cells of the keys by block: the block's number, and 16-bit cell numbers as bytes."""
        cells = np.sort(keys >> np.uint64(64 - self.bits))
        blocks, starts = np.unique(cells >> np.uint64(16), return_index=True)
        data = (cells & np.uint64(0xFFFF)).astype(np.uint16)
        return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array([d.tobytes() for d in np.split(data, starts[1:])], pa.binary())], names=["block", "cells"])

    def fill(self, packed: DataFrame, wanted: Callable[[np.ndarray], list[np.ndarray]]) -> _Cells:
        """Set the bits.  ``wanted`` turns a block's counts into its bits, one array for each map.

        A task adds up one block after the other in a fixed array.
        """

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, counts = -1, np.zeros(1 << 16, dtype=np.int64)

            def done() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(wanted(counts), axis=1).tobytes()])], names=["block", "bits"])

            for batch in batches:
                for block, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    if block != current:
                        if current >= 0:
                            yield done()
                        current = block
                        counts[:] = 0
                    counts += np.bincount(np.frombuffer(cells, dtype=np.uint16), minlength=1 << 16)
            if current >= 0:
                yield done()

        maps = np.zeros((len(wanted(np.zeros(1))), 1 << (self.bits - 16), (1 << 16) // 8), dtype=np.uint8)
        spread = packed.repartition("block").sortWithinPartitions("block")
        for row in spread.mapInArrow(count, "block int, bits binary").collect():
            maps[:, row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8).reshape(len(maps), -1)
        self.maps = maps.reshape(len(maps), -1)
        return self

    def has(self, keys: np.ndarray, number: int = 0) -> np.ndarray:
        """Whether the cells of the keys are set in one of the maps."""
        cells = keys >> np.uint64(64 - self.bits)
        return (self.maps[number][cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7)).astype(np.uint8))) & 1 != 0


def _frequencies(sets: DataFrame) -> _Cells:
    """Cells of frequent shingles, and cells with one shingle of one set."""
    found = _Cells(int(sets.agg(F.sum("n_shingles")).first()[0] or 0))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for h in _hashes(batch.column(0)):
                held.append(h)
                size += len(h)
                if size > 5 * HELD:
                    yield found.pack(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield found.pack(np.concatenate(held))

    return found.fill(sets.select("hashes").mapInArrow(cells, "block int, cells binary"), lambda counts: [counts >= FREQUENT + 2 * counts.mean(), counts == 1])


def _signature_rows(sets: DataFrame, percent: int) -> DataFrame:
    """Columns signature, node, rank, size and most.

    ``rank`` is lower the fewer rare shingles a set has.  ``most`` is the greatest size of a similar set that shares frequent shingles only.
    """
    shared = sets.sparkSession.sparkContext.broadcast(_frequencies(sets))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, int, int, int, int]] = []
        size = 0

        def batch() -> pa.RecordBatch:
            counts = [len(f[0]) for f in held]
            others = [pa.array(np.repeat(np.array([f[k] for f in held], dtype=np.int64), counts)) for k in range(1, 5)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[0] for f in held]).view(np.int64)), *others], names=["signature", "node", "rank", "size", "most"])

        for part in batches:
            for node, h in zip(part.column(0).to_pylist(), _hashes(part.column(1)), strict=True):
                frequent = shared.value.has(h)
                found = signatures(h, frequent, percent, shared.value.has(h, 1))
                if len(found):
                    common = int(frequent.sum())
                    rank = 1000 * (len(h) - common) // len(h) << 40 | node & (1 << 40) - 1
                    held.append((found, node, rank, len(h), (100 + percent) * common // percent - len(h)))
                    size += len(found)
                if size > HELD:
                    yield batch()
                    held, size = [], 0
        if held:
            yield batch()

    return sets.select("node", "hashes").mapInArrow(rows, "signature long, node long, rank long, size long, most long")


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared work folder."""
    return written(df, "ngram-join")


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) whose sizes and sketches allow similar sets."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, x, y = batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4).to_pylist()
            keep = [(100 + percent) * least_difference(p, q) <= (100 - percent) * n for n, p, q in zip(sizes, x, y, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("node").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("y"))
    sized = pairs.distinct().join(first, "a").join(second, "b").filter(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
    return sized.select("a", "b", F.col("n") + F.col("m"), "x", "y").mapInArrow(bound, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (a, b) in ``pairs``, given in either order, whose sets are similar."""
    first, second = pairs.columns
    pairs = cut_lineage(_possible(pairs.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")), sets, percent))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = _Cells(16 * needed.count())

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield wanted.pack(_scramble(batch.column(0).to_numpy().view(np.uint64)))

    shared = sets.sparkSession.sparkContext.broadcast(wanted.fill(needed.mapInArrow(cells, "block int, cells binary"), lambda counts: [counts > 0]))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.has(_scramble(batch.column(0).to_numpy().view(np.uint64)))))

    # Only sets that are compared are moved.
    found = sets.select("node", "hashes").mapInArrow(chosen, "node long, hashes binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_hashes(batch.column(2)), _hashes(batch.column(3)), strict=True):
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = pairs.join(found.select(F.col("node").alias("a"), F.col("hashes").alias("x")), "a")
    both = left.join(found.select(F.col("node").alias("b"), F.col("hashes").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _band(size: Column) -> Column:
    return F.floor(F.log(size.cast("double")) / math.log(BAND)).cast("int")


def _apart(rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (node, other) that share a signature, can be similar and are in different groups."""
    placed = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("signature", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("signature").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    placed = cut_lineage(placed.join(main.drop("groups"), "signature"))
    few = placed.filter("component <> main").select("signature", "main", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "most")])

    # Lists of rare shingles are short.
    rare = few.filter("signature % 2 = 0").join(placed.drop("main"), "signature").filter("component <> other_component")

    # A document meets others of the sizes that its frequent shingles allow: those outside its list's largest group there, and that
    # group once, however many lists they share.
    low, high = F.ceil(percent * F.col("other_size") / 100), F.least(F.floor(100 * F.col("other_size") / percent), "other_most")
    wide = few.filter("signature % 2 <> 0").withColumns({"low": low, "high": high}).filter("low <= high")
    wide = wide.withColumn("band", F.explode(F.sequence(_band(F.col("low")), _band(F.col("high")))))
    fits = "size BETWEEN low AND high AND other_size <= most"
    members = placed.filter("signature % 2 <> 0").select("component", "node", "size", "most").distinct().withColumn("band", _band(F.col("size")))
    largest = wide.drop("signature", "other_component").distinct().join(members.withColumnRenamed("component", "main"), ["main", "band"]).filter(fits)
    lists = placed.filter("signature % 2 <> 0 AND component <> main").drop("main").withColumn("band", _band(F.col("size")))
    others = wide.join(lists, ["signature", "band"]).filter(fits).filter("component < other_component")
    pairs = [df.select("node", F.col("other_node").alias("other")) for df in (rare, largest, others)]
    return pairs[0].union(pairs[1]).union(pairs[2])


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Columns id, node, n_shingles and group for every row of ``docs``; equal groups are linked."""
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sequence_hash(split_words(text.as_py())) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "node"])

    with frugal_steps(docs.sparkSession):
        members = _written(docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(identify, "id long, node long"))
        sets = _node_sets(docs.select(text_col), words)
        rows = _written(_signature_rows(sets, percent))
        several = F.min("node") != F.max("node")
        ends = rows.groupBy("signature").agg(F.min_by("node", "rank").alias("low"), F.max("node").alias("high"), several.alias("several"))
        rows = _written(rows.drop("rank").join(ends.filter("several").drop("several"), "signature"))

        stars = rows.select("node", F.explode(F.array("low", "high")).alias("end")).filter("node <> end")
        links = cut_lineage(_verified(stars, sets, percent))
        more = _verified(_apart(rows.drop("low", "high"), connected_components(links), percent), sets, percent)
        groups = connected_components(links.union(more))

    placed = sets.select("node", "n_shingles").join(groups, "node", "left").select("node", "n_shingles", F.coalesce("component", "node").alias("group"))
    return members.join(placed, "node").select("id", "node", "n_shingles", "group")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: the id, n_shingles and component_id, the smallest id reachable by links.

    Null and empty texts have no shingles and link with nothing, also not with each other.  ``percent`` is the least
    similarity in hundredths, 70 at least.
    """
    placed = _grouped(docs, id_col, text_col, words, percent)
    least = placed.filter("n_shingles > 0").groupBy("group").agg(F.min("id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id"))
    return placed.join(least, "group", "left").select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, with all their columns.

    Documents without words all stay.  So do rows that share both id and words with the one that stays.
    """
    placed = cut_lineage(_grouped(docs, id_col, text_col, words, percent).filter("n_shingles > 0"))
    best = placed.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "node")).alias("best"))
    others = placed.join(best, "group").filter(~(F.col("id").eqNullSafe(F.col("best.id")) & (F.col("node") == F.col("best.node"))))
    others = others.select(F.col("id").alias("other_id"), F.col("node").alias("other_node")).distinct()

    @F.pandas_udf("long")
    def node(texts: pd.Series) -> pd.Series:
        return pd.Series([sequence_hash(split_words(t)) for t in texts], dtype="int64")

    rows = packed(docs, id=F.col(id_col).cast("long"), node=node(text_col))
    same = F.col("id").eqNullSafe(F.col("other_id")) & (F.col("node") == F.col("other_node"))
    return rows.join(others, same, "left_anti").select("row.*")
