"""Ranked lexical search of a stated set of items in all documents, exact, with blocks that can be skipped.

Scores are sums over an item's terms of the term's rarity times a saturating count of its occurrences in the document, damped
for long documents.  All of it is integer arithmetic, so scores don't depend on the order of summation.

Documents are split into shards, and every shard holds its own posting lists:

* The documents in a term's list are ordered by a random projection of their weights, which puts similar ones side by side, and
  cut into blocks.  A block's summary is the largest weight that any of its documents has in each coordinate.
* An item's sum over a summary is a bound for all documents of the block.  Only a block whose bound falls short of the score
  needed is skipped; the others are scored in full.
* An item needs only some of its terms' lists: documents with none but the most common terms can't reach the score needed.

The score needed comes from a hashed sample of the documents: its k-th best score is one that the whole table reaches too.  It
speeds up the search and has no influence on the result.

A term is a run of ASCII letters and digits and of characters beyond ASCII, with A to Z in lower case.  Null and empty texts have
no terms and are never found.  Repeated documents are ranked one by one.  Texts of items that share an id form one item; equal rows of
items count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from fxspark.llm.frames import written

#: Most characters of items that one pass over the documents looks for; more items take more passes.
PASS_CHARS = 4_000_000
#: Postings of a shard that one task holds at a time, and cells of its largest table of weights.
SHARD_POSTINGS, TABLE_CELLS = 1_000_000, 4_000_000
BLOCK_DOCS = 16
#: One document in so many is sampled for the score needed.
SAMPLED = 64
_DIRECTIONS = 24
_UPPER = bytes(range(65, 91))
_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
_TERMS = bytes.maketrans(_BREAKS + _UPPER, b" " * len(_BREAKS) + _UPPER.lower())


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


@dataclass
class Items:
    """Items of one pass: ids, numbered terms, and each item's distinct terms with how often it repeats them."""

    ids: list
    numbers: dict[bytes, int]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[object, list[str]]]) -> Items:
        items = cls([], {}, [], [])
        for item_id, texts in rows:
            words = [word for text in texts for word in terms_of(text)]
            found, counts = np.unique(np.array([items.numbers.setdefault(w, len(items.numbers)) for w in words], dtype=np.int64), return_counts=True)
            items.ids.append(item_id)
            items.terms.append(found)
            items.repeats.append(counts)
        return items


@dataclass
class Weights:
    """What a document's counts are worth, given all documents: term rarities and the length scale."""

    rarity: np.ndarray
    documents: int
    all_terms: int

    @classmethod
    def of(cls, holders: np.ndarray, documents: int, all_terms: int) -> Weights:
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders]
        return cls(np.array(rarity, dtype=np.int64), documents, all_terms)

    def of_counts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Weight of each posting; ``lengths`` are the terms of its whole document."""
        damping = 75 + (25 * lengths * self.documents) // max(1, self.all_terms)
        return self.rarity[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * damping))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several runs, one run after the other."""
    return np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())


class Shard:
    """Posting lists of some documents, and their search."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int):
        self.starts, self.sizes = starts[:-1], np.diff(starts)
        self.terms, self.weights = terms, weights
        directions = np.random.default_rng(7).choice(np.array([-1.0, 1.0], dtype=np.float32), (n_terms, _DIRECTIONS))
        side = np.zeros((len(self.sizes), _DIRECTIONS), dtype=np.float32)
        filled = np.flatnonzero(self.sizes)
        if len(filled):
            for k in range(_DIRECTIONS):
                side[filled, k] = np.add.reduceat(directions[terms, k] * weights, self.starts[filled])
        similar = (side > 0) @ (1 << np.arange(_DIRECTIONS)[::-1])
        order = np.lexsort((np.repeat(similar, self.sizes), terms))
        self.listed = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self.holders = np.bincount(terms, minlength=n_terms)
        self.lists = np.append(0, np.cumsum(self.holders))
        self.most = np.zeros(n_terms, dtype=np.int64)
        held = np.flatnonzero(self.holders)
        if len(held):
            self.most[held] = np.maximum.reduceat(weights[order], self.lists[held])
        self.column = np.full(n_terms, -1)

    def lists_needed(self, terms: np.ndarray, repeats: np.ndarray, needed: int) -> np.ndarray:
        """The item's terms without which no document reaches the score needed; the longest lists are spared first."""
        order = np.argsort(-self.holders[terms], kind="stable")
        reach = np.cumsum(self.most[terms[order]] * repeats[order])
        rest = terms[order[np.searchsorted(reach, needed) :]]
        return rest[self.holders[rest] > 0]

    def search(self, items: Items, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All documents that reach each item's score: item, document and score."""
        wanted: dict[int, list[int]] = {}
        for i, (terms, repeats) in enumerate(zip(items.terms, items.repeats, strict=True)):
            for term in self.lists_needed(terms, repeats, needed[i]).tolist():
                wanted.setdefault(term, []).append(i)
        found = [(np.empty(0, dtype=np.int64),) * 3]
        for term, askers in wanted.items():
            coordinates = np.unique(np.concatenate([items.terms[i] for i in askers]))
            self.column[coordinates] = np.arange(len(coordinates))
            docs = self.listed[self.lists[term] : self.lists[term + 1]]
            step = max(1, TABLE_CELLS // len(coordinates) // BLOCK_DOCS) * BLOCK_DOCS
            for at in range(0, len(docs), step):
                found += self._search_blocks(docs[at : at + step], len(coordinates), askers, items, needed)
            self.column[coordinates] = -1
        item, doc, score = (np.concatenate(parts) for parts in zip(*found, strict=True))
        _, first = np.unique(item * len(self.sizes) + doc, return_index=True)
        return item[first], doc[first], score[first]

    def _search_blocks(self, docs: np.ndarray, width: int, askers: list[int], items: Items, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        postings = _spans(self.starts[docs], self.sizes[docs])
        columns = self.column[self.terms[postings]]
        known = columns >= 0
        table = np.zeros((len(docs), width), dtype=np.int64)
        table[np.repeat(np.arange(len(docs)), self.sizes[docs])[known], columns[known]] = self.weights[postings[known]]
        summaries = np.maximum.reduceat(table, np.arange(0, len(docs), BLOCK_DOCS), axis=0)
        for i in askers:
            own = self.column[items.terms[i]]
            open_blocks = summaries[:, own] @ items.repeats[i] >= needed[i]
            rows = np.flatnonzero(np.repeat(open_blocks, BLOCK_DOCS)[: len(docs)])
            scores = table[np.ix_(rows, own)] @ items.repeats[i]
            good = scores >= needed[i]
            yield np.full(good.sum(), i), docs[rows[good]], scores[good]


def _best(item: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best rows of each item, equal scores by ascending id."""
    order = np.lexsort((ids, -score, item))
    firsts = np.flatnonzero(np.append(True, np.diff(item[order]) != 0)) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(firsts, np.diff(np.append(firsts, len(order))))
    return order[rank < k]


def count_terms(docs: DataFrame, numbers: dict[bytes, int], text: str, doc_id: str) -> DataFrame:
    """Per document its number of terms, and how often it holds each of the numbered ones."""
    lists = ArrayType(IntegerType(), False)
    schema = StructType([StructField("doc_id", LongType()), StructField("length", LongType()), StructField("terms", lists), StructField("counts", lists)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for value in batch.column(1):
                words = terms_of(value.as_py())
                found = np.fromiter(map(numbers.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                own, times = np.unique(found[found >= 0], return_counts=True)
                lengths.append(len(words))
                ends.append(ends[-1] + len(own))
                terms.append(own)
                counts.append(times.astype(np.int32))
            held = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x or [np.empty(0, np.int32)]), pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *held], names=schema.names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(count, schema)


def _search(counted: DataFrame, items: Items, weights: Weights, needed: np.ndarray, k: int) -> DataFrame:
    """Each item's ``k`` best documents among those that reach the score needed: ``item, doc_id, score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = needed.copy()
        for shard in _shards(batches):
            ids, lengths, sizes, terms, counts = shard
            weight = weights.of_counts(terms, counts, np.repeat(lengths, sizes))
            item, doc, score = Shard(np.append(0, np.cumsum(sizes)), terms, weight, len(items.numbers)).search(items, floor)
            best = _best(item, score, ids[doc], k)
            item, doc, score = item[best], doc[best], score[best]
            full = np.flatnonzero(np.bincount(item, minlength=len(floor)) == k)
            lowest = np.full(len(floor), np.iinfo(np.int64).max)
            np.minimum.at(lowest, item, score)
            floor[full] = np.maximum(floor[full], lowest[full])
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids[doc], pa.int64()), pa.array(score, pa.int64())], names=["item", "doc_id", "score"])

    found = counted.mapInArrow(search, "item int, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Batches joined or cut to shards of bounded size: ids, lengths, postings per document, terms and counts."""
    held, size = [], 0

    def joined() -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(parts) for parts in zip(*held, strict=True))

    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            batch = whole.slice(at, 2000)
            sizes = np.diff(batch.column(2).offsets.to_numpy()).astype(np.int64)
            flat = [batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3)]
            held.append((batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(), sizes, *flat))
            size += int(sizes.sum())
            if size >= SHARD_POSTINGS:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Each item's ``k`` best documents with a score above 0: item id, ``rank`` from 1, document id and ``score``."""
    spark = docs.sparkSession
    texts = items.select(F.col(item_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    passes = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    results = None
    for number in range(passes):
        part = texts.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number)
        rows = part.groupBy("id").agg(F.sort_array(F.collect_list("text")).alias("texts")).orderBy("id").collect()
        asked = Items.of([(row["id"], row["texts"]) for row in rows])
        counted = written(count_terms(docs.dropna(subset=[doc_id]), asked.numbers, text, doc_id), "term-counts")
        documents, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        holders = np.zeros(len(asked.numbers), dtype=np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = Weights.of(holders, documents, all_terms)
        needed = np.ones(len(asked.ids), dtype=np.int64)
        sample = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
        for row in _search(sample, asked, weights, needed, k).where(F.col("rank") == k).collect():
            needed[row["item"]] = row["score"]
        names = spark.createDataFrame(list(enumerate(asked.ids)), StructType([StructField("item", IntegerType()), StructField(item_id, items.schema[item_id].dataType)]))
        found = _search(counted, asked, weights, needed, k).join(F.broadcast(names), "item").select(item_id, "rank", F.col("doc_id").alias(doc_id), "score")
        results = found if results is None else results.unionByName(found)
    return results
