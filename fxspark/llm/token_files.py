"""Write documents as token ids into shard files, and read them back.

Documents are ordered by id over all shards.  Each file row is one block of whole documents: their ids, their numbers of
tokens and a wavelet matrix of the token ids.  Spark writes the files, so any store that Spark reaches can hold them and a
lost task is simply run again.

A null text counts as empty and yields its end token only.  Null document ids come first.  Equal rows are written each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.unigram import text_groups
from fxspark.llm.wavelet import WaveletMatrix

#: Tokens after which a block ends; its last document is always whole.
BLOCK_TOKENS = 500_000
#: Distinct words after which a Python worker starts to forget those it has not met since the last time.
REMEMBERED_WORDS = 300_000
_WORD_START, _LOOSE_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
_BLOCK = "shard int, block int, doc_ids array<long>, lengths array<int>, zeros array<int>, planes binary"


class _Remembered(dict):
    """Ids by word; a word of the generation before is taken over when it is used."""

    def __init__(self, earlier: dict[str, bytes]) -> None:
        super().__init__()
        self.earlier = earlier

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self.earlier[word]
        return found


class WordCachedTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer always starts a new word at a space before another visible character, so a text's ids are those of the
    parts between these spaces.  New parts are encoded together and told apart by the tokens that begin with a space.
    """

    def __init__(self, file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.known = _Remembered({})
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if " " not in w]
        ids = self._ids(["".join(f" {w}" for w in plain)])[0]
        starts = np.flatnonzero(self.opens_word[ids])
        if plain and len(starts) == len(plain):
            data, ends = ids.tobytes(), np.append(starts[1:], len(ids))
            self.known.update(zip(plain, [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], strict=True))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, [ids.tobytes() for ids in self._ids([f" {w}" for w in rest])], strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = _Remembered(dict(self.known))
        cut = [_WORD_START.split(t) if _LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        known, earlier = self.known, self.known.earlier
        new = [w for w in {w for _, *words in cut for w in words} if w not in known and w not in earlier]
        if new:
            self._learn(new)
        for first, (_, *words) in zip(self._ids([first for first, *_ in cut]), cut, strict=True):
            yield first.tobytes() + b"".join(map(known.__getitem__, words))


_tokenizers: dict[str, WordCachedTokenizer] = {}


def _tokenizer(file: str) -> WordCachedTokenizer:
    if file not in _tokenizers:
        _tokenizers[file] = WordCachedTokenizer(file)
    return _tokenizers[file]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the shards to the new folder ``path``."""
    end = np.array([end_id], dtype=np.uint32).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard = _tokenizer(tokenizer_file), TaskContext.get().partitionId()
        ids: list[int | None] = []
        data: list[bytes] = []
        size = number = 0

        def block() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(data), dtype=np.uint32))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([ids], pa.list_(pa.int64())),
                    pa.array([[len(d) // 4 for d in data]], pa.list_(pa.int32())),
                    pa.array([matrix.zeros], pa.list_(pa.int32())),
                    pa.array([matrix.to_bytes()], pa.binary()),
                ],
                names=["shard", "block", "doc_ids", "lengths", "zeros", "planes"],
            )

        for batch in batches:
            groups = text_groups(text.as_py() or "" for text in batch.column(1))
            encoded = chain.from_iterable(map(coder.encode, groups))
            for doc, found in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids.append(doc)
                data.append(found + end)
                size += len(data[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    ids, data, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    ordered.sortWithinPartitions("id", "text").mapInArrow(blocks, _BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shard files: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32 and shard."""
    files = spark.read.schema(_BLOCK).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = WaveletMatrix.from_bytes(int(ends[-1]), row["zeros"], row["planes"]).ids()
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(sums, pa.int64()),
                        pa.array(np.full(n, row["shard"]), pa.int32()),
                        pa.array(np.full(n, row["block"]), pa.int32()),
                    ],
                    names=["doc_id", "inside", "n_tokens", "ids_crc32", "shard", "block"],
                )

    rows = files.mapInArrow(unpack, "doc_id long, inside long, n_tokens long, ids_crc32 long, shard int, block int")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    blocks = files.select("shard", "block", size.alias("size"))
    earlier = (Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("size").alias("size"))
    base = shards.select("shard", F.coalesce(F.sum("size").over(Window.partitionBy().orderBy("shard").rowsBetween(*earlier)), F.lit(0)).alias("base"))
    inner = F.coalesce(F.sum("size").over(Window.partitionBy("shard").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    offsets = blocks.select("shard", "block", inner.alias("offset")).join(base, "shard")
    start = F.col("base") + F.col("offset") + F.col("inside")
    return rows.join(offsets, ["shard", "block"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32", "shard")


def open_block(row) -> WaveletMatrix:
    """The wavelet matrix of one row of the shard files, for reading, counting and finding single tokens."""
    return WaveletMatrix.from_bytes(sum(row["lengths"]), row["zeros"], bytes(row["planes"]))
