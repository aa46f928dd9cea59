"""Encode texts to SentencePiece ids by unigram Viterbi over a double-array trie, and decode ids to texts.

Decoding an encoded text gives exactly that text back, whatever characters it holds.  Null stays null in both directions;
an empty text has no ids.  Unpaired surrogates cannot occur in Spark strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from fxspark.llm.unigram import MARK, DoubleArrayTrie, Vocabulary, best_first_steps, join_parts, load_vocabulary, marked_parts, part_bytes, text_groups

#: Parts of texts whose ids a Python worker remembers.
REMEMBERED_PARTS = 100_000


class PieceEncoder:
    """Encoder and decoder of one vocabulary; remembers the ids of parts that it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.trie = DoubleArrayTrie(vocabulary.pieces)
        self.known: dict[str, bytes] = {}
        self.bytes_of = [b""] * (1 + int(max(vocabulary.ids.max(), vocabulary.byte_ids.max())))
        for number, piece in zip(vocabulary.ids.tolist(), vocabulary.pieces, strict=True):
            self.bytes_of[number] = piece.replace(MARK, " ").encode("utf-8", "surrogatepass")
        for byte, number in enumerate(vocabulary.byte_ids.tolist()):
            self.bytes_of[number] = bytes([byte])

    def _learn(self, parts: list[str]) -> None:
        text, starts = join_parts(parts)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        words = self.vocabulary
        best = np.full(len(text), -np.inf)
        best[starts] = 0.0
        last, width = np.zeros(len(text), dtype=np.int32), np.zeros(len(text), dtype=np.int32)
        for here, to, gain, number, size in best_first_steps(starts, lengths, *self.trie.matches(text), words):
            score = best[here] + gain
            better = score > best[to]
            to = to[better]
            best[to], last[to], width[to] = score[better], number[better], size
        last, width = last.tolist(), width.tolist()
        ids = words.ids.tolist()
        for part, start, size in zip(parts, starts.tolist(), lengths.tolist(), strict=True):
            found: list[int] = []
            end = start + size
            while end > start:
                if last[end] >= 0:
                    found.append(ids[last[end]])
                else:
                    found += [int(words.byte_ids[b]) for b in reversed(part_bytes(part[end - start - 1]))]
                end -= width[end]
            self.known[part] = np.array(found[::-1], dtype=np.int32).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray | None]:
        """Ids of each text; the texts of one call are segmented together."""
        cut = [None if t is None else marked_parts(t) for t in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        new = {p for parts in cut if parts for p in parts if p not in self.known}
        if new:
            self._learn(list(new))
        for parts in cut:
            yield None if parts is None else np.frombuffer(b"".join(map(self.known.__getitem__, parts)), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids: markers become spaces, byte pieces their characters, and the opening marker goes."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder for a model file, built on first use."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(load_vocabulary(model_file))
    return _encoders[model_file]


def encode_texts(docs: DataFrame, model_file: str, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and ``piece_ids``, the ids of its text.

    Rows leave a task group by group, so it never holds the ids of more than some 100,000 characters and one text.
    """
    rows = docs.select(*[F.col(c) for c in keep], F.col(text_col).alias("piece_ids"))
    schema = StructType([*rows.schema.fields[:-1], StructField("piece_ids", ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model_file)
        for batch in batches:
            done = 0
            for group in text_groups(t.as_py() for t in batch.column(len(keep))):
                found = list(coder.encode(group))
                part = batch.slice(done, len(group))
                ids = pa.array(found, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=part.schema.names)
                done += len(group)

    return rows.mapInArrow(encode, schema)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that an array of piece ids stands for."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        coder = encoder(model_file)
        return pd.Series([None if row is None else coder.decode(row.tolist()) for row in rows], dtype="object")

    return decode(ids)


def checked_groups(coder: PieceEncoder, texts: pa.Array) -> Iterator[pa.StructArray]:
    """Piece ids of ``texts`` and whether they decode to the same text, one array for each group of texts."""
    for group in text_groups(t.as_py() for t in texts):
        found = list(coder.encode(group))
        same = [ids is None or coder.decode(ids.tolist()) == source for source, ids in zip(group, found, strict=True)]
        yield pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(same, pa.bool_())], names=["piece_ids", "same_text"])


def encode_and_check(text: Column, model_file: str) -> Column:
    """Struct of the text's piece ids and whether decoding them gives the text back.

    Results leave a task group by group, as in ``encode_texts``.
    """

    @F.arrow_udf("piece_ids array<int>, same_text boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from checked_groups(encoder(model_file), batch)

    return encode(text)
