"""Exact deduplication through an extendible-hash index kept on shared files.

Texts count as equal when they are identical without ASCII white space.  Each task first folds the copies that it
reads, so a text with a billion copies reaches its bucket as one entry for each few megabytes of text.  The directory starts with one bucket
and doubles while a bucket holds more bytes of text than its capacity; a doubled directory looks at one more bit of the
key.  An owner task writes each bucket's entries to the index in key order.  Entries whose keys collide are chained:
their texts are compared byte by byte, and each different text gets its own place in the chain.

A null text counts as empty.  Repeated rows (equal id and text) are members like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.llm.frames import packed
from fxspark.session import new_work_dir

#: Bytes of text that a bucket takes before the directory doubles.
BUCKET_BYTES = 8 << 20
#: Bytes of text that a task folds at a time.
FOLDED_BYTES = 4 << 20
#: Texts with more than this share of all rows are looked up by broadcast; there are fewer than 10,000.
_HOT_SHARE = 0.0001
#: Bits that the directory can grow to; its size on the driver is bounded by 2 to this power.
MAX_DEPTH = 18
_SPACE = b" \t\n\v\f\r"


def _normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(None, _SPACE)


def _key(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def _cell(key: int) -> int:
    return (key & 0xFFFFFFFFFFFFFFFF) >> (64 - MAX_DEPTH)


def fold_copies(docs: DataFrame, id_col: str, text_col: str, directory: np.ndarray) -> DataFrame:
    """One entry per distinct text of each few megabytes read: its bucket, key, bytes, best document and number of rows."""
    shared = docs.sparkSession.sparkContext.broadcast(directory)

    def entries(best: dict[bytes, list]) -> pa.RecordBatch:
        digests = [sha256(k).digest() for k in best]
        return pa.RecordBatch.from_pydict(
            {
                "bucket": pa.array([shared.value[_cell(_key(d))] for d in digests], pa.int32()),
                "key": pa.array([_key(d) for d in digests], pa.int64()),
                "sha": pa.array(digests, pa.binary()),
                "content": pa.array(list(best), pa.binary()),
                "rows": pa.array([e[0] for e in best.values()], pa.int64()),
                "shortness": pa.array([e[1][0] for e in best.values()], pa.int64()),
                "best_id": pa.array([e[1][2] for e in best.values()], pa.int64()),
            }
        )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list] = {}
        size = 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                content, rank = _normalised(text), (-len(text), doc is None, doc)
                entry = best.get(content)
                if entry is None:
                    best[content] = [1, rank]
                    size += len(content)
                else:
                    entry[0] += 1
                    entry[1] = min(entry[1], rank)
                if size > FOLDED_BYTES:
                    yield entries(best)
                    best, size = {}, 0
        yield entries(best)

    schema = "bucket int, key long, sha binary, content binary, rows long, shortness long, best_id long"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(fold, schema)


def grow_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every key prefix, by splitting buckets over ``capacity``.

    ``sizes`` has the bytes under each prefix of the greatest depth.  A split looks at one more bit, which doubles the directory when the
    bucket already used all of its bits.
    """
    max_depth = len(sizes).bit_length() - 1
    total = np.concatenate([[0], np.cumsum(sizes)])
    buckets = np.zeros(len(sizes), dtype=np.int32)
    waiting, number = [(0, 0)], 0
    while waiting:
        depth, prefix = waiting.pop()
        width = 1 << (max_depth - depth)
        start = prefix * width
        if depth < max_depth and total[start + width] - total[start] > capacity:
            waiting += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
        else:
            buckets[start : start + width] = number
            number += 1
    return buckets


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The index of all distinct texts, written to shared files and read back.

    Columns: bucket, key, place (in the chain of equal keys), sha, content, rows, keep_id (the document with the longest
    original text, then the smallest id; null ids last) and keep_length (code points of that text).
    """
    spark = docs.sparkSession
    measured = _text_sizes(docs, text_col).toPandas()
    sizes = np.zeros(1 << MAX_DEPTH, dtype=np.int64)
    sizes[measured["cell"].to_numpy()] = measured["bytes"].to_numpy()
    directory = grow_directory(sizes, bucket_bytes)
    owned = fold_copies(docs, id_col, text_col, directory).repartition(int(directory[-1]) + 1, "bucket")
    best = F.min(F.struct("shortness", F.col("best_id").isNull().alias("no_id"), "best_id"))
    texts = owned.groupBy("bucket", "key", "sha", "content").agg(F.sum("rows").alias("rows"), best.alias("best"))
    path = new_work_dir(spark, "exact-index")
    place = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("sha", "content"))
    kept = (F.col("best.best_id").alias("keep_id"), (-F.col("best.shortness")).alias("keep_length"))
    texts.select("bucket", "key", place.alias("place"), "sha", "content", "rows", *kept).write.parquet(path)
    return spark.read.parquet(path)


def _content(text_col: str) -> Column:
    """The text without ASCII white space."""
    return F.translate(F.coalesce(F.col(text_col), F.lit("")), _SPACE.decode(), "")


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(_content(text_col), 256))


def _text_sizes(docs: DataFrame, text_col: str) -> DataFrame:
    """Bytes of distinct text under each key prefix."""
    sizes = docs.select(_digest(text_col).alias("sha"), F.octet_length(_content(text_col)).cast("long").alias("bytes")).groupBy("sha").agg(F.max("bytes").alias("bytes"))
    prefix = F.conv(F.substring(F.hex("sha"), 1, 5), 16, 10).cast("int")
    return sizes.groupBy(F.shiftright(prefix, 20 - MAX_DEPTH).alias("cell")).agg(F.sum("bytes").alias("bytes"))


def _look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Each row with the entry ``found`` of its ``sha``.  The copies of a text that many rows share don't meet in one task."""
    index = index.select("sha", F.struct("keep_id", "keep_length", "rows").alias("entry"))
    hot = F.col("entry.rows") > (index.agg(F.sum("entry.rows")).first()[0] or 0) * _HOT_SHARE
    marked = rows.join(F.broadcast(index.where(hot).withColumnRenamed("entry", "hot_entry")), "sha", "left")
    spread = F.unhex(F.sha2(F.coalesce(F.col("id").cast("string"), F.lit("")), 256))
    marked = marked.withColumn("key", F.when(F.col("hot_entry").isNull(), F.col("sha")).otherwise(spread))
    rest = index.where(~hot).select(F.col("sha").alias("key"), "entry")
    return marked.join(rest, "key", "left").select(*rows.columns, F.coalesce("hot_entry", "entry").alias("found"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, the document that stays for its text.

    Columns: the id, keep_id, group_size, kept and text_sha256 (of the text without white space).  Of equal rows one is
    kept.  Other columns of ``docs`` are not carried along.
    """
    length = F.char_length(F.coalesce(text_col, F.lit("")))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), length.alias("length"), _digest(text_col).alias("sha"))
    rows = _look_up(rows, build_index(docs, id_col, text_col)).select("id", "length", "sha", "found.*")
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))
    # Only rows that could stay need a rank; the others of a large group are spread by their id.
    spread = F.when(same, F.lit(-1)).otherwise(F.pmod(F.xxhash64("id"), F.lit(1 << 20)))
    first = F.row_number().over(Window.partitionBy("sha", spread).orderBy("id")) == 1
    return rows.select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("rows").alias("group_size"),
        (same & first).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    keys = ["id", "sha", "length"]
    name = F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit(""))
    rows = packed(docs, id=name, sha=_digest(text_col), length=F.char_length(F.coalesce(text_col, F.lit(""))).cast("long"))
    stays = build_index(docs, id_col, text_col).select(F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("id"), "sha", F.col("keep_length").alias("length"))
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("length"))
    return rows.join(stays, keys, "left_semi").withColumn("first", first).filter("first = 1").select("row.*")
