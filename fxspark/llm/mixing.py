"""Mixing sources to target weights by weighted sampling in epochs.

Sources get word budgets in proportion to their weights; a budget stops at ``max_epochs`` times its source's size, and
the excess is shared among the other sources.  A budget first takes complete epochs of its source.  What remains is
filled by Efraimidis-Spirakis sampling: each document draws an exponential key divided by its quality weight, and the
smallest keys are taken until their running sum of words reaches the budget.  The document at the cut gives its first
words, so each source meets its budget to the word.

Keys come from hashes of the ids and texts, so reruns agree.  Running sums are taken over key ranges first and inside a range
second; no task holds a whole source.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from fxspark.llm.frames import cut_lineage, packed

#: Words of a source that one key range holds on average.
RANGE_WORDS = 200_000


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words of each text, parted by ASCII white space; 0 for null."""
    return pd.Series([len(t.encode("utf-8", "surrogatepass").split()) if t else 0 for t in texts], dtype="int64")


_NOT_LETTERS = {c: None for c in range(33, 127) if not chr(c).isalpha()}


@F.pandas_udf(DoubleType())
def letter_share(texts: pd.Series) -> pd.Series:
    """Share of a text's characters that are neither ASCII symbols nor digits, from 0.5 to 1: a plain quality weight."""
    return pd.Series([max(0.5, len(t.translate(_NOT_LETTERS)) / len(t)) if t else 0.5 for t in texts], dtype="float64")


def source_targets(sizes: DataFrame, total_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Budget of each source: columns source, source_size, weight in; target added.

    The budgets are ``min(max_epochs * size, level * weight)`` with the level at which they add up to ``total_share``
    of all words.  Sources reach their limit in the order of limit / weight, so running sums in that order give the level.
    """
    everything = Window.partitionBy()
    limit = max_epochs * F.col("source_size")
    order = Window.partitionBy().orderBy(limit / F.col("weight"), "source")
    ranked = sizes.withColumns(
        {
            "_limit": limit,
            "_total": total_share * F.sum("source_size").over(everything),
            "_full": F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "_weight": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        }
    )
    level = (F.col("_total") - F.col("_full")) / F.col("_weight")
    # The first source that does not fill up fixes the level; if all fill up, there is none.
    fits = F.when(level * F.col("weight") <= F.col("_limit"), level)
    common = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.coalesce(F.least("_limit", common * F.col("weight")), F.col("_limit"))
    return ranked.select(*sizes.columns, target.alias("target"))


def mix(docs: DataFrame, weights: Column, quality: Column | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", total_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Words that the mix takes of every row of ``docs``.

    ``weights`` is computed over one row per source with its 0-based ``position`` by code point, null last.  ``quality``
    gives each document's sampling weight, above 0 (default: its letter share).
    Columns: the id, text_hash, size, source, source_size, target, taken.  Equal rows are sampled one by one.
    """
    noise = F.xxhash64(F.col(id_col), F.col(text_col))
    measured = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
        (letter_share(text_col) if quality is None else quality).alias("quality"),
        noise.alias("text_hash"),
    )
    measured = cut_lineage(measured)
    per_source = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("quality").alias("mean_quality"))
    position = (F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1).alias("position")
    budgets = source_targets(per_source.select("*", position).withColumn("weight", weights.cast("double")), total_share, max_epochs)
    budgets = budgets.select(F.col("source").alias("_source"), "source_size", "mean_quality", "target")
    rows = measured.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    uniform = (F.pmod(F.xxhash64("text_hash", F.lit(7)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / F.col("quality")
    ranges = F.greatest(F.lit(1), F.ceil(F.col("source_size") / RANGE_WORDS))
    part = F.floor((1 - F.exp(-key * F.col("mean_quality"))) * ranges)
    keyed = rows.withColumn("key", key).withColumn("part", part)
    sums = keyed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    placed = keyed.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    inside = Window.partitionBy("source", "part").orderBy("key", "id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part_taken = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    taken = (epochs * F.col("size") + part_taken).cast("long")
    return placed.select(F.col("id").alias(id_col), "text_hash", "size", "source", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: Column, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Documents stay whole: the one at a source's cut is in if the mix takes half of its words or more.  Documents without
    words add nothing to a budget and are left out.
    """
    taken = mix(docs, weights, id_col=id_col, text_col=text_col, source_col=source_col).filter("size > 0")
    copies = taken.select(F.struct(F.col(id_col).alias("id"), F.col("text_hash").alias("hash")).alias("taken_key"), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    # Equal rows share their hash: their copies are added up and given to one of them.
    copies = copies.groupBy("taken_key").agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0")
    # One key column, which is never null itself, serves both steps: whole rows are shuffled once.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("hash"))
    rows = packed(docs, key=key).dropDuplicates(["key"])
    joined = rows.join(copies, F.col("key") == F.col("taken_key"))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
