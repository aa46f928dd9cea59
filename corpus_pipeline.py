"""Training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before kept, with all their columns, and is written as Parquet before the next
one reads it.  The last stage returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.exact_dedup import keep_one_copy
from fxspark.llm.mixing import mixed_documents
from fxspark.llm.ngram_join import keep_one_of_each_group
from fxspark.llm.pieces import encode_texts
from fxspark.llm.queries import TOXIC, read_table, source_weights, tokenizer_file, toxicity_chain
from fxspark.llm.toxicity import without_category
from fxspark.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain does not flag as toxic."""
    return without_category(docs, toxicity_chain(docs, read_table(spark, tables_dir, "labels")), TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose sets of 5-word shingles are at least 80% alike."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs, source_weights())


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id", "source"])
    return ids.withColumn("n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
