"""One query per text operator, over the tables of a folder: ``query(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.chat import render_views
from fxspark.llm.embedding_dedup import near_duplicate_vectors
from fxspark.llm.exact_dedup import exact_duplicates
from fxspark.llm.language import predict_language, train_languages
from fxspark.llm.lexical_search import rank_documents
from fxspark.llm.mixing import mix
from fxspark.llm.ngram_join import near_duplicate_groups
from fxspark.llm.pieces import encode_and_check
from fxspark.llm.quality import quality_score, train_quality
from fxspark.llm.token_counts import token_count
from fxspark.llm.token_files import read_tokens, write_token_files
from fxspark.llm.toxicity import Chain, is_toxic, toxicity_scores, train_toxicity
from fxspark.session import new_work_dir

#: Category that makes a document unfit, and the one predicted before it.
TOXIC, JUNK = "toxic", "junk"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file; the environment variable TOKENIZER_DIR names their folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each speaker, with the characters to learn from."""
    return render_views(read_table(spark, tables_dir, "conversations"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").filter(~held_out)
    model = train_quality(docs.select("doc_id", "text").join(labels, "doc_id"), "text", "quality")
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = read_table(spark, tables_dir, "documents").select("doc_id", encode_and_check(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "coded.*").withColumn("n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)))


def source_weights() -> Column:
    """Weight of a source by its position: 3, 1 and 2 in turn."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("position") % 3 + 1).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document; sources weigh 3, 1 and 2 in turn."""
    return mix(read_table(spark, tables_dir, "documents"), source_weights()).drop("text_hash")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and report per document what the files hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    model = tokenizer_file("piece_bpe_32k.model")
    return read_table(spark, tables_dir, "documents").select("doc_id", token_count(F.col("text"), model).alias("n_tokens"))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain of the labelled categories: junk first, then toxic."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias(JUNK), F.col(TOXIC).alias(TOXIC))
    return train_toxicity(docs.select("doc_id", "text").join(marks, "doc_id"), "text", [JUNK, TOXIC])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each category for every document, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity_chain(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", "text", toxicity_scores(chain, F.col("text")).alias("scores"))
    return scored.select("doc_id", F.col("scores")[0].alias(f"{JUNK}_score"), F.col("scores")[1].alias(f"{TOXIC}_score"), is_toxic(chain, F.col("scores"), F.col("text"), TOXIC).alias("is_toxic"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85% alike."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_languages(docs.filter(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), predict_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
