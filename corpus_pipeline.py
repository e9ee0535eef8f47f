"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a table that is
written as Parquet before the next one reads it, so a failed stage is repeated
from its input.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.llm.credentials import without_secrets, word_ranks
from wordsift.llm.mixing import mix_sources
from wordsift.llm.packing import pack_documents
from wordsift.llm.queries import SEQUENCE_TOKENS, byte_bpe, table
from wordsift.llm.simhash import keep_one_of_each
from wordsift.llm.token_counts import token_count
from wordsift.llm.toxicity import without_toxic
from wordsift.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language, learned from ``labels``."""
    return without_toxic(docs, table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest id."""
    return keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, the values of secrets replaced by a mark."""
    masked = docs.withColumn("text", without_secrets("text", ranks=word_ranks(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources repeated up to their weight in the mix."""
    return mix_sources(docs, token_count("text", byte_bpe())).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs, byte_bpe(), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in the shared scratch folder."""
    folder = scratch_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}-{name}")
        docs = spark.read.parquet(f"{folder}/{i}-{name}")
    return docs
