"""The corpus operators applied to the tables of a folder, whole tables and whole texts.

Every function takes a session and a folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.llm import credentials, fingerprints, hosts, languages, lexical_search, main_text, mixing, packing, quality, simhash, toxicity
from wordsift.llm.token_counts import token_count
from wordsift.llm.word_tokens import read_tokenizer
from wordsift.session import saved

SEQUENCE_TOKENS = 1024
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def byte_bpe() -> str:
    """The tokenizer file that the environment variable ``TOKENIZER_DIR`` leads to."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents keep to the usual ranges of their language and source."""
    return quality.judge_quality(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; a fifth is held out."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    sample = toxicity.labelled_sample(docs, labels)
    net = toxicity.fit(sample)
    scored = saved(docs.select("doc_id", "lang", held_out.alias("held_out"), toxicity.toxicity_logit("text", net).alias("logit")))
    toxicity.set_thresholds(net, toxicity.score_counts(scored, labels, sample))
    score = toxicity.score_of(F.col("logit"), net)
    rejected = toxicity.is_toxic(F.col("logit"), F.col("lang"), net)
    return scored.select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), rejected.alias("rejected")
    )


def joined(spans: str, known: str) -> str:
    """SQL for ``kind:start:end`` of the spans that fulfil ``known``, comma-joined."""
    return f"array_join(transform(filter({spans}, s -> {known}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: how many of each kind, and where."""
    docs = table(spark, sf_dir, "documents")
    docs = docs.select("doc_id", credentials.secret_spans("text", ranks=credentials.word_ranks(docs)).alias("found"))
    counts = [F.expr(f"CAST(size(filter(found, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in credentials.KINDS]
    return docs.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(joined("found", "s.kind <> 'guess'")), 256).alias("base_sha256"),
        F.expr(joined("found", "true")).alias("spans"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = table(spark, sf_dir, "pages").select("page_id", "url", main_text.main_text_of("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Additive fingerprints of every document and of its edited text, and how alike neighbours are."""
    return fingerprints.compare_with_next(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), byte_bpe(), capacity=SEQUENCE_TOKENS)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are read how often, and in what order, to mix the sources more evenly."""
    docs = table(spark, sf_dir, "documents")
    return mixing.mix_sources(docs, token_count("text", byte_bpe())).select("doc_id", "source", "mix_copy", "mix_order")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its host's links."""
    return hosts.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact token counts of every document, and whether it exceeds one training sequence."""
    docs = table(spark, sf_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, token_count("text", byte_bpe()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; a third is held out."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = languages.identify_languages(docs, F.when(~held_out, F.col("lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=50)
