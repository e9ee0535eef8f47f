"""The corpus queries and the pipeline over a small folder of made-up tables with null ids, repeated rows and odd texts."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from wordsift.llm import queries

WORDS = "the of and river stone window garden quiet morning letter paper small green house under bridge".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Forty texts, three of them twice, one repeated row, null ids and texts, and an empty copy of the tables."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=40)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, texts[i]) for i in range(3)] + [(5, texts[5]), (None, texts[6])]
    rows += [(200, None), (201, ""), (202, "password=abcdef123456 " + " ".join(rng.choices(WORDS, k=30)))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    root = tmp_path_factory.mktemp("corpus")
    for name, frame in {"documents": docs, "labels": labels}.items():
        frame.write.parquet(f"{root}/full/{name}.parquet")
        frame.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


def test_queries_return_a_row_for_each_document(spark, folder):
    for query in (queries.secrets_found, queries.near_duplicate_groups, queries.document_token_counts):
        assert query(spark, f"{folder}/full").count() == 48
        assert query(spark, f"{folder}/empty").count() == 0
    secret = queries.secrets_found(spark, f"{folder}/full").where("doc_id = 202").first()
    assert (secret.n_assign, secret.n_access, secret.n_hex, secret.spans) == (1, 0, 0, "assign:0:21")
    assert secret.base_sha256 == hashlib.sha256(b"assign:0:21").hexdigest()


def test_pipeline_packs_one_row_of_each_group(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near-duplicates", "secrets", "mixing", "packing"]
    packed = [r.doc_id for r in corpus_pipeline.run(spark, f"{folder}/full").collect()]
    assert sorted(packed) == [*range(40), 200, 202]
