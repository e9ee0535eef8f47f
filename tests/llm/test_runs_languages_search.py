"""Periodic runs, languages and ranked search against plain versions of their definitions, on made-up texts."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordsift.llm import languages, lexical_search
from wordsift.llm.periodic_runs import collapse, longest_run, periodic_runs

DOCS = "doc_id long, text string, lang string, runs string, score string, rank int, query string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch with its smallest period, found by comparing word for word."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i + q < len(words) and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_text(rng: random.Random) -> str:
    words = rng.choices("abcdefghij"[: rng.choice([1, 2, 3, 10])], k=rng.choice([0, 1, 5, 6, 30, 90, 300]))
    for _ in range(rng.randrange(3)):
        if len(words) > 20:
            a, p, n = rng.randrange(len(words)), rng.randrange(1, 9), rng.randrange(60)
            words[a : a + n] = [words[a + i % p] if a + i % p < len(words) else "z" for i in range(n)]
    return " ".join(words)


def test_runs_equal_plain_search():
    rng = random.Random(2)
    for _ in range(150):
        texts = [periodic_text(rng) for _ in range(rng.randrange(9))]
        for text, found in zip(texts, collapse(texts).itertuples()):
            expected = plain_runs(text.split())
            assert list(zip(found.starts, found.lengths, found.periods)) == expected, text
            assert found.collapsed == without_repeats(text.split(), expected)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "a", "x " * 50_000, "b a b\t" * 9, "a b " * 3 + "a", "c d " * 4, "never twice the same"]
    rows = [(i % 8, t, None, "x", "y", 1, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], DOCS).withColumn("found", periodic_runs("text"))
    rows = docs.select("text", "found.*", longest_run("found.runs").alias("longest")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        expected = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(x) for x in r.runs] == expected
        assert r.collapsed == without_repeats(words, expected)
        assert (r.longest and tuple(r.longest)) == (min(expected, key=lambda x: (-x[1], x[0])) if expected else None)
    assert docs.limit(0).select("found.*").collect() == []


def in_language(rng: random.Random, syllables: list[str], n: int) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def many_languages():
    """Texts of three made-up languages that share most letters."""
    rng = random.Random(4)
    syllables = {"aa": ["the", "ing", "er", "on"], "bb": ["sch", "ung", "er", "en"], "cc": ["que", "eau", "en", "on"]}
    return [(i, in_language(rng, syllables[k], rng.randrange(5, 60)), k) for i, k in enumerate(["aa", "bb", "cc", "aa", "aa"] * 80)]


def test_languages_of_held_out_texts(spark, many_languages):
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 $ 34", "cc"), (None, "the ing " * 40_000, None), (3, *many_languages[3][1:])]
    docs = spark.createDataFrame([(*r, "x", "y", 1, None) for r in many_languages + odd], DOCS)
    found = languages.identify_languages(docs, F.when(F.col("doc_id") % 3 != 1, F.col("lang"))).collect()
    assert len(found) == docs.count()
    truth = {i: k for i, _, k in many_languages}
    judged = [r for r in found if r.doc_id in truth and r.doc_id % 3 == 1]
    assert sum(r.lang_pred == truth[r.doc_id] for r in judged) > 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in found)
    assert {(r.doc_id, r.lang_pred, r.score) for r in found if r.lang_pred == "und"} == {(i, "und", 0.0) for i in (900, 901, 902)}
    assert [r.lang_pred for r in found if r.doc_id is None] == ["aa"]


def test_language_weights_are_sparse_and_scores_are_calibrated(spark, many_languages):
    docs = spark.createDataFrame(many_languages, "doc_id long, text string, lang string")
    model, fitted = languages.learn_languages(docs, each=40)
    assert fitted.count().item() <= 3 * 80
    assert (model.weights == 0).mean() > 0.9
    logits = [(model.weights[:, b] @ model.values(b, c)).tolist() for b, c in languages.gram_counts([t for _, t, _ in many_languages])]
    scored = spark.createDataFrame([(x, k) for x, (_, _, k) in zip(logits, many_languages)], "logits array<float>, lang string")
    for r in languages.losses_by_temperature(scored, model.languages).collect()[::15]:
        loss = 0.0
        for x, (_, _, k) in zip(logits, many_languages):
            scaled = [(v - max(x)) / r.temperature for v in x]
            loss += math.log(sum(map(math.exp, scaled))) - scaled[model.languages.index(k)]
        assert r.loss == pytest.approx(loss, rel=1e-4, abs=1e-4)


def test_languages_without_labels_or_rows(spark, many_languages):
    docs = spark.createDataFrame(many_languages[:4], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in languages.identify_languages(docs, F.lit(None).cast("string")).collect()} == {"und"}
    assert {r.lang_pred for r in languages.identify_languages(docs, F.lit("aa")).collect()} == {"aa"}
    assert languages.identify_languages(docs.limit(0), F.col("lang")).collect() == []


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(TERM.findall((t or "").translate(CAPITALS)))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(TERM.findall((text or "").translate(CAPITALS)))
    found = set()
    for item, own in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            impacts = {t: 10**9 * c[t] // (1000 * c[t] + 20 * m) for t in own & c.keys()}
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * x for t, x in impacts.items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        found |= {(item, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(6)
    vocabulary = [in_language(rng, ["ka", "RO", "é", "2", "ß", "mi"], 1) for _ in range(400)]
    texts = [", ".join(rng.choices(vocabulary, k=int(rng.paretovariate(0.7)) % 400 + 1)) for _ in range(300)]
    texts += texts[:20] + texts[7:8] * 70 + [None, "", "?! -", "\U0001f600 x\x7fy", " ".join(rng.choices(vocabulary, k=60_000))]
    docs = [*enumerate(texts), (None, texts[7]), (3, texts[3])]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 30)))) for i in range(25)]
    items += [(90, texts[7]), (91, None), (92, "nothing like it"), (93, "..."), (None, texts[2]), (0, texts[5])]
    table = spark.createDataFrame([(i, t, None, "x", "y", 1, "z") for i, t in docs], DOCS).repartition(5)
    asked = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id int, text string, rank int")
    found = [tuple(r) for r in lexical_search.search(table, asked, k=12, block=20).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_search(docs, items, 12)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([("a", "one two"), ("b", None)], "doc_id string, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.search(docs, items).collect()] == [(1, 1, "a")]
    for d, i in ((docs.limit(0), items), (docs.where("text IS NULL"), items), (docs, items.limit(0))):
        assert lexical_search.search(d, i).collect() == []
