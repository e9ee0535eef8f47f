"""Decisive letter sets against a brute-force count over small lexicons."""

from __future__ import annotations

from itertools import combinations

import pytest

from wordsift.operators import combinations as C

ALPHA = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TEN = ["lime", "mime", "dime", "dome", "lamp", "kiwi", "fig", "yam", "mango", "melon"]


def brute(words, k, max_left):
    by_len = {}
    for w in words:
        by_len.setdefault(len(w), []).append(set(w.upper()))
    out = {}
    for combo in combinations(ALPHA, k):
        s = set(combo)
        for n, sets in by_len.items():
            left = sum(1 for letters in sets if not (letters & s))
            if left <= max_left:
                out[(*combo, n)] = left
    return out


def lex(spark, words):
    return spark.createDataFrame(list(enumerate(words)), "word_id BIGINT, word STRING")


def test_ten_word_counts(spark):
    got = C.winning_sets(lex(spark, TEN), 5, 1).groupBy("len", "n_left").count().collect()
    counts = {(r.len, r.n_left): r["count"] for r in got}
    assert counts == {(3, 0): 13986, (3, 1): 36290, (4, 0): 8136, (4, 1): 18236, (5, 0): 36710, (5, 1): 17442}


@pytest.mark.parametrize("k,max_left", [(2, 1), (3, 0), (3, 2)])
def test_matches_brute_force(spark, k, max_left):
    # Made-up words: a repeated word, mixed case, a non-ASCII letter, a one-word length.
    words = TEN + ["Lime", "lime", "crème", "abcdefghijklmnop", "zz", "qq"]
    got = {
        (*[r[f"l{j + 1}"] for j in range(k)], r.len): r.n_left
        for r in C.winning_sets(lex(spark, words), k, max_left).collect()
    }
    assert got == brute(words, k, max_left)


def test_min_decisive_set_size(spark):
    words = TEN + ["zz", "qq", "abcdefghijklmnop"]
    got = {r.len: (r.k_min, r.n_sets) for r in C.min_decisive_set_size(lex(spark, words), 5, 1).collect()}
    expected = {}
    for n in {len(w) for w in words}:
        sets = [set(w.upper()) for w in words if len(w) == n]
        for k in range(0, 6):
            good = sum(1 for combo in combinations(ALPHA, k) if sum(1 for s in sets if not (s & set(combo))) <= 1)
            if good:
                expected[n] = (k, good)
                break
        else:
            expected[n] = (None, None)
    assert got == expected
