"""Words that fit a round, counted by sets: right counts, and no row for each pair of round and word."""

from __future__ import annotations

import re

import numpy as np
import pytest

from wordsift.operators import fitting_words, search, state
from wordsift.operators.fitting_words import count_fitting, words_by_length

WORDS = ["cat", "Cot", "cut", "dog", "tic", "éta", "cat", "act", "door", "Dört", "to", "a"] + [f"b{a}{b}" for a in "aeiou" for b in "bcdfghjklmnprstvwxyz"]
GUESSES = [[], ["C"], ["T", "X"], ["O", "E", "D"], ["A", "B", "I"], ["Z", "C", "A", "T"]]


@pytest.fixture(scope="module")
def tables(spark):
    lexicon = spark.createDataFrame(list(enumerate(WORDS)), "word_id long, word string")
    rows = [(w, i, ("easy", "normal")[w % 2], w, g) for w in range(0, len(WORDS), 3) for i, g in enumerate(GUESSES)]
    rounds = spark.createDataFrame(
        rows + [(99, 0, "easy", None, [])], "player_id long, round_no long, level string, word_id long, guesses array<string>"
    )
    return rounds, state.derive_round_state(rounds, lexicon), lexicon


def test_counts_match_plain_search_in_one_or_many_blocks(spark, tables):
    _, states, lexicon = tables
    patterns = search.round_patterns(states)
    expected = {}
    for r in patterns.collect():
        fits = [w.upper() for w in WORDS if re.fullmatch(r.mask.replace("_", "."), w.upper())]
        left = [w for w in fits if not any(r.miss_bits >> i & 1 and chr(65 + i) in w for i in range(26))]
        expected[r.mask, r.miss_bits] = (len(fits), len(left), [sum(chr(65 + i) in w for w in left) for i in range(26)])
    for block_words in (1 << 20, 7):
        found = count_fitting(patterns, words_by_length(search.lexicon_features(lexicon), block_words)).collect()
        assert {(r.mask, r.miss_bits): (r.n_pattern, r.n_candidates, r.letter_counts) for r in found} == expected
        assert len(found) == len(expected)


@pytest.mark.parametrize("many", [(99999, 99999), (10, 99999), (10, 20)])
def test_words_sorted_by_one_two_or_three_places_give_the_same_counts(monkeypatch, many):
    monkeypatch.setattr(fitting_words, "MANY_WORDS", many)
    monkeypatch.setattr(fitting_words, "PAIRS", 50)
    words = [a + b + c + d for a in "BCÉ" for b in "AEI" for c in "BCD" for d in "AET"]
    asked = [(mask, missed) for mask in ("____", "B___", "_A_A", "CE_E", "_EDT", "BABE", "ZZZZ") for missed in ("", "C", "DI", "BCT")]
    bits = np.array([sum(1 << ord(c) - 65 for c in missed) for _, missed in asked])
    sets = fitting_words.WordSets(fitting_words.letter_codes("".join(words), len(words)))
    found = sets.count(fitting_words.letter_codes("".join(m for m, _ in asked), len(asked)), bits)
    for (mask, missed), n_pattern, n_candidates, letters in zip(asked, *found):
        fits = [w for w in words if re.fullmatch(mask.replace("_", "."), w)]
        left = [w for w in fits if not set(w) & set(missed)]
        assert (n_pattern, n_candidates) == (len(fits), len(left))
        assert letters.tolist() == [sum(chr(65 + i) in w for w in left) for i in range(26)]
