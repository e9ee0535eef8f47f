"""Token counts of whole texts, however long.

A huge text is encoded in overlapping chunks.  A chunk's own start and end may
cut a word, so two neighbours are spliced at a word start that both of them
found: from there on the ids depend only on what follows.  Where the overlap
holds no such place (one unbroken run of characters), it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordsift.llm.frames import slices
from wordsift.llm.word_tokens import WordTokens, word_tokens

CHUNK_CHARS = 100_000
OVERLAP_CHARS = 200


def word_starts(text: str, start: int, end: int, tokens: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """Where words of ``text[start:end]`` start, and how many of the chunk's tokens stand before each.

    The chunk's own start comes first and its end last; the places between
    are word starts of the whole text too.
    """
    chunk = text[start:end]
    words, ids = next(tokens.parts([chunk]))
    spaces = 1 if len(words) > 1 and sum(map(len, words)) < len(chunk) else 0
    ends = np.cumsum([len(w) + spaces for w in words]) - spaces
    return np.concatenate([[start], start + ends]), np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])


def count_in_chunks(text: str, tokens: WordTokens, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, equal to that of encoding it at once."""
    total, start, end = 0, 0, min(chunk, len(text))
    places, before = word_starts(text, start, end, tokens)
    while end < len(text):
        back = overlap
        while True:
            left = max(start, end - back)
            right = min(len(text), left + max(chunk, 2 * back))
            next_places, next_before = word_starts(text, left, right, tokens)
            shared, mine, theirs = np.intersect1d(places[1:-1], next_places[1:-1], return_indices=True)
            if len(shared):
                total += int(before[1 + mine[0]] - next_before[1 + theirs[0]])
                break
            if left == start:  # read again from the same place, further on: nothing needs splicing
                break
            back *= 2
        start, end, places, before = left, right, next_places, next_before
    return total + int(before[-1])


def token_count(text: str | Column, tokenizer_json: str, chunk: int = CHUNK_CHARS) -> Column:
    """The number of tokens of a text column; a null text counts as empty (0)."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = word_tokens(tokenizer_json)
        for texts in batches:
            texts = texts.fillna("").tolist()
            counts: list[int] = []
            for a, b in slices(texts):
                short = iter([len(ids) // 4 for ids in tokens.ids([t for t in texts[a:b] if len(t) <= chunk])])
                counts += [next(short) if len(t) <= chunk else count_in_chunks(t, tokens, chunk) for t in texts[a:b]]
            yield pd.Series(counts, dtype="int64")

    return count(text)
