"""Draws of hidden words: right digests, and no row for each pair of round and word."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from wordsift.operators import  search


def test_prepared_lexicon_holds_only_what_jobs_read(spark):
    """Its columns are all computed for every word, whether a job reads them or not."""
    index = search.LexiconIndex(spark.createDataFrame([(1, "Cat")], "word_id long, word string"))
    assert index.words.columns == ["word_id", "word", "len", "uword", "bits"]
    assert [tuple(r) for r in index.words.collect()] == [(1, "Cat", 3, "CAT", 1 | 1 << 2 | 1 << 19)]
    index.release()
