"""Counting the words that fit what a round shows, without a row for each pair of them.

The words of one length are sorted by the letters at up to three places, so that those with a
mask's letters at its places lie together.  If the mask shows more letters, it is compared with these
few words.  If not, they all fit, and may be very many: they are kept as sets of bits, one bit for each
word, and counted 64 at a time.  Rounds that show the same are counted once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that a task sorts at a time, and the groups that the patterns of one length are dealt into.
BLOCK_WORDS = 1 << 22
PARTS = 16
# Pairs of a pattern and a word that a task compares at a time.
PAIRS = 1 << 20
# From so many words on, they are sorted by the letters at two places, and at three.
MANY_WORDS = 1 << 12, 1 << 16
# Three letters, of 5 bits each, have so many values.
KEYS = 1 << 15
# Orders of the words that are kept for the next masks.
KEPT_ORDERS = 32
COUNTS = "mask string, miss_bits long, n_pattern long, n_candidates long, letter_counts array<long>"
# Letters, of 5 bits each, that one number holds.
PACKED = 12
Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


def letter_codes(text: str, n: int) -> np.ndarray:
    """``n`` texts of one length, given one after another, as rows of codes: 1 to 26 for A to Z, 0 for all else."""
    chars = np.frombuffer((text or " " * n).encode("utf-32-le"), "<u4").reshape(n, -1)
    return np.where((chars >= 65) & (chars <= 90), chars - 64, 0).astype("u1")


def packed_codes(codes: np.ndarray) -> np.ndarray:
    """Rows of codes as few whole numbers."""
    columns = codes.T.astype("i8")
    starts = range(0, len(columns), PACKED)
    return np.stack([sum(column << 5 * i for i, column in enumerate(columns[s : s + PACKED])) for s in starts])


def key_of(columns: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """The letters at three places as one number."""
    a, b, c = (columns[p].astype("u2") for p in places)
    return a << 10 | b << 5 | c


def no_counts(n: int) -> Counts:
    return np.zeros(n, "i8"), np.zeros(n, "i8"), np.zeros((n, 26), "i8")


class Lookup(NamedTuple):
    """Masks, and for each the words that have its letters at some places: ``sizes`` words that end at ``ends`` in ``order``."""

    rows: np.ndarray
    order: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray
    all_fit: bool  # the masks show no other letters


class WordSets:
    """Upper-case words of one length."""

    def __init__(self, codes: np.ndarray):
        self.columns = np.ascontiguousarray(codes.T)
        self.packed = packed_codes(codes)
        self.bits = np.zeros(len(codes), "i4")
        for column in self.columns:
            self.bits |= np.array([0, *(1 << i for i in range(26))], "i4")[column]
        # How many words have a letter at a place.
        self.size = np.stack([np.bincount(column, minlength=27) for column in self.columns])
        self.sorted_by = lru_cache(KEPT_ORDERS)(self.sort_by)

    def sort_by(self, *places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words in order of their letters at three places, and where those with the same letters end and how many they are."""
        key = key_of(self.columns, places)
        sizes = np.bincount(key, minlength=KEYS)
        return np.argsort(key, kind="stable").astype("i4"), np.cumsum(sizes), sizes

    def looked_up(self, masks: np.ndarray) -> Iterator[Lookup]:
        """The words that each mask (a row of codes) is to be compared with, for some masks at a time."""
        n_shown = np.count_nonzero(masks, axis=1)
        rare = np.where(masks > 0, self.size[np.arange(masks.shape[1]), masks], np.iinfo("i8").max)
        # The places of the rarest letters: as many as it takes to leave few words.  If there are fewer than three, the last one is named again.
        n_places = 1 + sum(len(self.bits) > n for n in MANY_WORDS)
        nth = np.minimum(np.arange(3), np.clip(n_shown, 1, n_places)[:, None] - 1)
        places = np.sort(np.take_along_axis(np.argsort(rare, axis=1, kind="stable"), nth, axis=1), axis=1)
        kinds, kind = np.unique(np.column_stack([np.minimum(n_shown, n_places), places]), axis=0, return_inverse=True)
        for (n, *at), rows in zip(kinds.tolist(), np.split(np.argsort(kind, kind="stable"), np.cumsum(np.bincount(kind))[:-1])):
            if n == 0:
                every = np.full(len(rows), len(self.bits))
                yield Lookup(rows, np.arange(len(self.bits)), every, every, True)
                continue
            asked, (order, ends, sizes) = key_of(masks[rows].T, at), self.sorted_by(*at)
            yield Lookup(rows, order, ends[asked], sizes[asked], n < n_places)

    def count(self, masks: np.ndarray, missed: np.ndarray) -> Counts:
        """For each mask with its set of missed letters, three counts.

        These are the words that fit the mask, those of them without a missed letter, and how many of these hold each letter.
        """
        n_pattern, n_candidates, letters = no_counts(len(masks))
        for found in self.looked_up(masks):
            rows = found.rows
            if not found.all_fit:
                n_pattern[rows], n_candidates[rows], letters[rows] = self.compare(masks[rows], missed[rows], found)
                continue
            holding = letter_sets(self.bits[found.order])
            for end in np.unique(found.ends[found.sizes > 0]):
                same = (found.ends == end) & (found.sizes > 0)
                start = end - found.sizes[same][0]
                n_pattern[rows[same]] = end - start
                n_candidates[rows[same]], letters[rows[same]] = count_letters(holding, start, end, missed[rows[same]])
        return n_pattern, n_candidates, letters

    def fitting(self, masks: np.ndarray, found: Lookup) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """The words that fit the masks of a lookup, for those from ``start`` to ``end`` at a time.

        They come as pairs of a mask's number and a word's place in the order of the lookup.
        """
        cared, shown = packed_codes(np.where(masks > 0, 31, 0)), packed_codes(masks)
        packed = () if found.all_fit else self.packed[:, found.order]
        cuts = np.flatnonzero(np.diff(np.cumsum(found.sizes) // PAIRS)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(masks)]):
            n = found.sizes[start:end]
            row = np.repeat(np.arange(start, end), n)
            word = np.arange(len(row)) + np.repeat(found.ends[start:end] - np.cumsum(n), n)
            for own, m, p in zip(packed, cared, shown):
                fits = own[word] & m[row] == p[row]
                row, word = row[fits], word[fits]
            yield start, end, row, word

    def compare(self, masks: np.ndarray, missed: np.ndarray, found: Lookup) -> Counts:
        """The counts of the masks of a lookup."""
        n_pattern, n_candidates, letters = no_counts(len(masks))
        bits = self.bits[found.order]
        for start, end, row, word in self.fitting(masks, found):
            n_pattern[start:end] = np.bincount(row - start, minlength=end - start)
            left = bits[word] & missed[row] == 0
            row, held = row[left] - start, bits[word[left]]
            n_candidates[start:end] = np.bincount(row, minlength=end - start)
            for i in range(26):
                letters[start:end, i] = np.bincount(row[held & 1 << i != 0], minlength=end - start)
        return n_pattern, n_candidates, letters


def letter_sets(words: np.ndarray) -> np.ndarray:
    """For each letter, which of the words hold it, one bit for each word."""
    sets = np.zeros((26, -(-len(words) // 64) * 8), "u1")
    for i in range(26):
        sets[i, : -(-len(words) // 8)] = np.packbits(words & 1 << i != 0)
    return sets.view("u8")


def count_letters(holding: np.ndarray, start: int, end: int, missed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set of missed letters: the words from ``start`` to ``end`` without any of them, and how many of these hold each letter."""
    first, last = start // 64, -(-end // 64)
    own = np.zeros((last - first) * 64, bool)
    own[start - first * 64 : end - first * 64] = True
    own, holding = np.packbits(own).view("u8"), holding[:, first:last]
    n_words, letters = np.zeros(len(missed), "i8"), np.zeros((len(missed), 26), "i8")
    for row, bits in enumerate(missed.tolist()):
        left = own & ~np.bitwise_or.reduce(holding[[i for i in range(26) if bits >> i & 1]], axis=0)
        n_words[row] = np.bitwise_count(left).sum()
        letters[row] = np.bitwise_count(holding & left).sum(1)
    return n_words, letters


def count_group(patterns: pa.Table, words: pa.Table) -> pa.Table:
    """Counts for some patterns of one length over all words of it, one block of them after another."""
    masks, missed = patterns["mask"].to_pylist(), patterns["miss_bits"].to_numpy()
    totals = no_counts(len(masks))
    for block in words.to_pylist() if masks else ():
        sets = WordSets(letter_codes(block["text"], block["n_words"]))
        for total, found in zip(totals, sets.count(letter_codes("".join(masks), len(masks)), missed)):
            total += found
    *numbers, letters = totals
    lists = pa.ListArray.from_arrays(np.arange(len(masks) + 1, dtype="i4") * 26, letters.ravel())
    columns = [patterns["mask"].combine_chunks(), patterns["miss_bits"].combine_chunks(), *map(pa.array, numbers), lists]
    return pa.table(columns, [c.split(" ")[0] for c in COUNTS.split(", ")])


def words_by_length(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The words (``word_id``, ``uword``, ``len``) of each length as one text with their ids, or several if they are very many."""
    n_blocks = max(1, -(-words.count() // block_words))
    block = F.pmod(F.xxhash64("word_id"), F.lit(n_blocks)).alias("block")
    listed = words.filter("uword IS NOT NULL").groupBy("len", block).agg(F.collect_list(F.struct("uword", "word_id")).alias("w"))
    return listed.select("len", F.size("w").alias("n_words"), F.array_join("w.uword", "").alias("text"), F.col("w.word_id").alias("word_ids"))


def with_words(
    patterns: DataFrame, blocks: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str, text: str = "mask", together: Sequence[str] = ()
) -> DataFrame:
    """What ``work`` makes of some patterns and all words as long as their ``text``.

    Patterns with the same values in the columns ``together`` (all, if none are given) go to the same task.
    """
    asked = patterns.withColumn("len", F.length(text))
    asked = asked.withColumn("part", F.pmod(F.xxhash64(*(together or patterns.columns)), F.lit(PARTS)).cast("int"))
    shared = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return asked.groupBy("len", "part").cogroup(shared.groupBy("len", "part")).applyInArrow(work, schema)


def count_fitting(patterns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each distinct (mask, miss_bits) that some word fits, with its counts.

    ``n_pattern`` words fit the mask, ``n_candidates`` of them hold no missed letter, and
    ``letter_counts[i]`` of these hold letter i (A = 0).  ``blocks`` are from ``words_by_length``.
    """
    asked = patterns.select("mask", "miss_bits").distinct()
    return with_words(asked, blocks.drop("word_ids"), count_group, COUNTS).filter("n_pattern > 0")
