"""Stretches of words that repeat with a period, such as boilerplate pasted over and over.

The words are compressed into a grammar by recompression: in turn, blocks of one
repeated symbol and pairs of symbols from two halves of the alphabet become
symbols of the next level.  Equal stretches are compressed alike but for their
edges, so that a walk up and down the levels tells how far two places agree,
in one step a level.

A stretch of at least four periods ``q`` holds a multiple ``g`` of ``2 * q`` from
which ``q`` words equal those ``q`` further on.  So it is enough to look at
these grid points for each period, and to extend from those where a few words
agree.  A batch of texts is one row of word numbers, with a number of its own
after each text that no stretch can cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordsift.llm.frames import slices

FOUND = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


@dataclass
class Level:
    """The symbols of one level; ``parent`` is the place in the next level, ``first`` and ``last`` the places in the one before."""

    symbols: np.ndarray
    of_pairs: bool = False
    first: np.ndarray | None = None
    last: np.ndarray | None = None
    parent: np.ndarray | None = None


def pair_heads(symbols: np.ndarray, level: int) -> np.ndarray:
    """Which symbols start a pair: those of one half of the alphabet that one of the other half follows."""
    while True:
        half = (symbols.astype("u8") + np.uint64(1)) * np.uint64((0x9E3779B97F4A7C15 * (2 * level + 1)) % 2**64) >> np.uint64(63) == 1
        rising, falling = ~half[:-1] & half[1:], half[:-1] & ~half[1:]
        heads = rising if rising.sum() >= falling.sum() else falling
        if heads.any():
            return heads
        level += 1


def recompress(words: np.ndarray) -> list[Level]:
    """The levels of the grammar for a row of numbers, down to a single symbol."""
    levels = [Level(words)]
    while len(levels[-1].symbols) > 1:
        below = levels[-1]
        symbols, of_pairs = below.symbols, len(levels) % 2 == 0
        starts = np.ones(len(symbols), bool)
        starts[1:] = ~pair_heads(symbols, len(levels)) if of_pairs else symbols[1:] != symbols[:-1]
        first = np.flatnonzero(starts)
        last = np.r_[first[1:], len(symbols)] - 1
        # Blocks are told apart by their length, pairs by their second symbol.
        rest = np.where(last > first, symbols[last] + 1, 0) if of_pairs else last - first
        below.parent = np.cumsum(starts) - 1
        levels.append(Level(pd.factorize(symbols[first] * (int(rest.max()) + 1) + rest)[0], of_pairs, first, last))
    return levels


def agreement(levels: list[Level], x: np.ndarray, y: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from places ``x`` on equal those from ``y`` on (``back``: up to and with both places, leftwards).

    Every x differs from its y, and the row ends, on the side walked to, with a number that occurs once.
    """
    way = -1 if back else 1
    begun, x, y, who = x, x.copy(), y.copy(), np.arange(len(x))
    parted: list[tuple[np.ndarray, ...]] = []
    for below, above in zip(levels, levels[1:]):
        near, far = (above.last, above.first) if back else (above.first, above.last)
        px, py = below.parent[x], below.parent[y]
        inside = (near[px] != x) | (near[py] != y)
        same = below.symbols[x] == below.symbols[y]
        rest_x, rest_y = np.abs(far[px] - x) + 1, np.abs(far[py] - y) + 1
        step = np.where(inside & same, np.minimum(rest_x, rest_y), 0) * way
        x, y = x + step, y + step
        part = inside & ~(same & (rest_x == rest_y))
        parted.append((x[part], y[part], who[part]))
        who, x, y = who[~part], below.parent[x[~part]], below.parent[y[~part]]
    for below, above, (px, py, pwho) in zip(levels[-2::-1], levels[:0:-1], parted[::-1]):
        near, far = (above.last, above.first) if back else (above.first, above.last)
        size = np.minimum(np.abs(far[x] - near[x]), np.abs(far[y] - near[y])) + 1
        x, y = near[x], near[y]
        step = np.where(below.symbols[x] == below.symbols[y], 1 if above.of_pairs else size, 0) * way
        x, y, who = np.r_[x + step, px], np.r_[y + step, py], np.r_[who, pwho]
    met = np.empty(len(begun), "int64")
    met[who] = np.abs(x - begun[who])
    return met


def grid_points(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from which a stretch of four periods or more, of at most ``longest`` words, may extend."""
    places, periods = [np.zeros(0, "int64")], [np.zeros(0, "int64")]
    for q in range(1, longest // 4 + 1):
        later = words[q :: 2 * q]
        at = np.flatnonzero(words[: len(words) - q : 2 * q] == later) * (2 * q)
        at = at[at + 2 * q <= len(words)]
        for k in (q - 1, q // 2):
            at = at[words[at + k] == words[at + k + q]]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), q))
    return np.concatenate(places), np.concatenate(periods)


def runs_in(words: np.ndarray, longest: int, least: int = 6) -> pd.DataFrame:
    """All runs (start, length, period) in a row of word numbers that starts and ends with a number that occurs once.

    A run has at least ``least`` words and four periods, its period is the
    smallest, and no neighbouring word continues it.
    """
    at, q = grid_points(words, longest)
    if not len(at):
        return pd.DataFrame({"start": at, "length": at, "period": q})
    levels = recompress(words)
    start = at + 1 - agreement(levels, at, at + q, back=True)
    length = at + q + agreement(levels, at, at + q) - start
    found = pd.DataFrame({"start": start, "length": length, "period": q})
    found = found[found["length"] >= np.maximum(least, 4 * found["period"])]
    # A stretch found with several periods has the smallest of them; the others are its multiples.
    return found.groupby(["start", "length"], as_index=False)["period"].min().sort_values(["start", "period"])


def collapse(texts: list[str]) -> pd.DataFrame:
    """The runs of each text and the text without their repeats, as ``FOUND`` names them."""
    words = [text.encode().split() for text in texts]
    sizes = np.array([len(w) for w in words], "int64")
    bounds = np.r_[0, np.cumsum(sizes + 1)]  # the place before each text's first word
    codes: dict[bytes, int] = {}
    row = np.empty(bounds[-1] + 1, "int64")
    inside = np.ones(len(row), bool)
    inside[bounds] = False
    row[inside] = np.fromiter((codes.setdefault(w, len(codes)) for ws in words for w in ws), "int64", sizes.sum())
    row[bounds] = len(codes) + np.arange(len(bounds))
    runs = runs_in(row, int(sizes.max(initial=0)))
    start, length, period = (runs[c].to_numpy() for c in ("start", "length", "period"))
    repeats = np.zeros(len(row) + 1, "int64")
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    kept = np.cumsum(repeats) == 0
    first = np.searchsorted(start, bounds)
    own = [slice(a, b) for a, b in zip(first, first[1:])]
    return pd.DataFrame(
        {
            "starts": [start[s] - bounds[i] - 1 for i, s in enumerate(own)],
            "lengths": [length[s] for s in own],
            "periods": [period[s] for s in own],
            "collapsed": [
                b" ".join([w for w, k in zip(ws, kept[b + 1 :]) if k] if s.stop > s.start else ws).decode()
                for ws, b, s in zip(words, bounds, own)
            ],
        }
    )


def periodic_runs(text: str | Column) -> Column:
    """The periodic runs of a text column and the text without their repeats.

    A struct of ``runs``, an array of (start, length, period) counted in words
    and sorted by start, then period, and ``collapsed``: the words that are left when each
    run keeps its first period only, joined by one space.  Words are what ASCII
    white space separates.  A null text has no runs and collapses to an empty one.
    """

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.concat([collapse(texts[a:b]) for a, b in slices(texts)] or [collapse([])], ignore_index=True)

    found = find(text)
    runs = F.arrays_zip(found["starts"], found["lengths"], found["periods"])
    kind = "array<struct<start: long, length: long, period: long>>"
    return F.struct(runs.cast(kind).alias("runs"), found["collapsed"].alias("collapsed"))


def longest_run(runs: str | Column) -> Column:
    """The longest of a document's runs, the first of several; null without any."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    first = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("back"), r["start"], r["period"])))
    return F.when(first.isNotNull(), F.struct(first["start"].alias("start"), (-first["back"]).alias("length"), first["period"].alias("period")))
