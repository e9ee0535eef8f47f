"""Secrets in texts: keys of known shapes, and passwords that are hard to guess.

What stands after ``password =`` may be a real password or a placeholder.  The
cost of guessing it tells them apart: the value is cut into common words,
dates, repeats, keyboard walks and single characters such that the number of
guesses an attacker needs for all parts is smallest.  Words cost their rank:
first those often found in passwords, then those of the texts themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A credential's name, with what is joined to it: DB_PASSWORD, clientSecret, aws_secret_access_key.  Short words count
# only where a part of the name begins, so that "compass" is none.
NAME = re.compile(
    r"""(?:(?ai:password|passwd|secret|token|api[_-]?key)"""
    r"""|(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z]))"""
    r"""(?ai:pass(?:phrase|code)?|pwd|credentials?|private[_-]?key))"""
    r"""(?:(?:[0-9]|[_.-](?=[A-Za-z0-9])|(?<=[a-z])[A-Z]|(?<=[A-Z])[A-Z](?=[a-z]))[A-Za-z0-9_.-]*+)?"""
)
VALUE = re.compile(
    r"""["']?[\x20\t]*(?:=>|[:=]|(?P<is>\bis\b))[\x20\t]*(?:"([^"\n]+)"|'([^'\n]+)'|(?P<bare>[^\s"',;]+))"""
)
CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "credential", "apikey", "api_key", "api-key", "private")
KINDS = ("assign", "access", "hex", "guess")
SPANS = "array<struct<kind: string, start: int, end: int, value_start: int, log10_guesses: double>>"

# Words often found in passwords and placeholders, most common first.
COMMON_WORDS = """password admin welcome login letmein monkey dragon master secret changeme user test guest root love
    sunshine princess football baseball shadow superman batman michael jordan summer winter spring autumn hello freedom
    whatever trustno starwars cheese computer internet server system default example sample demo dummy your here none
    null undefined placeholder value string token key pass word apikey account private public access service company
    january february march april june july august september october november december monday friday sunday
    orange banana flower soccer hockey killer pepper ginger cookie purple silver golden diamond angel lucky happy
    family mother father sister brother house street london paris berlin madrid france germany spain google
    amazon apple microsoft windows linux oracle mysql postgres redis docker my api is the and for you""".split()
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
LOOKALIKES = str.maketrans("@4301!$57", "aaeoiisst")
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
PLACES = {key: (row, column + row / 2) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
DATE = re.compile(
    r"(?=((?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\3(?:19|20)\d\d))|(?=((?:19|20)\d\d))"
)
# What a text gives a name to, with the sign before it: no place to learn common words from.
GIVEN_VALUE = r"""(?:[:=]|\bis\b)[\s"']*\S+"""


def word_ranks(docs: DataFrame, most: int = 20_000) -> dict[str, int]:
    """Ranks of words for ``secret_spans``: ``COMMON_WORDS``, then the ``most`` words that most documents hold.

    Words of 3 to 24 letters count, once a document.  What follows a colon, an
    equals sign or "is" doesn't, so that a password copied many times stays
    hard to guess.
    """
    words = F.split(F.lower(F.regexp_replace("text", GIVEN_VALUE, " ")), r"""[\s,.;!?()"']+""")
    words = F.filter(F.array_distinct(words), lambda w: w.rlike(r"^\p{L}{3,24}$"))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    found = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]
    return {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *found]), 1)}


def character_cost(character: str) -> float:
    if character in "_-. ":
        return math.log10(4)
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def equal_from(value: str, a: int, b: int) -> int:
    """How many characters from place ``a`` on equal those from the later place ``b`` on."""
    equal, step = 0, 1
    while step:
        if b + equal + step <= len(value) and value.startswith(value[a + equal : a + equal + step], b + equal):
            equal, step = equal + step, 2 * step
        else:
            step //= 2
    return equal


def repeats_in(value: str) -> Iterator[tuple[int, int, int]]:
    """Stretches (start, end, size) that repeat a block of ``size`` characters, itself no repeat, as far as they go."""
    back = value[::-1]
    for size in range(1, len(value) // 2 + 1):
        known = 0
        for at in range(0, len(value) - size, size):  # a stretch of two blocks holds such a place and the next one
            if at >= known and value[at] == value[at + size]:
                known = at + equal_from(value, at, at + size)
                start = at - equal_from(back, len(value) - at - size, len(value) - at)
                block = value[start : start + size]
                if known - start >= size and (block + block).find(block, 1) == size:
                    yield start, known + size, size


def parts_of(value: str, ranks: Mapping[str, int] = RANKS) -> Iterator[tuple[int, int, float]]:
    """Parts of the value that are cheaper to guess than their characters: (start, end, log10 of the guesses)."""
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(LOOKALIKES)
    longest = max(map(len, ranks))
    for i in range(len(value)):
        for j in range(i + 2, min(len(value), i + longest) + 1):
            if rank := ranks.get(lower[i:j]) or ranks.get(plain[i:j]):
                changed = (value[i:j] != lower[i:j]) + (lower[i:j] not in ranks)
                yield i, j, math.log10(rank) + changed * math.log10(4)
    upto = [0.0, *accumulate(map(character_cost, value))]
    for start, end, size in repeats_in(value):
        for i in range(start, min(start + size, end - 2 * size + 1)):
            for j in range(i + 2 * size, end + 1, size):
                yield i, j, upto[i + size] - upto[i] + math.log10((j - i) // size)
    walk = 0
    for i in range(1, len(value) + 1):
        here, before = PLACES.get(lower[i : i + 1]), PLACES.get(lower[i - 1])
        if not (here and before and abs(here[0] - before[0]) <= 1 and 0 < abs(here[1] - before[1]) <= 1):
            if i - walk >= 3:
                yield walk, i, math.log10(len(PLACES)) + (i - walk) * math.log10(2)
            walk = i
    for match in DATE.finditer(value):
        group = 1 if match[1] else 4
        yield *match.span(group), math.log10(36_500 if group == 1 else 100)


def log10_guesses(value: str, ranks: Mapping[str, int] = RANKS) -> float:
    """The least log10 of guesses over all ways to cut ``value`` into parts."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in parts_of(value, ranks):
        ending.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end, character in enumerate(value, 1):
        whole = (best[start] + cost for start, cost in ending.get(end, ()))
        best.append(min(best[end - 1] + character_cost(character), *whole, math.inf))
    return best[-1]


def find_secrets(text: str, least_log10: float, ranks: Mapping[str, int] = RANKS) -> list[tuple[str, int, int, int, float | None]]:
    """Spans (kind, start, end, start of the value, log10 of its guesses), in order of start and kind."""
    lower, found = text.lower(), []
    if any(hint in lower for hint in ASSIGN_HINTS):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 6:
                found.append(("assign", m.start(), m.end(), m.start(1), log10_guesses(m[1], ranks)))
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start(), None) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m.start(), None) for m in HEX.finditer(text)]
    if any(hint in lower for hint in CONTEXT_HINTS):
        known = list(found)
        for name in NAME.finditer(text):
            if not (m := VALUE.match(text, name.end())):
                continue
            value = m[m.lastindex].rstrip(".,:!?)")
            start = m.start(m.lastindex)
            end = start + len(value)
            if any(a <= start and end <= b for _, a, b, _, _ in known):
                continue
            if m["is"] and m.lastgroup == "bare" and value.isalpha() and value[1:].islower():
                continue  # prose: "the secret is patience"
            if (cost := log10_guesses(value, ranks)) >= least_log10:
                found.append(("guess", start, end, start, cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: str | Column, least_log10: float = 10.0, ranks: Mapping[str, int] = RANKS) -> Column:
    """The secrets in a text column, as an array of spans in code points, ends exclusive.

    ``assign``, ``access`` and ``hex`` are values of known shapes; ``guess``
    are other values in a credential's place that take at least
    10**``least_log10`` guesses, where a word takes as many as its rank (see
    ``word_ranks``).  A null text has none.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "value_start", "log10_guesses")
        return pd.Series([[dict(zip(names, s)) for s in find_secrets(t, least_log10, ranks)] for t in texts.fillna("")], dtype=object)

    return spans(text)


def without_secrets(
    text: str | Column, mark: str = "[SECRET]", least_log10: float = 10.0, ranks: Mapping[str, int] = RANKS
) -> Column:
    """The text with the value of every secret replaced by ``mark``; a null text stays null."""

    def cleaned(text: str) -> str:
        kept, at = [], 0
        for _, _, end, start, _ in sorted(find_secrets(text, least_log10, ranks), key=lambda s: s[3]):
            if start >= at:
                kept += [text[at:start], mark]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(cleaned, na_action="ignore")

    return clean(text)
