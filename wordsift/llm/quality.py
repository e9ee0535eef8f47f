"""Quality rules whose cutoffs follow each language and source.

A fixed cutoff that suits one source throws out another's good texts.  Here
each measure is summed up in mergeable quantile sketches per language and
source, and a document fails where it lies far outside the usual range of its
own group.  The fewer documents a group has, the more its language counts.  Where
only a part of a source is unlike its language, that part is not made usual; a
source that is unlike it throughout, such as one of program code, keeps its own range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.frames import column_or_null, slices
from wordsift.session import saved

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

# Each measure with the least distance from the median that can count as far.
MEASURES = {
    "word_length": ("word_chars / nullif(n_words, 0)", 4.0),
    "symbol_share": ("n_symbols / nullif(word_chars, 0)", 0.05),
    "dup_line_share": ("n_dup_lines / nullif(n_lines, 0)", 0.5),
    "repeat_share": ("n_repeat_words / nullif(n_words, 0)", 0.15),
}


def repeated_words(codes: np.ndarray, doc: np.ndarray, window: int = 5) -> np.ndarray:
    """Which words lie in a window of ``window`` words that its document holds twice or more.

    ``codes`` numbers the words of some documents in a row, ``doc`` says whose each is.
    """
    inside = np.zeros(len(codes), bool)
    if len(codes) < window:
        return inside
    n = int(codes.max()) + 1
    runs = pd.factorize(doc[: len(codes) - window + 1].astype("int64") * n + codes[: len(codes) - window + 1])[0]
    for i in range(1, window):
        runs = pd.factorize(runs * n + codes[i : len(codes) - window + 1 + i])[0]
    whole = np.flatnonzero(doc[: len(runs)] == doc[window - 1 :])
    starts = whole[pd.Series(runs[whole]).duplicated(keep=False).to_numpy()]
    for i in range(window):
        inside[starts + i] = True
    return inside


def count_texts(texts: list[str]) -> pd.DataFrame:
    """The counts named in ``COUNTS`` for each text; words are what ASCII white space separates."""
    words = [text.encode().split() for text in texts]
    n_words = np.array([len(w) for w in words], "int64")
    codes: dict[bytes, int] = {}
    coded = np.fromiter((codes.setdefault(w, len(codes)) for ws in words for w in ws), "int64", n_words.sum())
    doc = np.repeat(np.arange(len(texts)), n_words)
    lines = [[line for line in text.split("\n") if line.strip(SPACES)] for text in texts]
    return pd.DataFrame(
        {
            "n_words": n_words,
            "word_chars": [len(text) - sum(map(text.count, SPACES)) for text in texts],
            "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
            "n_lines": [len(x) for x in lines],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": np.bincount(doc[repeated_words(coded, doc)], minlength=len(texts)),
        }
    )


def text_counts(text: str | Column) -> Column:
    """The counts named in ``COUNTS`` of a text column, as a struct; a null text has none of anything."""

    @F.pandas_udf(COUNTS)
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.concat([count_texts(texts[a:b]) for a, b in slices(texts)] or [count_texts([])], ignore_index=True)

    return counts(text)


def usual_ranges(counts: DataFrame, language_docs: int, reach: float) -> DataFrame:
    """Per language and source, the lowest and highest usual value of each measure.

    The range is the median plus and minus ``reach`` times the distance
    between the quartiles, and never narrower than the measure's own least
    distance.  Shares have no lowest value: fewer symbols or repeats are never
    a fault.  Equal texts of a group (same ``text_hash``) count once.

    A group's range reaches beyond that of its language by as much of the
    difference as even its tenth nearest to the usual is away from the language's
    median: all of it for a group that is unlike its language throughout,
    nothing for one that has a part like it.  The language's range then weighs as much as
    ``language_docs`` further documents.
    """
    sketches = [F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    measures = [F.first(F.expr(e)).alias(m) for m, (e, _) in MEASURES.items()]
    texts = counts.where("n_words > 0").groupBy("lang", "source", "text_hash").agg(F.count("*").alias("copies"), *measures)
    groups = texts.groupBy("lang", "source").agg(F.sum("copies").alias("n_docs"), *sketches)
    merged = [F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES]
    both = groups.alias("g").join(groups.groupBy("lang").agg(*merged).alias("a"), F.expr("g.lang <=> a.lang"))
    ranges = [F.col("g.lang").alias("_lang"), F.col("g.source").alias("_source")]
    own_weight = F.col("n_docs") / (F.col("n_docs") + language_docs)
    for m, (_, least) in MEASURES.items():

        def usual(sketch: str, least: float = least) -> tuple[Column, Column]:
            low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
            return mid, F.greatest(F.lit(least), reach * (high - low))

        def limit(side: int, nearest: float, m: str = m) -> Column:
            """The upper (``side`` 1) or lower (-1) limit; ``nearest`` is the quantile of the tenth nearest to the usual."""
            (mid, far), (mid_all, far_all) = usual(m), usual(f"{m}_all")
            away = side * (F.kll_sketch_get_quantile_double(m, F.lit(nearest)) - mid_all) / far_all
            apart = F.greatest(F.lit(0.0), F.least(F.lit(1.0), away))
            own, common = side * mid + far, side * mid_all + far_all
            own = F.least(own, common) + apart * F.greatest(F.lit(0.0), own - common)
            return side * (own_weight * own + (1 - own_weight) * common)

        ranges.append((limit(-1, 0.9) if m == "word_length" else F.lit(0.0)).alias(f"{m}_low"))
        ranges.append(limit(1, 0.1).alias(f"{m}_high"))
    return both.select(*ranges)


def judge_quality(docs: DataFrame, language_docs: int = 5, reach: float = 4.0) -> DataFrame:
    """One row per document: its id, language, source, counts, ``base_failed`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of the words in repeated
    five-word windows.  ``kept``: not failed, and every measure within the
    usual range of the document's language and source.  A null text has no
    words and fails; null languages and sources are groups of their own, also
    where the table lacks the column.
    """
    named = docs.select(
        "doc_id",
        column_or_null(docs, "lang").alias("lang"),
        column_or_null(docs, "source").alias("source"),
        F.xxhash64("text").alias("text_hash"),
        text_counts("text").alias("c"),
    )
    counts = saved(named.select("doc_id", "lang", "source", "text_hash", "c.*"))
    within = [F.expr(e).between(F.col(f"{m}_low"), F.col(f"{m}_high")) for m, (e, _) in MEASURES.items()]
    usual = within[0] & within[1] & within[2] & within[3]
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return (
        counts.join(usual_ranges(counts, language_docs, reach), F.expr("lang <=> _lang AND source <=> _source"), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", F.when(base_failed, False).otherwise(F.coalesce(usual, F.lit(False))))
        .select(*counts.drop("text_hash").columns, "base_failed", "kept")
    )
