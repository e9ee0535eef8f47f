"""Language identification with sparse logistic regression on character n-grams.

Letters are lower-cased, everything else separates words, and the one to four
characters in a row are hashed into buckets weighed by TF-IDF.  The document
frequencies are counted over all labelled documents.  The weights are learned
with follow-the-regularised-leader steps on a bounded sample that takes the same
number of documents of every language; its elastic-net penalty leaves most of
them at zero.  All labelled documents outside the sample then set
the temperature that makes the scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.frames import slices
from wordsift.session import saved

BUCKETS, LONGEST = 1 << 16, 4
UNKNOWN = "und"
# Temperatures that are tried, from very sure to very unsure.
TEMPERATURES = [float(t) for t in np.round(np.geomspace(0.02, 20, 61), 5)]


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of each text's n-grams in ascending order, with their numbers."""
    for text in texts:
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        known = letters()[codes]
        codes = np.where(known, codes, 0)[known | np.r_[True, known[:-1]]].astype("u8")
        hashed, parts = np.zeros(len(codes), "u8"), []
        for n in range(min(LONGEST, len(codes))):
            hashed = hashed[: len(codes) - n] * np.uint64(0x9E3779B97F4A7C15) + codes[n:] + np.uint64(1)
            parts.append((hashed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48))
        if len(codes) < BUCKETS // 8:
            yield np.unique(np.concatenate(parts).astype("i4"), return_counts=True)
        else:
            counts = np.bincount(np.concatenate(parts).astype("i4"), minlength=BUCKETS)
            yield np.flatnonzero(counts).astype("i4"), counts[counts > 0]


@dataclass
class LanguageModel:
    """``weights`` has a row for each of ``languages`` and a column for each bucket, whose rarity is ``idf``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS), "f4"))
    temperature: float = 1.0

    def values(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of one text, of length 1."""
        found = np.log1p(counts) * self.idf[buckets]
        return (found / np.sqrt(max(1e-12, found @ found))).astype("f4")


def document_frequencies(texts: DataFrame) -> DataFrame:
    """How many rows of ``texts`` have each bucket: (bucket, n).  Each task sums up its own rows first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        having = np.zeros(BUCKETS, "int64")
        for rows in batches:
            for buckets, _ in gram_counts(rows["text"].tolist()):
                having[buckets] += 1
        found = np.flatnonzero(having)
        yield pd.DataFrame({"bucket": found, "n": having[found]})

    return texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def fitting_sample(known: DataFrame, each: int) -> pd.DataFrame:
    """The n-grams of about ``each`` distinct texts of every language, spread evenly by a hash: text_hash, lang, buckets, counts.

    A fifth of the texts never takes part and is left for the temperature.
    """

    @F.pandas_udf("buckets array<int>, counts array<int>")
    def grams(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(gram_counts(texts.tolist())), columns=["buckets", "counts"])

    sizes = known.groupBy("lang").agg(F.count("*").alias("n_docs"))
    hashed = known.withColumn("text_hash", F.xxhash64("text")).where(F.pmod("text_hash", F.lit(5)) != 0)
    place = F.pmod(F.xxhash64("text_hash"), F.lit(1 << 20)) / (1 << 20)
    chosen = hashed.join(F.broadcast(sizes), "lang").where(place * F.col("n_docs") < each)  # a row for each language
    chosen = chosen.dropDuplicates(["lang", "text_hash"]).select("text_hash", "lang", grams("text").alias("g"))
    return chosen.select("text_hash", "lang", "g.*").toPandas().sort_values(["text_hash", "lang"])


def follow_the_leader(
    model: LanguageModel, sample: pd.DataFrame, passes: int = 3, rate: float = 1.0, l1: float = 0.05, l2: float = 0.01
) -> np.ndarray:
    """Weights of a multinomial logistic regression, learned text by text.

    Each weight is the minimiser of all gradients so far plus the penalties
    ``l1`` and ``l2``, with steps that shrink as its own gradients add up.
    """
    pull, squares = np.zeros((2, len(model.languages), BUCKETS), "f4")

    def weights(pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((1 + np.sqrt(squares)) / rate + l2)

    rng = np.random.default_rng(5)
    truth = pd.Categorical(sample["lang"], model.languages).codes
    texts = [(b, model.values(b, c)) for b, c in zip(sample["buckets"], sample["counts"])]
    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            buckets, values = texts[i]
            old, square = weights(pull[:, buckets], squares[:, buckets]), squares[:, buckets]
            logits = old @ values
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[truth[i]] -= 1
            gradient = np.outer(error, values)
            more = square + gradient**2
            pull[:, buckets] += gradient - (np.sqrt(more) - np.sqrt(square)) / rate * old
            squares[:, buckets] = more
    return weights(pull, squares)


def learn_languages(known: DataFrame, each: int = 500) -> tuple[LanguageModel, pd.DataFrame]:
    """A model of the languages of ``known`` (text, lang), still without its temperature, and the hashes of the texts it was fitted to.

    Rows with a null or without a letter are left out.
    """
    known = known.select("text", "lang").where(has_letter("text") & F.col("lang").isNotNull())
    having = document_frequencies(known).toPandas()
    n_docs = known.count()
    idf = np.full(BUCKETS, 1 + np.log(1 + n_docs))
    idf[having["bucket"]] -= np.log(1 + having["n"])
    sample = fitting_sample(known, each)
    model = LanguageModel(sorted(sample["lang"].unique()), idf.astype("f4"))
    model.weights = follow_the_leader(model, sample)
    return model, sample[["text_hash"]].drop_duplicates()


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language_logits(text: str, model: LanguageModel) -> Column:
    """One number for each language of the model; the greatest is the likeliest.  Only the text is looked at."""

    @F.pandas_udf("array<float>")
    def logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.weights[:, b] @ model.values(b, c) for b, c in gram_counts(texts.fillna("").tolist())], dtype=object)

    return logits(text)


def losses_by_temperature(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Summed log loss of rows (logits, lang) at each of ``TEMPERATURES``: (temperature, loss)."""

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(TEMPERATURES))
        for rows in batches:
            logits = np.stack(rows["logits"]).astype("f8")
            behind = logits - logits.max(1, keepdims=True)
            true = behind[np.arange(len(rows)), pd.Categorical(rows["lang"], languages).codes]
            total += [np.log(np.exp(behind / t).sum(1)).sum() - true.sum() / t for t in TEMPERATURES]
        yield pd.DataFrame({"temperature": TEMPERATURES, "loss": total})

    known = scored.select("logits", "lang").where(F.col("lang").isin(languages))
    return known.mapInPandas(losses, "temperature double, loss double").groupBy("temperature").agg(F.sum("loss").alias("loss"))


def identify_languages(docs: DataFrame, label: Column, each: int = 500) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` of every row of ``docs``.

    ``label`` is the known language, or null where it may not be learned from.
    At most about ``each`` texts of a language are used for the fit.  Texts that
    are null or have no letter are ``und`` with score 0, and so is everything where no
    label is known.
    """
    labelled = docs.select("doc_id", "text", label.alias("lang"))
    model, fitted = learn_languages(labelled, each)
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    logits = F.when(has_letter("text"), language_logits("text", model)).alias("logits")
    scored = saved(labelled.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), logits))
    fitted = F.broadcast(docs.sparkSession.createDataFrame(fitted, "text_hash long"))  # ``each`` a language
    unseen = scored.where("logits IS NOT NULL").join(fitted, "text_hash", "left_anti")
    losses = losses_by_temperature(unseen, model.languages).orderBy("loss", "temperature").first()
    model.temperature = losses["temperature"] if losses and losses["loss"] > 0 else 1.0
    best = F.array_max("logits")
    names = F.array(*map(F.lit, model.languages))
    likeliest = F.element_at(names, F.array_position("logits", best).cast("int"))
    spread = F.aggregate("logits", F.lit(0.0), lambda total, x: total + F.exp((x - best) / model.temperature))
    judged = F.col("logits").isNotNull()
    return scored.select(
        "doc_id", F.when(judged, likeliest).otherwise(UNKNOWN).alias("lang_pred"), F.when(judged, 1 / spread).otherwise(0.0).alias("score")
    )
