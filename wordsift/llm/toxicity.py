"""Toxicity scores from a small convolutional text classifier.

Words are embedded through hashes of the word and of its first and last
letters, so that unseen forms of a known word are recognised.  Filters over
one, two and three words in a row are followed by the maximum over the text:
one insult in a long text counts as much as in a short one.  The network is
trained with numpy on a bounded sample of labelled documents.  A threshold is
then set for each language on all other labelled documents, long ones too, from
counts of their scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.frames import column_or_null, free_name, slices
from wordsift.session import scratch_dir

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 12, 8, (1, 2, 3)
PAD = max(WIDTHS)
STEPS = 64  # cells of the score counts for each unit of a logit
PUNCTUATION = ".,;:!?\"'()[]{}#*$%&|<>"


def word_features(word: str) -> tuple[int, ...]:
    """Buckets of the whole word and of its beginnings and endings."""
    word = word.strip(PUNCTUATION)
    parts = (f"={word}", *(f"<{word[:n]}" for n in (3, 4, 5, 6, 8)), f">{word[-5:]}")
    return tuple(zlib.crc32(p.encode()) % (BUCKETS - 1) + 1 for p in parts)


def numbered(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as one row of word numbers: (the row, starts and ends of the texts in it, features of each number).

    Each text is followed by ``PAD`` times number 0, which has no features.
    """
    known: dict[str, int] = {"": 0}
    words = [text.lower().split() for text in texts]
    sizes = np.array([len(w) for w in words], int)
    ends = np.cumsum(sizes + PAD) - PAD
    row = np.zeros(int((sizes + PAD).sum()), int)
    inside = np.ones(len(row), bool)
    for i in range(PAD):
        inside[ends + i] = False
    row[inside] = np.fromiter((known.setdefault(w, len(known)) for ws in words for w in ws), int, int(sizes.sum()))
    features = np.array([[0] * len(word_features("")), *map(word_features, list(known)[1:])])
    return row, np.stack([ends - sizes, ends + 1]), features


@dataclass
class Network:
    """The weights; ``thresholds`` has the least toxic logit by language, that under None holds for all others."""

    embeddings: np.ndarray
    filters: np.ndarray  # one (SIZE, FILTERS) matrix for each place in each width
    bias: np.ndarray
    out: np.ndarray
    shift: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.0})

    def pooled(self, row: np.ndarray, spans: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The greatest response of each filter in each text, all responses, and the vector of each word number."""
        vectors = self.embeddings[features].mean(1)
        response, at = np.tile(self.bias, (len(row), 1)), 0
        for k, width in enumerate(WIDTHS):
            for i in range(width):
                response[: len(row) - i, k * FILTERS : (k + 1) * FILTERS] += (vectors @ self.filters[at])[row[i:]]
                at += 1
        pooled = np.maximum.reduceat(response, np.minimum(spans.T.ravel(), len(row) - 1))[::2]
        return np.maximum(pooled, 0), response, vectors

    def logits(self, texts: list[str]) -> np.ndarray:
        return self.pooled(*numbered(texts))[0] @ self.out + self.shift if texts else np.zeros(0)


class Adam:
    """Adaptive steps for one array of weights."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def apply(self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        self.step += 1
        self.mean[rows] += 0.1 * (gradient - self.mean[rows])
        self.square[rows] += 0.01 * (gradient**2 - self.square[rows])
        fit = np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
        self.weights[rows] -= self.rate * fit * self.mean[rows] / (np.sqrt(self.square[rows]) + 1e-8)


def evidence(row: np.ndarray, spans: np.ndarray, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How surely each bucket tells of label 1, beyond what chance gives the luckiest of them; 0 for most.

    It is the root of the likelihood ratio statistic of the texts that have
    the bucket, for buckets that toxic texts have more often than others.
    """
    having = np.zeros((2, BUCKETS))
    for (start, end), label in zip(spans.T, labels):
        having[label, np.unique(features[np.unique(row[start:end])])] += 1
    texts = np.bincount(labels, minlength=2)[:, None]
    total, share = having.sum(0), having.sum(0) / texts.sum()
    ratio = np.zeros(BUCKETS)
    for count, size in zip(having, texts):
        for seen, chance in ((count, share), (size - count, 1 - share)):
            ratio += 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(size * chance, 1e-9))
    more = having[1] * texts[0] > having[0] * texts[1]
    chance = np.sqrt(2 * np.log(max(2, np.count_nonzero(total))))
    return np.where(more, np.maximum(0, np.sqrt(np.maximum(0, ratio)) - chance), 0)


def train(texts: list[str], labels: np.ndarray, passes: int = 8, batch: int = 32, seed: int = 7) -> Network:
    """A network fitted to texts with labels 0 and 1, both classes weighing the same.

    One number of each embedding starts from the bucket's evidence, and one
    filter of each width looks for it.  Buckets without evidence have no
    embedding: a text could be learned by heart through its rare words.
    """
    rng = np.random.default_rng(seed)
    row, spans, features = numbered(texts)
    known = evidence(row, spans, features, labels)
    usable = known > 0
    usable[0] = False
    n_out = FILTERS * len(WIDTHS)
    net = Network(
        rng.normal(0, 0.1, (BUCKETS, SIZE)).astype("f4") * usable[:, None],
        rng.normal(0, 0.1, (sum(WIDTHS), SIZE, FILTERS)).astype("f4"),
        np.zeros(n_out, "f4"),
        rng.normal(0, 0.1, n_out).astype("f4"),
    )
    net.embeddings[:, 0] = known * usable
    net.filters[:, 0, 0] = 1
    net.out[::FILTERS] = 1
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
    steps = [Adam(w, 0.01) for w in (net.embeddings, net.filters, net.bias, net.out)]
    shift = np.array([-1.0])
    shift_step = Adam(shift, 0.05)
    for _ in range(passes):
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            sizes = spans[1, chosen] - spans[0, chosen] + PAD - 1
            here, words = np.unique(np.concatenate([row[a : a + n] for a, n in zip(spans[0, chosen], sizes)]), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            ends = starts + sizes - PAD + 1
            own_features = features[here]
            pooled, response, vectors = net.pooled(words, np.stack([starts, ends]), own_features)
            p = 1 / (1 + np.exp(-np.clip(pooled @ net.out + shift[0], -30, 30)))
            error = (p - labels[chosen]) * weight[chosen] / len(chosen)
            back = np.outer(error, net.out) * (pooled > 0)
            where = np.stack([a + response[a:b].argmax(0) for a, b in zip(starts, ends)])
            d_filters, d_vectors, at = np.zeros_like(net.filters), np.zeros_like(vectors), 0
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for i in range(width):
                    word = words[where[:, own] + i]
                    d_filters[at] = np.einsum("tf,tfs->sf", back[:, own], vectors[word])
                    np.add.at(d_vectors, word, back[:, own, None] * net.filters[at].T)
                    at += 1
            moved = np.flatnonzero(np.abs(d_vectors).sum(1))
            touched, place = np.unique(own_features[moved], return_inverse=True)
            d_embeddings = np.zeros((len(touched), SIZE), "f4")
            n_features = features.shape[1]
            np.add.at(d_embeddings, place.ravel(), np.repeat(d_vectors[moved] / n_features, n_features, 0))
            used = usable[touched]
            steps[0].apply(d_embeddings[used], touched[used])
            for step, gradient in zip(steps[1:], (d_filters, back.sum(0), pooled.T @ error)):
                step.apply(gradient.astype("f4"))
            shift_step.apply(np.array([error.sum()]))
    net.shift = float(shift[0])
    return net


def best_cut(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that separates the labels with the fewest errors, in the middle of its gap; wrong alarms count double.

    ``clean`` and ``toxic`` say how many documents of either label have each
    of the ``logits``, which are distinct.
    """
    order = np.argsort(logits)
    x = np.r_[logits[order[0]] - 2, logits[order], logits[order[-1]] + 2]
    missed, wrong = np.r_[0, np.cumsum(toxic[order])], np.r_[np.cumsum(clean[order][::-1])[::-1], 0]
    errors = missed + 2 * wrong
    best = np.flatnonzero(errors <= errors.min() + 1e-6)
    gap = best[np.argmax(x[best + 1] - x[best])]
    return float((x[gap] + x[gap + 1]) / 2)


def fit(sample: pd.DataFrame) -> Network:
    """Train on a sample (text, label).  Without both labels every score is 0."""
    labels = sample["label"].to_numpy(int)
    if len(set(labels)) < 2:
        return Network(*(np.zeros(s, "f4") for s in ((BUCKETS, SIZE), (sum(WIDTHS), SIZE, FILTERS), FILTERS * 3, FILTERS * 3)), -30.0)
    return train(sample["text"].tolist(), labels)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 1500, longest: int = 10_000) -> pd.DataFrame:
    """Up to ``most`` toxic and twice as many clean documents of up to ``longest`` characters, evenly spread by a hash.

    ``labels`` has columns doc_id and label (0 or 1); rows with a null are left
    out.  So is a fifth of the documents, for the thresholds.
    """
    known = docs.where(F.length("text") <= longest).select("doc_id", "text")
    free = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0).select("doc_id").join(labels.dropna().distinct(), "doc_id")
    spread = F.xxhash64("doc_id", F.lit(1))
    chosen = [free.where(F.col("label") == v).orderBy(spread, "doc_id").limit(most * (2 - v)) for v in (0, 1)]
    ids = F.broadcast(chosen[0].union(chosen[1]))  # three times ``most`` rows at most
    return known.join(ids, "doc_id").orderBy(spread, "doc_id").select("doc_id", "text", "label").toPandas()


def score_counts(scored: DataFrame, labels: DataFrame, sample: pd.DataFrame) -> pd.DataFrame:
    """How many labelled documents have which score: lang, label, fitted, cell, n.

    ``scored`` has columns doc_id, lang and logit; ``fitted`` tells the
    documents of the sample, ``cell`` is the logit in steps of 1 / ``STEPS``.
    """
    kind = scored.select("doc_id").schema
    fitted = scored.sparkSession.createDataFrame([(i,) for i in sample["doc_id"].drop_duplicates().tolist()], kind)
    fitted = F.broadcast(fitted.withColumn("fitted", F.lit(True)))
    known = scored.join(labels.dropna().distinct(), "doc_id").join(fitted, "doc_id", "left")
    cell = F.floor(F.greatest(F.lit(-30), F.least(F.lit(30), F.col("logit"))) * STEPS).alias("cell")
    return known.groupBy("lang", "label", F.col("fitted").isNotNull().alias("fitted"), cell).agg(F.count("*").alias("n")).toPandas()


def set_thresholds(net: Network, counts: pd.DataFrame, least_labels: int = 10) -> None:
    """Set the thresholds with the fewest errors on the documents that the network was not fitted to.

    These stand for the fitted ones of their language and label too, so that
    each label weighs as much as it has documents.  A language gets its own
    threshold if it has ``least_labels`` of either label among them.
    """
    kinds = [counts["lang"], counts["label"]]
    judged = counts["n"].where(~counts["fitted"].astype(bool), 0)
    if judged.groupby(counts["label"]).sum().gt(0).sum() < 2:
        judged = counts["n"]
    all_docs, judged_docs = (n.groupby(kinds, dropna=False).transform("sum") for n in (counts["n"], judged))
    counts = counts.assign(judged=judged, weight=judged * all_docs / judged_docs.clip(lower=1))

    def best(rows: pd.DataFrame) -> float:
        cells = rows.pivot_table(index="cell", columns="label", values="weight", aggfunc="sum", fill_value=0.0)
        return best_cut((cells.index.to_numpy(float) + 0.5) / STEPS, cells[0].to_numpy(float), cells[1].to_numpy(float))

    counts = counts[counts["judged"] > 0]
    if counts["label"].nunique() == 2:
        net.thresholds = {None: best(counts)}
        for lang, rows in counts.groupby("lang"):
            if min(rows.loc[rows["label"] == v, "judged"].sum() for v in (0, 1)) >= least_labels:
                net.thresholds[lang] = best(rows)


def toxicity_logit(text: str | Column, net: Network) -> Column:
    """The log odds of a text column's toxicity; a null text counts as empty.  Only the text is looked at."""

    @F.pandas_udf("double")
    def logit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.Series(np.concatenate([np.zeros(0), *(net.logits(texts[a:b]) for a, b in slices(texts, 1_000_000))]))

    return logit(text)


def score_of(logit: Column, net: Network) -> Column:
    """The score (0 to 1) of a logit, 0.5 being the threshold for all languages together."""
    return 1 / (1 + F.exp(F.lit(net.thresholds[None]) - logit))


def is_toxic(logit: Column, lang: Column, net: Network) -> Column:
    """Whether a logit reaches the threshold of its language."""
    own = [F.when(lang == k, v) for k, v in net.thresholds.items() if k is not None]
    return logit >= F.coalesce(*own, F.lit(net.thresholds[None]))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score at least the threshold of their language.

    ``labels`` (doc_id, label) is what the classifier learns from.  Rows with
    null texts stay.
    """
    sample = labelled_sample(docs, labels)
    net, logit = fit(sample), free_name(docs, "toxicity")
    folder = scratch_dir(docs.sparkSession, "toxicity")
    docs.withColumn(logit, toxicity_logit("text", net)).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    lang = column_or_null(docs, "lang")
    set_thresholds(net, score_counts(scored.select("doc_id", lang.alias("lang"), F.col(logit).alias("logit")), labels, sample))
    return scored.where(~is_toxic(F.col(logit), lang, net)).drop(logit)
