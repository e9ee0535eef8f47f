"""Document fingerprints that add up: the sum of one wide vector for each paragraph.

Every paragraph is hashed to a vector of 16-bit numbers and the vectors are
summed modulo 2**16.  So equal paragraphs in any order give an equal
fingerprint, and a paragraph is put in or taken out without reading the rest.
The first numbers of a vector are a cryptographic hash, for equality.  In the
others each word sequence of the paragraph adds or takes one at a hashed
place, so that the angle between two fingerprints tells how much text the
documents share.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT, SHARED = 16, 128
SEQUENCE = 3
PAIRS = """doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,
    near_edited double, near_next double"""


def fingerprint(text: str) -> np.ndarray:
    """The sum of the vectors of the text's ``\\n``-split paragraphs."""
    paragraphs = text.encode().split(b"\n")
    digests = b"".join(hashlib.blake2b(p, digest_size=2 * EXACT).digest() for p in paragraphs)
    exact = np.frombuffer(digests, "<u2").reshape(-1, EXACT).sum(0, dtype="u8")
    # Zeros after each paragraph keep its sequences apart from the next one's.
    words = [w for p in paragraphs for w in (*map(zlib.crc32, p.split()), *[0] * (SEQUENCE - 1))]
    hashed = np.array(words, "u8")
    mixed = np.zeros(len(hashed) - SEQUENCE + 1, "u8")
    for i in range(SEQUENCE):
        mixed = (mixed ^ hashed[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed = mixed[hashed[: len(mixed)] != 0]
    places = (mixed % np.uint64(2 * SHARED)).astype("i8")
    counts = np.bincount(places, minlength=2 * SHARED)
    return np.concatenate([exact, (counts[:SHARED] - counts[SHARED:]).astype("u8")]).astype("u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, else the cosine of the shared part's angle, 0 where it is negative."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[EXACT:].view("i2").astype(float) for v in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / size))) if size else 0.0


def compare_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document against its edited text and the next document, from rows in order within each range."""
    last = None
    for rows in batches:
        found = []
        for row in zip(rows["range"], rows["follower"], rows["doc_id"], rows["text"].fillna("")):
            this = (*row, fingerprint(row[3]))
            if last and not last[1] and last[0] == this[0]:
                found.append(compare(*last[2:], *this[3:]))
            last = this
        yield pd.DataFrame(found, columns=[c.split()[0] for c in PAIRS.split(",")]).astype({"doc_id": "Int64"})


def compare(doc_id: int, text: str, own: np.ndarray, next_text: str, next_own: np.ndarray) -> tuple:
    third = len(text) // 3
    edited = text[: len(text) - third] + next_text[:third]
    changed = fingerprint(edited) if third else own
    sha256 = hashlib.sha256(edited.encode()).hexdigest()
    shown = (v.astype("<u2").tobytes().hex() for v in (own, changed))
    return doc_id, len(text), sha256, *shown, likeness(own, changed), likeness(own, next_own)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text), its edited text, and compare with the next one.

    The next document is the one with the next smaller doc_id; after the last
    comes the first.  The edited text has the last third of its characters
    replaced by as many from the start of the next document.  Null texts count
    as empty, null ids come last, and repeated rows follow each other.

    Documents are dealt out by ranges of ids, so each text is shuffled once;
    the first document of each range is also given to the range before it.
    """
    spark = docs.sparkSession
    n_ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n_ranges for i in range(1, n_ranges + 1)]
    ids = docs.agg(F.percentile_approx("doc_id", shares, 20 * n_ranges).alias("tops"), F.max("doc_id").alias("last")).first()
    no_ids = ids["last"] is None
    tops = np.unique(np.array([*(ids["tops"] or []), ids["last"] or 0], "int64"))

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        """The range of each id; for the first of a range also the one that it follows."""
        known = ids.fillna(tops[0]).astype("int64").to_numpy()
        own = np.searchsorted(tops, known)
        first = (tops[np.minimum(own, len(tops) - 1)] == known) & (ids.notna().to_numpy() | no_ids)
        return pd.Series([[a, (a + 1) % len(tops)] if f else [a] for a, f in zip(own.tolist(), first)])

    placed = docs.select("doc_id", "text", F.posexplode(ranges("doc_id")).alias("follower", "range"))
    ordered = placed.repartition("range").sortWithinPartitions("range", "follower", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInPandas(compare_in_order, PAIRS)
