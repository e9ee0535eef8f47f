"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of eight bytes that differ in at most four bits share at
least four bytes in place.  An inverted index over bytes in place finds the
pairs that can share so many; the shared bytes of each pair are then tallied,
pairs under the guaranteed minimum fall away, and the bits of the rest are
compared.  One byte alone has only 256 values, so each entry of the index
names three bytes, with just enough choices of three that any four shared
bytes contain one of them.

Equal fingerprints count once.  Where very many different ones meet under an
entry, they are tied to each other in stars, not in all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.components import components
from wordsift.llm.frames import free_name
from wordsift.session import saved, written

MOST_BITS = 4
SMALL_GROUP = 16
HASHED_AT_ONCE = 100_000


def simhash(text: str, n_words: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text's word sequences of length ``n_words``, as a signed number.

    A-Z count as a-z and ASCII white space separates words.  A shorter text is
    one sequence, one without words has fingerprint zero.  A bit is set if
    over half of the sequences' XXH64 hashes have it.
    """
    words = text.encode().lower().split()
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - n_words + 1)] if words else []
    ends = (ends[min(n_words, len(words)) - 1 :] - 1).tolist() if words else []
    set_bits = np.zeros(64, "int64")
    for at in range(0, len(starts), HASHED_AT_ONCE):
        part = zip(starts[at : at + HASHED_AT_ONCE], ends[at : at + HASHED_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in part], ">u8")
        set_bits += np.unpackbits(hashes.view("u1")).reshape(-1, 64).sum(0, dtype="int64")
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes(), "big", signed=True)


def simhash_of(text: str | Column, n_words: int) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, n_words) for t in texts.fillna("")], dtype="int64")

    return fingerprints(text)


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions contain one of them.

    With the positions in three rings, they are the triples inside a ring and
    those with two in a ring and one in the next.
    """
    ring = (0, 0, 0, 1, 1, 1, 2, 2)

    def taken(triple: tuple[int, ...]) -> bool:
        a, b, c = (ring[i] for i in triple)
        return a == b == c or (a == b and c == (a + 1) % 3) or (b == c and a == (b + 1) % 3)

    return [t for t in combinations(range(8), 3) if taken(t)]


def index_keys(fingerprint: Column) -> Column:
    """The index entries of a fingerprint: three of its bytes, and which."""
    byte = [F.shiftrightunsigned(fingerprint, 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    triples = enumerate(position_triples())
    return F.array(*[F.lit(n << 24) + byte[a] * 65536 + byte[b] * 256 + byte[c] for n, (a, b, c) in triples])


def near(a: np.ndarray, b: np.ndarray | np.uint64, most_bits: int) -> np.ndarray:
    """Which fingerprints share enough bytes in place, and then differ in few enough bits."""
    differing = np.ascontiguousarray(a ^ b)
    shared = (differing.view("u1").reshape(-1, 8) == 0).sum(1)
    found = shared >= 8 - most_bits
    found[found] = np.bitwise_count(differing[found]) <= most_bits
    return found


def star_links(prints: np.ndarray, ids: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one large group, one for each member at most."""
    left = np.arange(len(prints))
    while len(left) > 1:
        root, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            found = near(prints[left], prints[reached.pop()], most_bits)
            if found.any():
                yield np.full(found.sum(), ids[root]), ids[left[found]]
                reached += left[found].tolist()
                left = left[~found]


def links_under_keys(batches: Iterator[pd.DataFrame], most_bits: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) between the ids of near fingerprints under the same key, from rows in order of the key."""
    held: list[pd.DataFrame] = []
    for last, rows in with_last(batches):
        if not last and len(rows) and (not held or held[0]["key"].iat[0] == rows["key"].iat[-1]):
            held.append(rows)  # may still be one group that goes on
            continue
        rows = pd.concat([*held, rows]) if held else rows
        whole = len(rows) if last else int(np.searchsorted(rows["key"], rows["key"].iat[-1])) if len(rows) else 0
        held = [rows.iloc[whole:]] if whole < len(rows) else []
        key, prints, ids = (rows[c].to_numpy()[:whole] for c in ("key", "fingerprint", "id"))
        prints = prints.astype("int64").view("uint64")
        edges = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]) if whole else np.zeros(1, int)
        sizes = np.diff(edges)
        found = [link for a, n in zip(edges[:-1][sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP])
                 for link in star_links(prints[a : a + n], ids[a : a + n], most_bits)]
        at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
        for step in range(1, SMALL_GROUP):
            at = at[at + step < whole]
            at = at[key[at] == key[at + step]]
            close = at[near(prints[at], prints[at + step], most_bits)]
            found.append((ids[close], ids[close + step]))
        a, b = (np.concatenate(x) for x in zip(*found))
        yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def with_last(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """Each batch with whether it is the last; an end without batches gives none."""
    before = None
    for batch in batches:
        if before is not None:
            yield False, before
        before = batch
    if before is not None:
        yield True, before


def linked_groups(prints: DataFrame, most_bits: int) -> DataFrame:
    """The smallest id that each fingerprint reaches over links: (fingerprint, component_id).

    ``prints`` has one row for each fingerprint, with a unique ``id``; where
    that is null, the fingerprint links nothing.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits can be searched")
    index = prints.where("id IS NOT NULL").select("*", F.explode(index_keys(F.col("fingerprint"))).alias("key"))
    links = index.repartition("key").sortWithinPartitions("key", "id").mapInPandas(
        lambda batches: links_under_keys(batches, most_bits), "a long, b long"
    )
    component = F.coalesce("component", "id").alias("component_id")
    return prints.join(components(links), F.col("id") == F.col("node"), "left").select("fingerprint", component)


def near_duplicates(docs: DataFrame, n_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, its ``fingerprint`` (signed) and ``component_id``.

    Fingerprints that differ in at most ``most_bits`` bits (four at most) are
    linked; ``component_id`` is the smallest doc_id that a document reaches
    over links, itself included.  Null and empty texts share fingerprint zero.
    A null doc_id links nothing, but gets the component of its fingerprint;
    repeated rows are kept.
    """
    prints = saved(docs.select("doc_id", simhash_of("text", n_words).alias("fingerprint")))
    groups = linked_groups(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), most_bits)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, n_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group of near copies, that with the smallest doc_id.

    Repeated rows and rows with a null doc_id are copies like any other; a null
    doc_id comes last.  Null and empty texts are copies of each other.
    """
    row, fingerprint = free_name(docs, "row_number"), free_name(docs, "row_fingerprint")
    # Written, so that the numbers stay the same when a lost task is run again.
    rows = written(docs.select("*", F.monotonically_increasing_id().alias(row), simhash_of("text", n_words).alias(fingerprint)), "rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))).alias("first")
    firsts = rows.groupBy(F.col(fingerprint).alias("fingerprint")).agg(first)
    groups = linked_groups(firsts.select("fingerprint", F.col("first.row").alias("id")), most_bits)
    kept = firsts.join(groups, "fingerprint").groupBy("component_id").agg(F.min("first").alias("first"))
    return rows.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(docs.columns)
