"""Ranked search for the words of a query, exact, with upper bounds from hashed max-sketches.

A document's score for a query is the sum over the query's terms of the term's
weight (rare terms weigh more) times its impact in the document (more
occurrences and shorter documents count more).  The index keeps with each
document a sketch: every term's impact is written to one cell in each of two rows, and
a cell keeps the greatest.  The lesser of a term's two cells is never below
its impact, so that a few lookups bound the score of any query.  Documents are
then scored exactly by descending bound, until no bound reaches the k-th best score.

Queries are taken in blocks, each block against all documents.  A task keeps the
k best documents of each query; only these leave it.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsift.session import scratch_dir

# ASCII letters in lower case, digits and all bytes of other characters make terms; the rest separates them.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
CELLS, STEP = 4, 4096  # least cells of a row for each distinct term, and the impact that one unit of a cell stands for
DOCUMENTS, ALL_TERMS = " documents", " terms"  # names of totals; no term has a space


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def cells_of(term: bytes) -> tuple[int, int]:
    """The term's place in either row, before it is cut to the size of the row."""
    hashed = zlib.crc32(term)
    return hashed, hashed * 0x9E3779B1 >> 15 & 0xFFFFFFFF


@dataclass
class Collection:
    """How many documents have a term, how many terms they have in all, and how many documents have each term asked for."""

    n_docs: int
    n_terms: int
    having: dict[bytes, int] = field(default_factory=dict)

    def damping(self, size: int) -> int:
        """What a document of ``size`` terms sets against its occurrences: 100 for one of average size."""
        return 50 + 50 * size * self.n_docs // self.n_terms

    def weight(self, term: bytes) -> int:
        return floor(1000 * log((2 * self.n_docs + 2) / (2 * self.having.get(term, 0) + 1)))


def impact(times: int | np.ndarray, damping: int) -> int | np.ndarray:
    """How much a term that occurs so many times counts in a document."""
    return 1_000_000_000 * times // (1000 * times + 20 * damping)


def survey(docs: DataFrame, asked: frozenset[bytes]) -> Collection:
    """Counts over all of ``docs``; each task sums up its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if own := terms(text.as_py()):
                    found[DOCUMENTS] += 1
                    found[ALL_TERMS] += len(own)
                    found.update(t.decode() for t in asked.intersection(own))
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r["term"]: r["n"] for r in counted.collect()}  # a row for each term asked for
    return Collection(totals.pop(DOCUMENTS, 0), totals.pop(ALL_TERMS, 0), {t.encode(): n for t, n in totals.items()})


def sketch(text: str | None, collection: Collection) -> bytes | None:
    """Both rows of a document's sketch, as wide as its distinct terms need; None without a term."""
    own = Counter(terms(text))
    if not own:
        return None
    width = 1 << (CELLS * len(own) - 1).bit_length()
    impacts = impact(np.fromiter(own.values(), "int64", len(own)), collection.damping(own.total())) // STEP + 1
    rows = np.zeros((2, width), "u1")
    for row, places in zip(rows, np.array([cells_of(t) for t in own]).T & (width - 1)):
        np.maximum.at(row, places, impacts.astype("u1"))
    return rows.tobytes()


def build_index(docs: DataFrame, collection: Collection) -> DataFrame:
    """The documents that have a term, with their sketches, as a stored table: doc_id, text, sketch."""

    def add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([sketch(t.as_py(), collection) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=["doc_id", "text", "sketch"])

    rows = docs.select("doc_id", "text")
    folder = scratch_dir(docs.sparkSession, "index")
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, sketch binary"
    rows.mapInArrow(add_sketches, kind).where("sketch IS NOT NULL").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class Query:
    """A query's terms with their weights, and the best documents so far as (-score, id is null, id)."""

    weights: dict[bytes, int]
    best: list[tuple] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.cells = np.array([cells_of(t) for t in self.weights], "int64").reshape(-1, 2).T
        self.steps = np.array(list(self.weights.values()), "f8") * STEP

    def score(self, own: Counter[bytes], damping: int) -> int:
        return sum(self.weights[t] * impact(own[t], damping) for t in self.weights.keys() & own.keys())

    def least(self, k: int) -> int:
        """The score that a further document must reach."""
        return -self.best[k - 1][0] if len(self.best) >= k else 1


def bounds(sketches: list[bytes], queries: list[Query]) -> np.ndarray:
    """An upper bound of each query's score (rows) for each document (columns)."""
    sizes = np.array([len(s) for s in sketches])
    found = np.zeros((len(queries), len(sketches)))
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        cells = np.frombuffer(b"".join([sketches[i] for i in alike]), "u1").reshape(len(alike), 2, size // 2)
        for row, query in zip(found, queries):
            a, b = query.cells & (size // 2 - 1)
            row[alike] = np.minimum(cells[:, 0, a], cells[:, 1, b]) @ query.steps
    return found


def best_of_tasks(index: DataFrame, queries: list[Query], collection: Collection, k: int, at_once: int = 32) -> DataFrame:
    """The ``k`` best documents of each query within every task: query (its number), doc_id, score."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        for batch in batches:
            kind, ids, texts = batch.schema.field("doc_id").type, batch.column("doc_id"), batch.column("text")
            counted: dict[int, tuple[Counter[bytes], int]] = {}
            for query, bound in zip(queries, bounds(batch.column("sketch").to_pylist(), queries)):
                hopeful = np.flatnonzero(bound >= query.least(k))
                hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
                for some in batched(hopeful.tolist(), at_once):
                    least = query.least(k)
                    if bound[some[0]] < least:
                        break
                    for i in some:
                        if i not in counted:
                            own = Counter(terms(texts[i].as_py()))
                            counted[i] = own, collection.damping(own.total())
                        score = query.score(*counted[i])
                        if score >= least:
                            doc_id = ids[i].as_py()
                            query.best.append((-score, doc_id is None, doc_id))
                    query.best = sorted(query.best)[:k]
        found = [(number, *one) for number, query in enumerate(queries) for one in query.best]
        if found:
            number, score, _, doc_id = zip(*found)
            columns = [pa.array(number, pa.int64()), pa.array(doc_id, kind), pa.array([-s for s in score], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return index.mapInArrow(rank, f"query long, doc_id {index.schema['doc_id'].dataType.simpleString()}, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50, block: int = 1000) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has columns doc_id and text, ``items`` item_id and text.  Rows of one
    item_id are one query.  Only scores above 0 count; equal ones are ranked by
    doc_id, nulls last.  Texts that are null or have no term are found by
    nothing and find nothing.  Repeated documents are ranked one by one.
    """
    spark = docs.sparkSession
    ids = items.select("item_id").schema
    kind = f"item_id {ids[0].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    asked: dict[object, set[bytes]] = defaultdict(set)
    results, index = [spark.createDataFrame([], kind)], None
    for row in items.select("item_id", "text").toLocalIterator():
        asked[row["item_id"]].update(terms(row["text"]))
    for some in batched(asked.items(), block):
        collection = survey(docs, frozenset().union(*(own for _, own in some)))
        if not collection.n_docs:
            break
        index = index or build_index(docs, collection)
        queries = [Query({t: collection.weight(t) for t in sorted(own) if t in collection.having}) for _, own in some]
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(some)], f"query long, item_id {ids[0].dataType.simpleString()}")
        found = best_of_tasks(index, queries, collection, k)
        order = (F.desc("score"), F.asc_nulls_last("doc_id"))
        # First the best of each of 64 parts of the tasks, so that no task ranks what all others found.
        part = Window.partitionBy("query", F.col("part")).orderBy(*order)
        found = found.withColumn("part", F.spark_partition_id() % 64).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))  # ``block`` names
    return reduce(DataFrame.unionAll, results)
