"""Best-fit packing of documents into sequences of a fixed number of tokens.

Which documents share a sequence depends only on their lengths, and there are
no more lengths than tokens in a sequence.  So the packing is planned on the
number of pieces of each length, and each piece then takes the planned slot of
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.llm.frames import slices
from wordsift.llm.word_tokens import word_tokens
from wordsift.session import saved

RANKED_TOGETHER = 50_000
PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
SLOTS = "length long, first_rank long, n long, first_sequence long, offset long"


def token_pieces(text: str | Column, tokenizer_json: str, end_id: int, most: int) -> Column:
    """The pieces of a text's ids with ``end_id`` after them: one, or several of ``most`` tokens.

    Of a longer text the first piece takes what is left over.  A null text
    counts as empty: one piece that holds ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")

    def cut(ids: bytes) -> list[dict]:
        n = len(ids) // 4
        edges = [0, *range(n % most or most, n + 1, most)] if n > most else [0, n]
        return [
            {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        ]

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = word_tokens(tokenizer_json)
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.Series([cut(ids + end) for a, b in slices(texts) for ids in tokens.ids(texts[a:b])], dtype=object)

    return pieces(text)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, longest first, each in the fullest sequence that has room.

    Returns runs (length, first rank, n, first sequence, offset): the n pieces
    from that rank on go to n sequences in a row, all at the same offset.
    Sequences that are equally full are kept as ranges, so the work and the
    number of runs depend on the capacity, not on the number of pieces.
    """
    runs, opened = [], 0
    with_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = next((r for r in range(length, capacity) if with_room[r]), capacity)
            each = room // length  # a sequence stays the fullest one while another piece fits
            if room == capacity:
                first, n = opened, max(1, left // each)
                opened += n
            else:
                first, n = with_room[room].pop()
                if n > (use := max(1, left // each)):
                    with_room[room].append((first + use, n - use))
                    n = use
            each = min(each, left // n)
            for i in range(each):
                runs.append((length, rank, n, first, capacity - room + i * length))
                rank += n
            left -= each * n
            with_room[room - each * length].append((first, n))
    return runs


def pack(pieces: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length`` (1 to ``capacity``).

    ``pieces`` is read twice and must come from stored data.  Ranks within a
    length are taken within hashed buckets of the ``keys``, so a length that
    many pieces share is spread over many tasks.  Repeated rows are packed one
    by one; an empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    n_buckets = 1 + sum(counts.values()) // RANKED_TOGETHER
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy("length", "_bucket").count()
    firsts = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    in_bucket = Window.partitionBy("length", "_bucket").orderBy(*keys)
    ranked = bucketed.join(firsts, ["length", "_bucket"]).withColumn(
        "_rank", F.col("_first") + F.row_number().over(in_bucket) - 1
    )
    # At most a few runs for each length, whatever the number of pieces.
    slots = pieces.sparkSession.createDataFrame(best_fit(counts, capacity), SLOTS)
    return (
        ranked.join(F.broadcast(slots), "length")
        .where("_rank >= first_rank AND _rank < first_rank + n")
        .withColumn("sequence_id", F.expr("first_sequence + _rank - first_rank"))
        .drop("_bucket", "_first", "_rank", "first_rank", "n", "first_sequence")
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset.  Other columns are not read.  A null doc_id is packed like any other.
    """
    pieces = docs.select("doc_id", F.explode(token_pieces("text", tokenizer_json, end_id, capacity)).alias("p"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return pack(saved(pieces.select("doc_id", "p.*")), capacity, ["doc_id", "piece"]).select(
        *columns, "sequence_id", "offset"
    )
