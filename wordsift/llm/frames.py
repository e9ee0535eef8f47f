"""Helpers the corpus operators share: free column names, bounded slices of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of text that one vectorised step inside a task works on.
SLICE_CHARS = 2_000_000


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added while a column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def column_or_null(df: DataFrame, name: str, kind: str = "string") -> Column:
    """The column, or nulls of its type where the table lacks it."""
    return F.col(name).cast(kind) if name in df.columns else F.lit(None).cast(kind)


def slices(texts: Sequence[str], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges that cover ``texts`` in order, each of about ``most`` characters (one text at least)."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
