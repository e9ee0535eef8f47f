"""Join helpers: size-checked broadcast and salting for hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast.  Dictionary-sized tables stay far
# below it; anything larger is joined by a salted shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Count the side (a cheap aggregate) and say whether it may be broadcast."""
    return df.limit(max_rows + 1).count() <= max_rows


def salt_buckets(n_rows: int, rows_per_bucket: int = 250_000) -> int:
    return max(2, -(-n_rows // rows_per_bucket))


def salted_sides(big: DataFrame, other: DataFrame, n_salt: int, salt_of: str) -> tuple[DataFrame, DataFrame]:
    """Split ``big`` into ``n_salt`` buckets by a hash of ``salt_of``, copy ``other`` into each.

    Joining on the original keys plus ``_salt`` spreads one hot key over
    ``n_salt`` tasks; every pair still meets exactly once.
    """
    big_s = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(n_salt)).cast("int"))
    other_s = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salt - 1))))
    return big_s, other_s
