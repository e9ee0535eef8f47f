"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 and 1 and
the results are normalised: at 1 the mix is the natural one, towards 0 small
sources catch up.  The exponent is found by bisection.  No document is left
out: the largest source is read once, the others are repeated up to their
weight.  A source's documents lie in hashed blocks in a new order on each
pass, and the last pass ends after the block that fills the budget.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.functions.joins import fits_broadcast
from wordsift.llm.frames import free_name
from wordsift.session import saved

BLOCKS = 1000


def find_exponent(shares: DataFrame, evenness: float, most_repeats: float) -> float:
    """The largest exponent whose weights have at least ``evenness`` of the greatest entropy.

    It is raised where the smallest source would be read more than
    ``most_repeats`` times.  ``shares`` has one row (share) per source.
    Each pass over it halves the interval four times.
    """
    limits = shares.agg(F.min("share"), F.max("share"), F.count("*")).first()
    if limits[2] < 2 or limits[0] == limits[1]:
        return 1.0
    log_share = F.log("share")
    low, high = 0.0, 1.0
    for _ in range(3):
        tried = np.linspace(low, high, 17).tolist()
        sums = [F.struct(F.sum(F.exp(a * log_share)), F.sum(log_share * F.exp(a * log_share))) for a in tried]
        entropies = [math.log(z) - a * s / z for a, (z, s) in zip(tried, shares.agg(*sums).first())]
        enough = [a for a, h in zip(tried, entropies) if h >= evenness * math.log(limits[2])]
        low = max(enough, default=low)
        high = min([a for a in tried if a > low], default=high)
    low_repeats, high_repeats = low, 1.0
    repeats = lambda a: (limits[1] / limits[0]) ** (1 - a)
    while repeats(low_repeats) > most_repeats and high_repeats - low_repeats > 1e-6:
        middle = (low_repeats + high_repeats) / 2
        low_repeats, high_repeats = (middle, high_repeats) if repeats(middle) > most_repeats else (low_repeats, middle)
    return high_repeats if repeats(low) > most_repeats else low


def block_of(doc_id: Column, copy: Column, blocks: int) -> Column:
    """The block of a document in the order of one pass."""
    return F.pmod(F.xxhash64(doc_id, copy.cast("int")), F.lit(blocks)).cast("int")


def plan_sources(sizes: DataFrame, evenness: float, most_repeats: float, blocks: int = BLOCKS) -> DataFrame:
    """Per source: its share, weight, number of whole passes, and the blocks of the pass after them.

    ``sizes`` (source, doc_id, n_tokens) is read several times and must come
    from stored data.
    """
    totals = saved(sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"))
    whole = totals.agg(F.sum("tokens")).first()[0] or 1
    shares = totals.withColumn("share", F.col("tokens") / F.lit(float(whole)))
    exponent = find_exponent(shares, evenness, most_repeats)
    sums = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    passes = F.pow(F.col("share") / F.lit(sums[1] or 1.0), F.lit(exponent - 1.0))
    plan = shares.withColumn("weight", F.pow("share", F.lit(exponent)) / F.lit(sums[0] or 1.0))
    plan = plan.withColumn("whole_passes", F.floor(passes + 1e-9).cast("int"))
    plan = plan.withColumn("rest", F.greatest(F.lit(0.0), passes - F.col("whole_passes")) * F.col("tokens"))
    # Blocks are summed within their source: at most ``blocks`` rows each, whatever the source's size.
    last = plan.select(F.col("source").alias("_source"), "whole_passes", "rest")
    by_pass = sizes.join(last, F.expr("source <=> _source")) if not fits_broadcast(last) else sizes.join(
        F.broadcast(last), F.expr("source <=> _source")
    )
    filled = by_pass.groupBy("source", "rest", block_of(F.col("doc_id"), F.col("whole_passes"), blocks).alias("block")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
    ends = filled.withColumn("so_far", so_far).where("so_far - tokens / 2 <= rest AND rest > 0")
    ends = ends.groupBy(F.col("source").alias("_source")).agg((F.max("block") + 1).alias("last_blocks"))
    return plan.join(ends, F.expr("source <=> _source"), "left").select(
        "source", "share", "weight", "whole_passes", F.coalesce("last_blocks", F.lit(0)).alias("last_blocks")
    )


def mix_sources(docs: DataFrame, n_tokens: Column, evenness: float = 0.9, most_repeats: float = 2.0,
                blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with every row as often as its source's weight asks, in new columns ``mix_copy`` and ``mix_order``.

    ``n_tokens`` measures a document.  Sorted by ``mix_order`` (0 to 1), every
    stretch of the rows holds the sources in their target weights.  A null
    source is a source of its own, and one without tokens is read once.  The
    new columns' names get an underscore where the table has them already.
    """
    sizes = saved(docs.select("source", "doc_id", F.coalesce(n_tokens, F.lit(0)).cast("long").alias("n_tokens")))
    plan = saved(plan_sources(sizes, evenness, most_repeats, blocks))
    copy, order = free_name(docs, "mix_copy"), free_name(docs, "mix_order")
    names = {n: free_name(docs, f"_{n}") for n in ("source", "whole_passes", "last_blocks")}
    plan = plan.select(*[F.col(n).alias(new) for n, new in names.items()])
    plan = F.broadcast(plan) if fits_broadcast(plan) else plan
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col(names["source"])), "left")
    whole, last = F.coalesce(names["whole_passes"], F.lit(1)), F.coalesce(names["last_blocks"], F.lit(0))
    more = (block_of(F.col("doc_id"), whole, blocks) < last).cast("int")
    rows = joined.withColumn(copy, F.explode(F.sequence(F.lit(0), whole + more - 1)))
    place = F.col(copy) * blocks + block_of(F.col("doc_id"), F.col(copy), blocks) + 0.5
    return rows.withColumn(order, place / (whole * blocks + last)).drop(*names.values())
