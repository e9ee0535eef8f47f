"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.session import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``links`` has two columns of node numbers, in either direction and with
    repeats; links of a node to itself and links with a null are left out.
    Each round ties every node's neighbours to the smallest of them, first
    those above the node, then those below it, until nothing changes.  Nodes
    with very many links are summed up before any shuffle.
    """
    a, b = map(F.col, links.columns)
    stars = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    before = None
    while before != (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()):
        before = now
        both = stars.union(stars.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        above = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        above = above.distinct()
        least = above.groupBy("node").agg(F.min("low").alias("least"))
        below = above.join(least, "node")
        below = below.select("low", "least").where("low > least").union(below.select("node", "least"))
        stars = saved(below.toDF("node", "low").distinct())
    return stars.withColumnRenamed("low", "component")
