"""Verdicts on URLs: explicit rules first, then what the link graph says about the host.

Trust flows from hosts that the rules allow to the hosts they link to; distrust
flows against the links, from blocked hosts to those that link to them.  Both
are personalised PageRanks in which a link counts by how many its host has, so that one
link among many to a blocked host does little harm, and a host whose distrust outweighs its trust is
blocked.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.session import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def after_scheme(url: str | Column) -> Column:
    """What follows the first ``://``; empty for a null URL and one without it."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.coalesce(F.locate("://", url), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: str | Column) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, else null.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  The rules become part of the query plan: hundreds are fine.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        below = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(below & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between different hosts, from the pages' own ``href`` addresses."""
    linked = pages.select(host_of("url").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("to"))
    dst = host_of(F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).otherwise(F.col("to")))
    links = linked.select("src", dst.alias("dst")).where("src <> '' AND dst <> '' AND src <> dst")
    return links.distinct()


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, stop_below: float = 0.02) -> DataFrame:
    """Personalised PageRank of (kind, host) from ``seeds`` (kind, host, mass) over ``links`` (kind, src, dst, n_out).

    A link passes on the mass of ``src``, divided by ``n_out``.

    The mass on its way moves on link by link, losing a share each time, until
    less than ``stop_below`` of the seeds' mass is left.
    """
    shared = saved(links)
    moving = saved(seeds)
    start = total = moving.agg(F.sum("mass")).first()[0] or 0.0
    ranks = moving
    while total > stop_below * start:
        arrived = moving.withColumnRenamed("host", "src").join(shared, ["kind", "src"])
        moving = arrived.groupBy("kind", F.col("dst").alias("host")).agg(F.sum(damping * F.col("mass") / F.col("n_out")).alias("mass"))
        moving = saved(moving)
        total = moving.agg(F.sum("mass")).first()[0] or 0.0
        if total:
            ranks = saved(ranks.union(moving).groupBy("kind", "host").agg(F.sum("mass").alias("mass")))
    return ranks


def host_ranks(judged: DataFrame, links: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of hosts, from pages (host, verdict or null) and links (src, dst).

    Each host with pages that a rule decides is a seed of mass one, shared out by
    how many of these are allowed and blocked.
    """
    decided = judged.where("host <> '' AND verdict IS NOT NULL").groupBy("host").agg(F.avg((F.col("verdict") == "allow").cast("int")).alias("allowed"))
    seeds = decided.select(F.expr("stack(2, 'trust', host, allowed, 'distrust', host, 1 - allowed) AS (kind, host, mass)")).where("mass > 0")
    links = links.join(links.groupBy("src").agg(F.count("*").alias("n_out")), "src")
    forward = links.select(F.lit("trust").alias("kind"), "src", "dst", "n_out")
    against = links.select(F.lit("distrust"), "dst", "src", "n_out")
    ranks = propagate(seeds, forward.union(against))
    mass = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("mass"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*mass.values())


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per page (page_id, url, html): page_id, host, path, rule, verdict, and the host's trust and distrust.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  Where no rule
    fits, a host with more distrust than trust is blocked and any other is
    allowed, unknown and empty hosts too.  Repeated pages are judged alike.
    """
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = urls.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    urls = urls.withColumn("verdict", ruled)
    ranks = host_ranks(urls, host_links(pages))
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return urls.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "trust", "distrust"
    )
