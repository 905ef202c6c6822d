"""URL verdicts from rules, and for the rest from trust and distrust spread over links.

Trust flows from hosts with allowed pages along the links between hosts, as a personalised
PageRank; distrust flows against the links from hosts blocked as a whole. A host's pages without
a rule are blocked where distrust makes up more than half of what reached the host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, written

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, from a path on; ``path`` starts with a slash."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    return F.coalesce(*[F.when(r.fits(host, path), F.lit(value(r))) for r in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.host))], F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b) for every pair of different hosts where a page of ``a`` links to ``b``."""
    return pages.select(host_of(F.col("url")).alias("a"), F.explode(F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("b")).select(
        "a", ascii_lower(F.col("b")).alias("b")).where("a <> '' and a <> b").distinct()


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85,
           rounds: int = 20) -> DataFrame:
    """Personalised PageRank: (host, score) over ``links(a, b)`` from ``seeds(host, weight)``.

    Hosts that nothing reaches are left out. Each round is written to the scratch folder.
    """
    total = seeds.agg(F.sum("weight")).first()[0] or 1.0
    start = written(seeds.select("host", (F.col("weight") / total * (1 - damping)).alias("score")),
                    "seeds")
    if links.isEmpty():
        return start
    degree = links.groupBy("a").agg(F.count("*").alias("degree"))
    weighted = written(links.join(degree, "a"), "links")
    ranks = start
    for _ in range(rounds):
        passed = weighted.join(ranks.withColumnRenamed("host", "a"), "a").select(
            F.col("b").alias("host"), (F.col("score") / F.col("degree") * damping).alias("score"))
        ranks = written(start.unionByName(passed).groupBy("host").agg(
            F.sum("score").alias("score")), "ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], most_distrust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages(page_id, url, html)``.

    The longest fitting rule decides. Without one, the host's share of distrust does; hosts that
    neither trust nor distrust reaches are allowed. A url that is null or has no ``://`` has an
    empty host and path and is allowed.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(
        F.col("url")).alias("path")).withColumns({
            "rule": longest_rule(rules, F.col("host"), F.col("path"), lambda r: r.host + r.path),
            "by_rule": longest_rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict)})
    whole = [r.host + r.path for r in rules if r.verdict == "block" and r.path == "/"]
    seeds = written(judged.groupBy("host").agg(
        F.avg(F.when(F.col("by_rule") == "allow", 1.0).otherwise(0.0)).alias("good"),
        F.avg(F.when(F.col("rule").isin(whole), 1.0).otherwise(0.0)).alias("bad")), "seeds")
    links = written(host_links(pages), "host-links")
    trust = spread(links, seeds.where("good > 0").select("host", F.col("good").alias("weight")))
    distrust = spread(links.select(F.col("b").alias("a"), F.col("a").alias("b")),
                      seeds.where("bad > 0").select("host", F.col("bad").alias("weight")))
    shares = trust.select("host", "score", F.lit(0.0).alias("bad")).unionByName(distrust.select(
        "host", "score", F.col("score").alias("bad"))).groupBy("host").agg(
        (F.sum("bad") / F.sum("score")).alias("distrust"))
    blocked = written(shares.where(F.col("distrust") > most_distrust), "blocked").select(
        "host", F.lit("block").alias("by_links"))
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", "by_links", F.lit("allow")).alias("verdict"))
