"""Allow or block pages by rules on hosts and paths, and by trust between hosts.

Pages that no rule fits are judged by their host. Trust starts at hosts with
allowed pages and follows links, as personalised PageRank; distrust starts at
hosts with blocked pages and goes against the links, since who links to a bad
host is suspect. A host is blocked when distrust makes up most of what
reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.llm.lineage import settled

_STEPS_KEPT = 4


def url_host(url: Column) -> Column:
    """The host after ``://``, A to Z lower-cased; empty for a null or other text."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; empty for a null or other text."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(rule, verdict)`` that fits, as a struct; null if none does.

    A rule is a host and the start of a path, like ``example.org/es/``; it
    fits the host and all its subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host_column: str, html_column: str) -> DataFrame:
    """``(source, target, weight)`` between different hosts.

    The weight counts the links in the pages that name a host, with a scheme
    or as ``//host``. A host and the domain right above it are linked both
    ways once, as they share an owner.
    """
    linked = F.regexp_extract_all(html_column, F.lit(r"""(?i)\shref\s*=\s*["']?\s*(?:[a-z]+:)?(//[^/?#"'\s>]+)"""), F.lit(1))
    links = pages.select(F.col(host_column).alias("source"), F.explode(linked).alias("url"))
    links = links.select("source", url_host(F.concat(F.lit(":"), "url")).alias("target")).groupBy("source", "target").count()
    hosts = pages.select(F.col(host_column).alias("source")).distinct()
    above = hosts.select("source", F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1).alias("target"))
    below = above.select(F.col("target").alias("source"), F.col("source").alias("target"))
    owners = above.unionByName(below).withColumn("count", F.lit(1).cast("bigint"))
    return (
        links.unionByName(owners)
        .where("source <> '' AND target <> '' AND source <> target")
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )


def host_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``(host, trust, distrust)`` for the hosts that either reaches.

    ``seeds(host, trust, distrust)`` has the mass that starts at each host,
    ``links(source, target, weight)`` where it goes: trust forwards, distrust
    backwards, split by weight. Each step passes ``damping`` of it on, until
    no host gets more than ``tolerance`` of its mass from the last step. A
    host just reached has all its mass from there, so every host is reached.
    """
    ways = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    )
    total = ways.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    ways = settled(ways.join(total, ["kind", "source"]).withColumn("share", F.col("weight") / F.col("total")))
    start = settled(
        seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass"))
        .where("mass > 0")
        .withColumn("mass", F.col("mass") * (1 - damping))
    )
    ranks = start.withColumn("moved", F.col("mass"))
    while not ranks.where(F.col("moved") > tolerance * F.col("mass")).isEmpty():
        for _ in range(_STEPS_KEPT):
            parts = [(F.col(part) * F.col("share") * damping).alias(part) for part in ("mass", "moved")]
            passed = ranks.withColumnRenamed("host", "source").join(ways, ["kind", "source"])
            passed = passed.select(F.col("target").alias("host"), "kind", *parts)
            ranks = start.withColumn("moved", F.lit(0.0)).unionByName(passed)
            ranks = ranks.groupBy("host", "kind").agg(F.sum("mass").alias("mass"), F.sum("moved").alias("moved"))
        ranks = settled(ranks)

    def mass(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)

    return ranks.groupBy("host").agg(mass("trust"), mass("distrust"))


def url_verdicts(
    pages: DataFrame,
    id_column: str,
    url_column: str,
    html_column: str,
    rules: list[tuple[str, str]],
    most_distrust: float = 0.75,
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest fitting rule decides. Without one, a page is blocked if at
    least ``most_distrust`` of the mass that reaches its host is distrust,
    and else allowed, also when nothing reaches the host. Null urls have an
    empty host and path, null pages no links.
    """
    judged = pages.select(
        F.col(id_column).alias("id"),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
        F.col(html_column).alias("html"),
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))

    def ruled(verdict: str) -> Column:
        return F.count_if(F.col("found.verdict") == verdict).cast("double")

    seeds = judged.where("host <> ''").groupBy("host").agg(ruled("allow").alias("trust"), ruled("block").alias("distrust"))
    trust = host_trust(settled(host_links(judged, "host", "html")), seeds)
    blocked = settled(trust.where(F.col("distrust") >= most_distrust * (F.col("trust") + F.col("distrust"))).select("host"))
    return judged.join(blocked.withColumn("bad", F.lit(True)), "host", "left").select(
        "id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
    )
