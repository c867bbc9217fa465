"""Judging web addresses by rules, and by who links to whom.

Rules name hosts and paths that are allowed or blocked.  Hosts that no rule covers are
judged by the link graph: trust flows from allowed pages along links (personalised
PageRank), distrust from blocked ones against them, since who links to bad sites is likely
bad.  A host is blocked where distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.session import materialize


def host_of(url: Column) -> Column:
    """Host of a URL with its ASCII letters in lower case; empty for null or without ``://``."""
    rest = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL, from the slash after the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target): the address of a page and each absolute address that it links to."""
    links = F.regexp_extract_all(F.col(f"`{html}`"), F.lit("(?i)\\bhref\\s*=\\s*[\"']?([a-z]+://[^\"'\\s>]+)"), F.lit(1))
    return pages.select(F.col(f"`{url}`").alias("source"), F.explode(links).alias("target"))


def host_edges(links: DataFrame) -> DataFrame:
    """(source, target, n_links) between different hosts, from links between pages."""
    hosts = links.select(host_of(F.col("source")).alias("source"), host_of(F.col("target")).alias("target"))
    hosts = hosts.filter("source != target and source != '' and target != ''")
    return hosts.groupBy("source", "target").agg(F.count("*").alias("n_links"))


def propagate(edges: DataFrame, seeds: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """(kind, host, rank): personalised PageRank of every host that a seed reaches.

    ``edges`` has (kind, source, target, n_links) and ``seeds`` (kind, host, weight); each kind is
    a graph of its own, whose ranks add up to 1.  A host without links to others passes on
    nothing, which scales all ranks alike and is made good at the end.  Every fourth step is
    written to the shared folder.
    """
    out = edges.groupBy("kind", "source").agg(F.sum("n_links").alias("out"))
    edges = materialize(edges.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (damping * F.col("n_links") / F.col("out")).alias("share")), "host-edges")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = materialize(seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank")), "seeds")
    ranks = seeds
    for step in range(1, steps + 1):
        passed = edges.join(ranks, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
        ranks = seeds.withColumn("rank", F.col("rank") * (1 - damping)).union(passed).groupBy("kind", "host").agg(
            F.sum("rank").alias("rank"))
        if step % 4 == 0 or step == steps:
            ranks = materialize(ranks, "ranks")
    total = ranks.groupBy("kind").agg(F.sum("rank").alias("total"))
    return ranks.join(total, "kind").select("kind", "host", (F.col("rank") / F.col("total")).alias("rank"))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): for every host that a rule's host covers, all such rules.

    ``rules`` has (rule, verdict), a rule being a host and the start of a path; without a
    slash it covers all paths."""
    named = rules.select(F.lower(F.substring_index("rule", "/", 1)).alias("covers"), F.struct(
        F.length("rule").alias("length"), F.expr("if(instr(rule, '/') > 0, substring(rule, instr(rule, '/')), '')").alias("path"), "rule", "verdict").alias("r"))
    labels = F.split("host", "[.]")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (hosts.select("host", F.explode(suffixes).alias("covers")).join(named, "covers")
            .groupBy("host").agg(F.collect_set("r").alias("rules")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Iterable[tuple[str, str]] | DataFrame, url: str = "url",
               tolerance: float = 1.0, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` ('allow' or 'block'), ``trust`` and ``distrust``.

    ``rules`` are pairs like ``("example.org/en/", "allow")``.  A rule covers a host and its subdomains
    where the path starts with the rule's; the longest decides.  Without one, a host is blocked
    if its distrust exceeds ``tolerance`` times its trust; a host that neither reaches is allowed.
    ``links`` has the (source, target) addresses of links.  A null address or one without ``://`` has
    an empty host and path and is allowed.  Repeated pages and links count as often as they occur.
    """
    new = ["host", "path", "rule", "verdict", "trust", "distrust"]
    own = [c for c in keep or pages.columns if c.lower() not in new]
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "rule string, verdict string")
    rows = pages.select(F.struct(F.lit(None).alias("_"), *(F.col(f"`{c}`") for c in own)).alias("row"),
                        host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    known = materialize(host_rules(rows.select("host").distinct(), rules), "host-rules")
    fits = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))

    seeds = rows.select("host", "path").join(known, "host").select("host", fits["verdict"].alias("kind"))
    seeds = seeds.filter("kind is not null").groupBy("kind", "host").agg(F.count("*").alias("weight"))
    edges = materialize(host_edges(links), "host-links")
    both = edges.select(F.lit("allow").alias("kind"), "source", "target", "n_links").union(
        edges.select(F.lit("block"), "target", "source", "n_links"))
    ranks = propagate(both, seeds).groupBy("host").agg(*(
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(name)
        for kind, name in (("allow", "trust"), ("block", "distrust"))))
    hosts = materialize(known.join(ranks, "host", "full"), "hosts")

    judged = rows.join(hosts, "host", "left").withColumn("best", fits)
    bad = F.coalesce(F.col("distrust") > tolerance * F.col("trust"), F.lit(False))
    return judged.select(
        *(F.col(f"row.`{c}`") for c in own), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        *(F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("trust", "distrust")))
