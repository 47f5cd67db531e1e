"""Allow or block URLs: by rules for hosts and paths, and else by trust that spreads over links between hosts.

Trust starts at hosts that have an allow rule and follows the links, as
personalised PageRank. Distrust starts at hosts that are blocked as a whole and
goes against the links: who links to a blocked host is suspect. A host is
blocked when its distrust clearly exceeds its trust.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.session import run_folder
from barframe.sources.store import stage

# Share of a host's score that moves on with every step, and the number of steps.
DAMPING = 0.6
STEPS = 8
# Distrust as a share of a host's whole score from which it is blocked, and the least distrust that counts.
BLOCK_SHARE = 0.6
LEAST_DISTRUST = 0.01
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def domains(host: Column) -> Column:
    """The host and every domain above it."""
    parts = F.split(host, r"\.")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules of its domains: rule, path and verdict, longest rule first."""
    rules = rules.select(
        F.split_part("rule", F.lit("/"), F.lit(1)).alias("domain"),
        F.struct(
            F.length("rule").alias("size"),
            "rule",
            F.expr("substring(rule, locate('/', rule))").alias("path"),
            "verdict",
        ).alias("r"),
    )
    fitting = hosts.select("host", F.explode(domains(F.col("host"))).alias("domain")).join(rules, "domain")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_set("r"), asc=False).alias("rules"))


def host_edges(pages: DataFrame, html: str) -> DataFrame:
    """Links between hosts with their number: those in the pages, and from each host to the domain above it."""
    linked = pages.select("host", F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("to"))
    linked = linked.select("host", lower_ascii(F.col("to")).alias("to"))
    above = pages.select("host", F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("to"))
    return linked.union(above).where("host != '' and to != '' and host != to").groupBy("host", "to").agg(F.count("*").alias("n"))


def spread(edges: DataFrame, seeds: DataFrame, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank for both kinds at once: ``kind``, ``host`` and ``score``.

    ``edges`` (kind, host, to, n) give away each host's score in proportion to n.
    Incoming shares are added up before they move, so a host that everyone
    links to is no burden for one task.
    """
    spark = edges.sparkSession
    total = edges.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    edges = stage(edges.join(total, ["kind", "host"]).withColumn("part", F.col("n") / F.col("total")), run_folder(spark, "host-links"))
    seeds = stage(seeds, run_folder(spark, "host-seeds"))
    scores = seeds
    for _ in range(steps):
        moved = scores.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("score") * F.col("part")).alias("score"))
        start = seeds.withColumn("score", (1 - damping) * F.col("score"))
        scores = stage(moved.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score")), run_folder(spark, "host-scores"))
    return scores


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without html, with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` has ``rule`` (domain and start of the path, like ``example.com/de/``)
    and ``verdict`` (allow or block). The longest rule that fits decides; of
    equal rules, block. A URL without a host fits no rule and is allowed, as is
    any host that neither trust nor distrust reaches. Repeated rows stay repeated;
    columns of the added names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    host, path = split_url(F.col(url))
    rest = [c for c in pages.columns if c != html and c not in added]
    judged = pages.select(*rest, host.alias("host"), path.alias("path"))
    linking = pages.select(host.alias("host"), F.col(html))
    hosts = judged.groupBy("host").agg(F.count("*").alias("pages"))
    edges = host_edges(linking, html)
    edges = edges.select(F.lit("trust").alias("kind"), "host", "to", "n").union(
        edges.select(F.lit("distrust"), F.col("to"), F.col("host"), "n")
    )
    ruled = host_rules(hosts, rules)
    # A host's seed: trusted if any part of it is allowed; distrusted if blocked whole and nothing of it is allowed.
    allowed = F.exists("rules", lambda r: r["verdict"] == "allow")
    blocked = F.exists("rules", lambda r: (r["verdict"] == "block") & (r["path"] == "/"))
    seeds = ruled.select(F.when(allowed, "trust").when(blocked, "distrust").alias("kind"), "host", F.lit(1.0).alias("score"))
    scores = spread(edges, seeds.where("kind is not null"))
    scores = scores.groupBy("host").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust"))
    )
    found = judged.join(hosts.select("host").join(ruled, "host", "left").join(scores, "host", "left"), "host")
    rule = F.get(F.filter("rules", lambda r: F.startswith("path", r["path"])), F.lit(0))
    trust, distrust = (F.coalesce(kind, F.lit(0.0)) for kind in ("trust", "distrust"))
    suspect = (distrust >= LEAST_DISTRUST) & (distrust >= BLOCK_SHARE * (trust + distrust))
    found = found.withColumn("fit", rule)
    return found.select(
        *rest,
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
