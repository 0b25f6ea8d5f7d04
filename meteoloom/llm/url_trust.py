"""Allowing or blocking pages by their host: explicit rules, and trust that
spreads over the graph of hosts.

Personalised PageRank carries trust from hosts that the rules allow along
their links; distrust runs from hosts that the rules block against the links,
to those that lead to them. Both run as joins over a table of host edges, and
a page that no rule decides gets its host's verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.frames import table

DAMPING = 0.85
ROUNDS = 12
SAVE_EVERY = 4  # rounds between checkpoints, which keep the plan short


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def split_urls(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` and ``path`` (both empty where there is no
    ``://``); columns of those names are replaced."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lowered, "path": path})


def apply_rules(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``pages`` with ``rule`` and ``rule_verdict``: the longest rule that
    fits a page's host and path, else null."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))

    def chosen(value) -> F.Column:
        fits = [((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host)))
                & F.startswith("path", F.lit(rule.path)) for rule in longest_first]
        return F.coalesce(F.lit(None).cast("string"),
                          *[F.when(fit, F.lit(value(rule))) for fit, rule in zip(fits, longest_first, strict=True)])
    return pages.withColumns({"rule": chosen(lambda r: r.name), "rule_verdict": chosen(lambda r: r.verdict)})


def host_edges(pages: DataFrame, html: str = "html") -> DataFrame:
    """Edges between different hosts with their weight: source, target, weight.

    A host links to those its pages point to, and a subdomain and the host it
    belongs to link to each other, since one party runs both.
    """
    href = r"""(?i)\b(?:href|src)\s*+=\s*+["']?([a-z][a-z0-9+.-]*+://[^"'\s>]++)"""
    links = (pages.where(F.contains(html, F.lit("://")))
             .select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(html, F.lit(href), F.lit(1))).alias("link")))
    links = split_urls(links, "link").select("source", F.col("host").alias("target"))
    parents = (pages.select("host").distinct()
               .select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("target")))
    both = parents.union(parents.select("target", "source"))
    return (links.union(both).where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust of each host that either reaches: host, trust, distrust.

    ``seeds`` has host, trust and distrust weights. Each kind's weights are
    made to sum to 1 and are where its walk starts again.
    """
    forward = edges.select(F.lit("trust").alias("kind"), "source", "target", "weight")
    backward = edges.select(F.lit("distrust"), F.col("target"), F.col("source"), F.col("weight"))
    steps = forward.union(backward)
    total = steps.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    steps = (steps.join(total, ["kind", "source"])
             .select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total")).alias("share"))
             .checkpoint())
    seed = (seeds.select("host", F.expr("stack(2, 'trust', double(trust), 'distrust', double(distrust)) as (kind, mass)"))
            .where("mass > 0").groupBy("kind", "host").agg(F.sum("mass").alias("mass")))
    sums = seed.groupBy("kind").agg(F.sum("mass").alias("total"))
    seed = seed.join(F.broadcast(sums), "kind").select("kind", "host", (F.col("mass") / F.col("total")).alias("mass")).checkpoint()
    rank = seed
    for done in range(1, rounds + 1):
        moved = rank.join(steps, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("mass") * F.col("share") * damping).alias("mass"))
        restart = seed.withColumn("mass", F.col("mass") * (1 - damping))
        rank = moved.union(restart).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        if done % SAVE_EVERY == 0 and done < rounds:
            rank = rank.checkpoint()

    def of(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 1.0) -> DataFrame:
    """``pages`` with host, path, rule, the host's trust and distrust, and the
    verdict: the rule's, else block where distrust is above ``tolerance``
    times trust, else allow.

    A host seeds trust if the rules allow most of its pages, and distrust if
    they block most of them. Pages without a url have an empty host and are
    allowed. Columns of those names are replaced.
    """
    ruled = apply_rules(split_urls(pages.drop("trust", "distrust", "verdict"), "url"), rules)
    counts = ruled.groupBy("host").agg(F.count("*").alias("pages"), F.count_if(F.col("rule_verdict") == "allow").alias("allowed"),
                                       F.count_if(F.col("rule_verdict") == "block").alias("blocked"))
    seeds = counts.where("host <> ''").select(
        "host", F.when(F.col("allowed") * 2 > F.col("pages"), F.col("allowed")).otherwise(0).alias("trust"),
        F.when(F.col("blocked") * 2 > F.col("pages"), F.col("blocked")).otherwise(0).alias("distrust"))
    ranks = propagate(host_edges(ruled), seeds)
    distrusted = F.coalesce(F.col("distrust"), F.lit(0.0)) > F.coalesce(F.col("trust"), F.lit(0.0)) * tolerance
    return (ruled.join(ranks, "host", "left")
            .withColumn("verdict", F.coalesce("rule_verdict", F.when(distrusted, "block").otherwise("allow")))
            .drop("rule_verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page: page_id, host, path, rule, verdict, and the
    host's trust and distrust."""
    judged = judge_pages(table(spark, root, "pages").select("page_id", "url", "html"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
