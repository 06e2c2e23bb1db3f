"""URL filtering by fixed rules and by the reputation of a page's host."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public suffixes of more than one label under which names are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "org.uk")
BROADCAST_HOSTS = 100_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A host with all its subdomains and the start of a path, e.g. example.net + /en/."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first :// up to / ? # or the end, A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    The rules are settings, not data: they become part of the expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = LONG_SUFFIXES, z: float = 1.0) -> DataFrame:
    """Estimate each host's share of bad pages from labelled outcomes (host, bad).

    ``bad`` is 1, 0, or null for a page without a label, so that unlabelled
    hosts get an estimate too. Counts are shrunk level by level: suffixes
    towards all pages, registered domains towards their suffix, hosts towards
    their domain. Each level's beta prior has the parent's estimate as mean;
    its strength comes from how much the children differ (method of moments).
    Returns host, pages, bad_pages, bad_rate (posterior mean) and bad_low,
    the mean less ``z`` posterior deviations.
    """
    ending = "|".join(s.replace(".", r"\.") for s in suffixes)
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("k")
    )
    hosts = hosts.withColumn("domain", F.regexp_extract("host", rf"([^.]*\.)?({ending}|[^.]*)$", 0))
    hosts = hosts.withColumn("suffix", F.regexp_extract("domain", rf"({ending}|[^.]*)$", 0)).checkpoint()
    whole = hosts.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("mean")).first()["mean"]
    above = hosts.select("suffix").distinct().withColumn("mean", F.lit(0.5 if whole is None else whole))
    above = _shrink(hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k")), above, "suffix")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    above = _shrink(domains, above.select("suffix", "mean"), "suffix").select("domain", "mean")
    found = _shrink(hosts.select("host", "domain", "n", "k"), above, "domain")
    low = F.col("mean") - F.lit(float(z)) * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return found.select(
        "host", F.col("n").alias("pages"), F.col("k").alias("bad_pages"), F.col("mean").alias("bad_rate"),
        F.greatest(low, F.lit(0.0)).alias("bad_low"),
    )


def _shrink(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Posterior mean and weight of each child under a beta prior around its parent's mean."""
    joined = children.join(parents, key)
    spread = F.col("mean") * (1 - F.col("mean"))
    over, free = joined.agg(
        F.sum((F.col("k") - F.col("n") * F.col("mean")) ** 2 - F.col("n") * spread),
        F.sum(F.col("n") * (F.col("n") - 1) * spread),
    ).first()
    alike = min(max((over or 0.0) / free, 0.005), 0.5) if free else 0.1  # correlation of pages within a child
    prior = 1 / alike - 1
    return (
        joined.withColumn("mean", (F.col("mean") * prior + F.col("k")) / (F.col("n") + prior))
        .withColumn("weight", F.col("n") + F.lit(prior))
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), max_bad: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict and bad_low to ``pages`` (with a url column).

    The longest fitting rule decides; otherwise a host is blocked once the
    lower bound of its bad share exceeds ``max_bad``. A null url, or one
    without ://, has an empty host, which is judged like any other. Repeated
    rows are judged alike. ``outcomes`` (host, bad) may miss hosts: they are
    added without labels.
    """
    judged = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    unlabelled = judged.select("host", F.lit(None).cast("int").alias("bad")).distinct()
    hosts = host_reputation(outcomes.select("host", F.col("bad").cast("int")).unionByName(unlabelled))
    hosts = hosts.select("host", "bad_low").checkpoint()
    few = hosts.count() <= BROADCAST_HOSTS
    own = F.when(F.col("bad_low") > max_bad, "block").otherwise("allow")
    return (
        judged.join(F.broadcast(hosts) if few else hosts, "host", "left")
        .withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce("_rule.verdict", own)).drop("_rule")
    )
