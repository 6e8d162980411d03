"""URL rules, and trust that spreads over the links between hosts."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Share of its mass that a host passes on to the hosts it links to.
DAMPING = 0.85

#: Trust has settled when less than this many pages' worth is still moving.
MOVING_PAGES = 0.01

#: Passes between two stored tables of masses.
PASSES = 4

#: A host is blocked when distrust exceeds this share of all mass on it.
BLOCKED_SHARE = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of a short list of (host, path, verdict) rules that fits, as ``{rule, verdict}``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*[F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                               F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered],
                      F.lit(None).cast("struct<rule:string, verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``a`` links to ``b``, ``n`` pages say so.

    Takes ``host`` and ``html``.  Besides the links of its pages, a host is
    tied to its parent domain both ways where that is a host of the table.
    """
    links = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(https?://[^\s"'<>]+)"""), F.lit(1))
    hosts = F.array_distinct(F.transform(links, lambda x: url_parts(x)[0]))
    linked = (pages.where("html like '%://%'").select(F.col("host").alias("a"), F.explode(hosts).alias("b"))
                   .where("a != b and a != '' and b != ''").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    known = pages.where("host != ''").select("host").distinct()
    parents = known.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]*\.(.*\..*)$", 1).alias("b"))
    parents = parents.join(known, parents.b == known.host, "left_semi")
    ties = parents.union(parents.select("b", "a")).withColumn("n", F.lit(1))
    return linked.union(ties).groupBy("a", "b").agg(F.sum("n").alias("n"))


def spread_trust(hosts: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """Personalised PageRank of trust along links, and of distrust against them.

    ``hosts`` has ``host`` and the restart masses ``trusted`` and ``blocked``.
    Of the mass that reaches a host, 1 - DAMPING stays there and the rest moves
    on, until no more than ``tolerance`` moves in all.  A host without a link
    to follow keeps its mass.  Returns ``host``, ``trust`` and ``distrust``.
    """
    both = F.array(F.struct(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("next")),
                   F.struct(F.lit("distrust").alias("kind"), F.col("b").alias("host"), F.col("a").alias("next")))
    steps = links.select(F.explode(both).alias("_"), "n").select("_.*", "n")
    sums = steps.groupBy("kind", "host").agg(F.sum("n").alias("whole"))
    steps = steps.join(sums, ["kind", "host"]).select(
        "kind", "host", "next", (F.col("n") / F.col("whole") * DAMPING).alias("share"), F.lit(False).alias("stays"))
    steps = materialize(steps.union(sums.select("kind", "host", "host", F.lit(1 - DAMPING), F.lit(True))))
    start = hosts.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trusted"), F.lit("distrust"), F.col("blocked")))
                         .alias("kind", "mass"))
    mass = start.where("mass > 0").select("kind", "host", F.col("mass").alias("moving"), F.lit(0.0).alias("settled"))
    stays, part = F.coalesce("stays", F.lit(True)), F.col("moving") * F.coalesce("share", F.lit(1.0))
    moving = None
    while moving is None or moving > tolerance:
        for _ in range(PASSES):
            mass = mass.join(steps, ["kind", "host"], "left").select(
                "kind", F.coalesce("next", "host").alias("host"), F.when(stays, 0.0).otherwise(part).alias("moving"),
                F.when(stays, F.col("settled") + part).otherwise(0.0).alias("settled"))
            mass = mass.groupBy("kind", "host").agg(F.sum("moving").alias("moving"), F.sum("settled").alias("settled"))
        mass = materialize(mass)
        moving = mass.agg(F.coalesce(F.sum("moving"), F.lit(0.0))).first()[0]
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("moving") + F.col("settled"))), F.lit(0.0)).alias(kind)
    return mass.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Allow or block every page by rules, and by what is linked with its host where no rule fits.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Pages that rules allow
    lend trust to their hosts, pages that rules block lend distrust; both
    spread over host links.  A host is blocked when distrust exceeds
    BLOCKED_SHARE of its trust, its distrust and its pages without a rule.
    Hosts that nothing reaches are allowed, and so are URLs without a host
    (null, or without ``://``).

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null where none fits), ``verdict``, and the host's ``trust`` and ``distrust``.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), "html")
    found = materialize(pages.select("page_id", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("found")))
    whole = max(found.count(), 1)
    part = lambda test: (F.coalesce(F.count(F.when(test, 1)), F.lit(0)) / whole)
    verdict = F.col("found.verdict")
    hosts = materialize(found.where("host != ''").groupBy("host").agg(
        part(verdict == "allow").alias("trusted"), part(verdict == "block").alias("blocked"),
        part(verdict.isNull()).alias("open")))
    spread = spread_trust(hosts, materialize(host_links(pages)), MOVING_PAGES / whole)
    scores = hosts.join(spread, "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = F.col("distrust") > BLOCKED_SHARE * (F.col("trust") + F.col("distrust") + F.col("open"))
    scores = materialize(scores.select("host", "trust", "distrust", bad.alias("bad")))
    return found.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(verdict, F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
