"""URL filters: listed rules first, then how far a host's links can be trusted.

A rule allows or blocks the urls of a host and its subdomains below a path. For all other
urls the links between hosts decide, in two walks over them. Trust starts at the urls that
a rule allows and follows the links forwards, as in a PageRank personalised to those seeds.
Distrust starts at the urls that a rule blocks and follows the links backwards, to those
who link there: a host's distrust is the share of time that somebody who starts at the host
and follows its links spends at blocked urls. A host is blocked when that share is large
and its trust does not outweigh it.

Only SQL functions are used. Trust and distrust are kept in tables, one row per host.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored

#: The share of trust and distrust that follows the links in a step, and the most steps.
FOLLOWED, MAX_STEPS = 0.85, 20
#: Steps end when a host's trust per url and its distrust change by less than this, on average.
SETTLED = 0.001
#: The distrust from which on a host may be blocked.
BLOCK_SHARE = 0.5
#: Hosts with more than one in so many rows are joined apart; there are at most so many.
HEAVY = 1000

#: Hosts that a page links to by a whole address; links inside a host need none.
_LINKED_HOST = r"""(?i)\s(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """``verdict`` ('allow' or 'block') for urls of ``host`` and its subdomains whose path
    starts with ``path``."""

    host: str
    path: str
    verdict: str


def lower_host(host: Column) -> Column:
    """A host with the letters A to Z in lower case."""
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """The host and the path of a url; both are empty for null and where there is no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    after = F.coalesce(after, F.lit(""))
    return lower_host(F.regexp_extract(after, "^[^/?#]*", 0)), F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits: a struct of ``rule`` (host and path) and ``verdict``, or null."""
    found = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found.insert(-1, F.when(fits, named))
    return F.coalesce(*found)


def host_links(pages: DataFrame) -> DataFrame:
    """How many pages of a host link to another: (source, target, links).

    ``pages`` has host and html. Repeated links of a page count once. Pages without a link
    to another host count as links of the host to itself.
    """
    linked = F.transform(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1)), lower_host)
    others = F.array_except(F.coalesce(linked, F.array().cast("array<string>")), F.array("host", F.lit("")))
    targets = F.when(F.size(others) > 0, others).otherwise(F.array("host"))
    links = pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def _with_host(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join ``rows``, of which some hosts may have very many, with one row per host.

    ``hosts`` marks those in ``heavy``: they have more than one in ``HEAVY`` rows each, so
    there are fewer than that. They are broadcast, and no task gets all rows of one host.
    """
    heavy = hosts.where("heavy").drop("heavy")
    light = rows.join(F.broadcast(heavy.select("host")), "host", "left_anti")
    return rows.join(F.broadcast(heavy), "host").unionByName(light.join(hosts.where("NOT heavy").drop("heavy"), "host"))


def spread(seeds: DataFrame, links: DataFrame, followed: float = FOLLOWED, max_steps: int = MAX_STEPS) -> DataFrame:
    """Trust and distrust of every host after following the links.

    ``seeds`` has host, urls, trust and distrust, one row per host; ``links`` comes from
    :func:`host_links`. In each step the share ``followed`` of a host's trust is dealt over
    the hosts it links to, and its distrust becomes the mean distrust of those hosts; the
    rest stays with the seeds. A host without known links keeps what it has.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("out"))
    silent = seeds.join(out, seeds["host"] == out["source"], "left_anti")
    links = links.unionByName(silent.select(F.col("host").alias("source"), F.col("host").alias("target"), F.lit(1).alias("links")))
    out = links.groupBy(F.col("source").alias("host")).agg(F.sum("links").alias("out"), F.count(F.lit(1)).alias("forwards"))
    back = links.groupBy(F.col("target").alias("host")).agg(F.count(F.lit(1)).alias("backwards"))
    ends = seeds.join(out, "host").join(back, "host", "left").withColumn("ways", F.col("forwards") + F.coalesce("backwards", F.lit(0)))
    ends = stored(ends.withColumns({"seed_trust": F.col("trust"), "seed_distrust": F.col("distrust")}), "host-seeds")
    total = ends.agg(F.sum("ways").alias("ways"), F.count(F.lit(1)).alias("hosts")).first()
    forwards = links.select(F.col("source").alias("host"), F.col("target").alias("to"), "links", F.lit(True).alias("forwards"))
    backwards = links.select(F.col("target").alias("host"), F.col("source").alias("to"), "links", F.lit(False).alias("forwards"))
    ways, state = forwards.unionByName(backwards), ends
    for _ in range(max_steps if total["hosts"] else 0):
        heavy = (F.col("ways") > total["ways"] / HEAVY).alias("heavy")
        sent = _with_host(ways, state.select("host", "trust", "distrust", "out", heavy))
        got = sent.groupBy(F.col("to").alias("host")).agg(
            F.sum(F.when(F.col("forwards"), F.col("trust") * F.col("links") / F.col("out"))).alias("new_trust"),
            F.sum(F.when(~F.col("forwards"), F.col("distrust") * F.col("links"))).alias("new_distrust"),
        )
        trust = (1 - followed) * F.col("seed_trust") + followed * F.coalesce("new_trust", F.lit(0.0))
        distrust = (1 - followed) * F.col("seed_distrust") + followed * F.coalesce("new_distrust", F.lit(0.0)) / F.col("out")
        change = F.abs(trust - F.col("trust")) / F.col("urls") + F.abs(distrust - F.col("distrust"))
        after = state.join(got, "host", "left").withColumn("change", change)
        after = stored(after.withColumns({"trust": trust, "distrust": distrust}).select(*ends.columns, "change"), "host-trust")
        state = after.drop("change")
        if after.agg(F.avg("change")).first()[0] < SETTLED:
            break
    return state.select(*seeds.columns)


def judge_hosts(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every host that ``pages`` (host, path, html) come from or link to, with its number of
    pages, its trust (in urls), its distrust (0 to 1) and its verdict.

    A host's urls are its pages and its root, which also stands for hosts without pages. A
    host whose root is blocked is distrusted in full.
    """
    ruled = lambda path: matching_rule(F.col("host"), path, rules)["verdict"]
    links = stored(host_links(pages), "links-between-hosts")
    linked = links.select(F.col("target").alias("host")).distinct().select("host", F.lit("/").alias("path"), F.lit(0).alias("page"))
    urls = pages.where("host <> ''").select("host", "path", F.lit(1).alias("page")).unionByName(linked)
    count = lambda verdict: F.sum(F.when(ruled(F.col("path")) == verdict, F.col("page")).otherwise(0))
    hosts = urls.groupBy("host").agg(F.sum("page").alias("pages"), count("allow").alias("allowed"), count("block").alias("blocked"))
    root, urls = ruled(F.lit("/")), F.col("pages") + 1
    seeds = stored(
        hosts.select(
            "host",
            "pages",
            urls.alias("urls"),
            (F.col("allowed") + F.when(root == "allow", 1).otherwise(0)).cast("double").alias("trust"),
            F.when(root == "block", 1.0).otherwise(F.col("blocked") / urls).alias("distrust"),
        ),
        "hosts",
    )
    blocked = (F.col("distrust") >= BLOCK_SHARE) & (F.col("distrust") > F.col("trust") / F.col("urls"))
    return spread(seeds, links).select(
        "host", "pages", "trust", "distrust", F.when(blocked, "block").otherwise("allow").alias("verdict")
    )


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id") -> DataFrame:
    """The verdict on the url of every page (id, url, html), repeated rows included.

    Columns: the id; ``host`` and ``path`` of the url; ``rule``, the longest one that fits,
    or null; ``verdict``, the rule's or else that on the host. A url without a host is
    allowed unless a rule fits. Null html has no links.
    """
    host, path = url_parts("url")
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"), "html")
    hosts = stored(judge_hosts(parts, rules), "judged-hosts")
    total = hosts.agg(F.sum("pages")).first()[0] or 0
    ruled = parts.select(id_column, "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("found"))
    by_rule = ruled.where("found IS NOT NULL OR host = ''")
    by_rule = by_rule.select(id_column, "host", "path", "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    others = ruled.where("found IS NULL AND host <> ''").select(id_column, "host", "path", F.lit(None).cast("string").alias("rule"))
    judged = hosts.select("host", "verdict", (F.col("pages") > total / HEAVY).alias("heavy"))
    return by_rule.unionByName(_with_host(others, judged))
