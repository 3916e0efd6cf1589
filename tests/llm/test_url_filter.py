"""URL rules and link trust on small tables made for the test."""

from __future__ import annotations

import re

import pytest

from meterflow.llm.url_filter import FOLLOWED, Rule, filter_urls, host_links, judge_hosts, spread, url_parts

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("org", "/fr/", "allow")]
SCHEMA = "page_id long, url string, html string, host int"


def test_rules_and_url_parts(spark):
    urls = [
        "http://A.Example.NET/en/x?q=/fr/#y",
        "http://example.net/de/",
        "http://notexample.net/en/",
        "x://net",
        "http://org/fr/",
        "http://b.org/en/",
        "http://u.org?x=/fr/",
        "http://ÄB.org/fr/1",
        "a://b://c",
        "no host",
        "",
        None,
    ]

    def plain(url):
        after = re.split("[?#]", url.split("://", 1)[1])[0] if url and "://" in url else ""
        host, slash, path = after.partition("/")
        host, path = "".join(c.lower() if c < "\x80" else c for c in host), slash + path
        fits = [r for r in RULES if f".{host}".endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return host, path, best and best.host + best.path, best and best.verdict

    pages = spark.createDataFrame([(i, url, None, 5) for i, url in enumerate(urls)], SCHEMA)
    found = filter_urls(pages, RULES).orderBy("page_id").collect()
    expected = [plain(url) for url in urls]
    assert [(r["host"], r["path"], r["rule"]) for r in found] == [e[:3] for e in expected]
    assert all(r["verdict"] == e[3] for r, e in zip(found, expected) if e[3])
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_links_decide_where_no_rule_fits(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/p">' for h in hosts)
    rows = [
        (1, "http://farm.info/1", link("bad.net")),  # only links to what is blocked
        (2, "http://farm.info/2", link("BAD.net", "bad.net")),
        (3, "http://second.info/", link("farm.info")),
        (4, "http://portal.info/1", link("bad.net")),  # one such link among many pages
        *[(10 + i, f"http://portal.info/{i}", '<a href="/inside">') for i in range(30)],
        (5, "http://plain.info/", None),
        (6, "http://paper.org/fr/1", link("friend.info")),
        (7, "http://friend.info/", link("bad.net", "paper.org", "plain.info")),
        (7, "http://friend.info/", link("bad.net", "paper.org", "plain.info")),
    ]
    found = filter_urls(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), RULES).collect()
    assert len(found) == len(rows)
    assert {r["host"] for r in found if r["verdict"] == "block"} == {"farm.info", "second.info"}


def test_spread_matches_plain_steps(spark):
    hosts = {"a": (3.0, 0.0), "b": (0.0, 0.0), "c": (0.0, 1.0), "d": (1.0, 0.5)}
    links = {("a", "b"): 2, ("a", "a"): 1, ("b", "c"): 1, ("b", "d"): 3, ("d", "a"): 1}
    seeds = spark.createDataFrame([(h, 1, *v) for h, v in hosts.items()], "host string, urls long, trust double, distrust double")
    table = spark.createDataFrame([(*k, v) for k, v in links.items()], "source string, target string, links long")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in spread(seeds, table, max_steps=3).collect()}
    share = {(s, t): n / sum(m for (o, _), m in links.items() if o == s) for (s, t), n in links.items()} | {("c", "c"): 1.0}
    now = dict(hosts)
    for _ in range(3):
        now = {
            h: (
                (1 - FOLLOWED) * hosts[h][0] + FOLLOWED * sum(now[s][0] * w for (s, t), w in share.items() if t == h),
                (1 - FOLLOWED) * hosts[h][1] + FOLLOWED * sum(now[t][1] * w for (s, t), w in share.items() if s == h),
            )
            for h in hosts
        }
    assert {h: pytest.approx(v) for h, v in now.items()} == found


def test_hosts_known_from_links_only(spark):
    host, path = url_parts("url")
    pages = spark.createDataFrame([(1, "http://a.info/", '<img src=//bad.net/x.png>', 0)], SCHEMA)
    pages = pages.select(host.alias("host"), path.alias("path"), "html")
    assert [tuple(r) for r in host_links(pages).collect()] == [("a.info", "bad.net", 1)]
    found = {r["host"]: (r["pages"], r["verdict"]) for r in judge_hosts(pages, RULES).collect()}
    assert found == {"a.info": (1, "block"), "bad.net": (0, "block")}
