"""URL verdicts against a loop over all rules."""

from __future__ import annotations

import random
import re

from stridelog.llm import url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("example.com", "", "allow"), ("net", "/es/", "block"), ("net", "/es/a", "allow"), ("a.net", "/e", "block")]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[2], best[3] if best else "allow"


def test_matches_a_loop_over_rules(spark):
    rng = random.Random(3)
    hosts = ["com", "example.com", "WWW.Example.com", "x.www.example.com", "notexample.com", "net", "a.net", "b.a.net", "org", "", "a..com"]
    paths = ["", "/", "/en", "/en/", "/en/x?q=/es/", "/es/", "/es/a/b", "/e#/en/", "/\u00e9", "?x"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    urls += [None, "", "no scheme", "a://b://com/", "x://" + "y." * 3000 + "com/" + "z" * 5000] + ["http://hot.com/en/"] * 300
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(df, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    df = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in url_filter.judge_urls(df, rules).collect()] == [(1, "a.com", "/", None, "allow")]
    assert url_filter.judge_urls(df.limit(0), spark.createDataFrame(RULES, rules.schema)).count() == 0
