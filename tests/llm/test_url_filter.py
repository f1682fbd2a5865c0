"""Url filtering against a direct reading of the rules."""

import pytest

from wattweek.llm.jobs import URL_RULES
from wattweek.llm.url_filter import filter_urls

URLS = [
    "http://a.example.net/en/1",
    "https://EXAMPLE.Net/en/",
    "https://example.net/en",
    "https://x.net?q=http://b.org/fr/",
    "https://x.net",
    "https://x.net/#a",
    "https://notexample.com/de/1",
    "https://www.example.com/de/1/2?x#y",
    "https://example.com/de",
    "https://w.org/fr/",
    "https://net/",
    "https://a..net/x",
    "ftp://é.net/É",
    "mailto:someone",
    "://",
    "",
    None,
    "https://" + "a." * 3000 + "net/" + "b/" * 3000,
]


def expected(url, rules):
    """Host, path, rule and verdict of one url, rule by rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        site, start = rule[: rule.index("/")], rule[rule.index("/") :]
        if (host == site or host.endswith("." + site)) and path.startswith(start):
            fits.append((len(rule), len(site), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.mark.parametrize("rules", [URL_RULES, URL_RULES + [("a.example.net/en/1/", "block"), ("org/", "block")], []])
def test_verdicts_equal_rule_by_rule(spark, rules):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(None, URLS[0], "x"), (0, URLS[0], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    listed = spark.createDataFrame(rules, "rule string, verdict string")
    got = sorted(map(tuple, filter_urls(pages, listed).collect()), key=str)
    assert got == sorted(((i, *expected(u, rules)) for i, u, _ in rows), key=str)


def test_many_rules_pass_the_filter_only_when_listed(spark):
    listed = spark.range(5000).selectExpr("concat('h', id * 2, '.org/') as rule", "'block' as verdict")
    pages = spark.range(10000).selectExpr("id as page_id", "concat('http://h', id, '.org/x') as url")
    blocked = filter_urls(pages, listed).where("verdict = 'block'")
    assert [r.page_id % 2 for r in blocked.collect()] == [0] * 5000


def test_malformed_rule_is_refused(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    with pytest.raises(ValueError):
        filter_urls(pages, spark.createDataFrame([("org/fr", "block")], "rule string, verdict string"))
    assert filter_urls(pages, spark.createDataFrame(URL_RULES, "rule string, verdict string")).count() == 0
