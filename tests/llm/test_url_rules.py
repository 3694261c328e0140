"""URL verdicts against plain string rules."""

import re

import pytest

from halfstar.llm.queries import URL_RULES
from halfstar.llm.url_rules import judge_urls, rule_table


def expected(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h + p), len(h), v == "allow", h + p, v) for h, p, v in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[3:] if fit else (None, default)))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_plain_rules_on_tables(spark, request, which):
    pages = spark.read.parquet(f"{request.getfixturevalue(which)}/pages.parquet").select("page_id", "url")
    rows = judge_urls(pages, rule_table(spark, URL_RULES)).collect()
    assert len(rows) == pages.count()
    assert {r["rule"] for r in rows} >= {"net/", "example.net/en/"}
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected(r["url"], URL_RULES)


def test_unusual_urls_rules_and_ids(spark):
    rules = [*URL_RULES, ("a.b.net", "/x/y/", "allow"), ("b.net", "/x/y/z/", "block"), ("", "/", "block")]
    urls = [None, "", "no scheme/net/", "http://NET/", "http://net", "http://net?x=/", "http://a.B.net/x/y/z/w?q#f",
            "http://xnet/", "://example.net/en/", "ftp://u.example.net/en", "http://.net/", "http://..net//", "http://org/fr/",
            "http://org.:80/fr/", "http://a.b.c.org/fr//" + "d/" * 3000, "x://y://net/", "http:///p", "http://É.ORG/fr/\nx",
            "http://net/", "http://net/"]
    pages = spark.createDataFrame([(None if i % 3 else 1, u, "x", "y") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string, Host string")
    for used in (rules, URL_RULES):
        rows = judge_urls(pages, rule_table(spark, used), "block").collect()
        assert sorted(map(repr, ((r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in rows))) == \
            sorted(map(repr, ((u, *expected(u, used, "block")) for u in urls)))
    assert judge_urls(pages.limit(0), rule_table(spark, rules)).count() == 0
