import re

from scrapelake.llm.url_filter import judge_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("shop.org/fr/a", "block"), ("one.org/", "allow"), ("one.org/", "block")]
URLS = [
    None, "", "example.net/en/", "http://", "http://example.net", "http://Example.NET/en/1?x=/", "ftp://a.b.example.net/en#q", "https://example.net/EN/x",
    "https://www.example.com/de/1", "https://notexample.com/de/1", "http://x.org/fr/", "http://x.org/fr", "http://shop.org/fr/abc", "http://shop.org/fr/b",
    "http://one.org/?a://b", "a://b://c.net/", "http://net/", "http://x.net?/en/", "http://ÄÖ.net/ü", "http://.net//", "https://one.org/" + "seg/" * 3000,
]


def brute(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule, verdict in RULES:
        at = rule.index("/")
        if ("." + host).endswith("." + rule[:at]) and path.startswith(rule[at:]):
            best = max(best or (0, False, "", ""), (len(rule), verdict == "block", rule, verdict))
    return host, path, best and best[2], best[3] if best else "allow"


def test_urls_against_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, url, "kept", "clash") for i, url in enumerate(URLS)], "page_id int, url string, html string, HOST string")
    for trie_chars in (20_000_000, 20):
        judged = judge_urls(pages, RULES, trie_chars=trie_chars)
        assert judged.columns == ["page_id", "url", "html", "host", "path", "rule", "verdict"]
        for row in judged.collect():
            assert tuple(row[3:]) == brute(row.url), row.url


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id int, url string")
    assert judge_urls(pages, []).first().verdict == "allow"
    assert judge_urls(pages, [], default="block").first().verdict == "block"
    assert judge_urls(pages.limit(0), RULES).count() == 0
