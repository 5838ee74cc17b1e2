import re

from basketry.llm import url_filter as uf

RULES = [uf.Rule("allow", "org", "/"), uf.Rule("block", "example.org", "/es/"), uf.Rule("block", "com", "/de/")]
URLS = [
    "https://A.Example.org/es/1?q=1#f", "https://example.org/en", "http://notexample.org/es/1", "http://x.com/de/a",
    "http://x.com/DE/a", "http://listed.net/a/?utm_source=feed", "http://www.LISTED.net/a", "http://listed.net/b",
    "no scheme", None, "", "://", "http://org", "x://org/", "http://exämple.com?x/de/", "http://listed.net/a", "a\nb://com/de/",
]


def expected(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    return host, path, None, "block" if host in ("listed.net", "www.listed.net") and path in ("/a", "/a/") else "allow"


def test_rules_and_list(spark):
    pages = spark.createDataFrame([(i, u, 1, "c") for i, u in enumerate(URLS)], "page_id int, url string, bits int, row string")
    listed = spark.createDataFrame([("https://listed.net/a#top",), ("http://listed.net/a",), (None,)], "url string")
    out = uf.judge_urls(pages, listed, RULES)
    assert out.columns == ["page_id", "url", "bits", "row", "host", "path", "rule", "verdict"]
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()} == dict(enumerate(map(expected, URLS)))
    assert uf.judge_urls(pages.limit(0), listed.limit(0), []).count() == 0


def test_bloom_filter_loses_no_listed_url(spark):
    urls = spark.range(3000).selectExpr("concat('http://h', id % 50, '.net/', id) as url")
    found = uf.is_listed(urls, "url", urls.where("url like '%7'"), "url", "found")
    assert found.where("found != (url like '%7')").count() == 0 and found.count() == 3000
