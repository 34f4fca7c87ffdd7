from vulnlake.llm.url_rules import WEB_RULES, apply_url_rules

URLS = [
    "http://example.org/es/1", "https://WWW.Example.ORG/es/", "http://example.org/en/12?x=/es/", "http://example.org/en/2",
    "http://notexample.org/es/", "http://a.b.com/fr/1", "http://a.com/de/#x", "http://a.com/en/", "http://com/de/", "http://org",
    "http://org?x", "http://", "no scheme", "", None, "x://y://org/", "http://example.org/es/1", "http://a.com.evil.net/de/",
    "http://example.org./es/", "http://a.example.org/es/deep/" + "x" * 5000, "http://xorg/", "HTTP://com/\nfr/",
]


def brute_force(url, rules, otherwise):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h), len(p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else otherwise


def check(spark, rules, groups):
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = apply_url_rules(frame, spark.createDataFrame(rules, "host string, path string, verdict string"), groups=groups)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert found == {i: brute_force(u, rules, "allow") for i, u in enumerate(URLS)}


def test_rules_match_brute_force(spark):
    check(spark, WEB_RULES, 3)


def test_nested_rules_and_inherited_paths(spark):
    check(spark, [("org", "/", "allow"), ("org", "/es/", "allow"), ("org", "/es/1", "block"), ("example.org", "/", "block"),
                  ("a.example.org", "/es/", "allow"), ("a.example.org", "/es/deep/x", "block"), ("com", "", "block"), ("a.com", "/de", "allow")], 2)


def test_no_urls_and_no_rules(spark):
    rules = spark.createDataFrame(WEB_RULES, "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://org/",)], "url string")
    assert apply_url_rules(urls.limit(0), rules).count() == 0
    assert [tuple(r) for r in apply_url_rules(urls, rules.limit(0), otherwise="block").collect()] == [("http://org/", "org", "/", None, "block")]
