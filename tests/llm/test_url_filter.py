"""Url rules against testing every url with every rule in turn."""

from __future__ import annotations

import random
import re

from shoplens.llm.url_filter import filter_urls

RULE = "rule string, action string"
ODD_URLS = [
    None, "", "no scheme", "://", "http://", "http://COM", "http://com/", "HTTP://A.Com/x://y.net/es/", "http://shop.com?x=1", "http://shop.com#/en/",
    "http://com.org/", "http://xcom/", "http://a.b.example.com/en", "http://EXAMPLE.com/EN/", "http://example.com:80/en/", "http://x.net/es/\n/fr/", "http://ü.net/es/é",
    "http://caſino.org/", "free*bets^",
]


def split_url(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    return re.sub("[A-Z]", lambda c: c[0].lower(), host), path


def pattern_fits(pattern, url):
    edge = r"(?:^|\Z|[^A-Za-z0-9])"
    return re.search("".join({"*": ".*", "^": edge}.get(c, re.escape(c)) for c in pattern), url or "", re.S | re.I | re.A)


def judged(url, sites, patterns):
    host, path = split_url(url)
    fits = []
    for rule, action in sites:
        rule_host, _, rest = rule.partition("/")
        rule_path = rule[len(rule_host) :]
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            fits.append((len(rule), len(rule_host), action == "allow", rule))
    if fits:
        best = max(fits)
        return host, path, best[3], "allow" if best[2] else "block", None
    fits = [(action == "allow", pattern) for pattern, action in patterns if pattern and pattern_fits(pattern, url)]
    best = max(fits, default=(True, None))
    return host, path, None, "allow" if best[0] else "block", best[1]


def test_rules_compare_one_by_one(spark):
    rng = random.Random(4)
    labels = ["com", "net", "example", "shop", "free", "bets", "casino", "en", "es", "a1"]
    word = lambda: rng.choice(labels)
    sites = [(f"{'.'.join(word() for _ in range(rng.randint(1, 3)))}{rng.choice(['', '/', '/en/', '/e', '/Es'])}", rng.choice(["allow", "block"])) for _ in range(40)]
    patterns = [("".join(rng.choice([word(), "*", "^", "-", ".", "/", "e"]) for _ in range(rng.randint(1, 5))), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = ODD_URLS + [
        f"{rng.choice(['http', 'HTTPS'])}://{rng.choice('.-').join(word() for _ in range(rng.randint(1, 4)))}{rng.choice(['', '/', '?', '/Es', '#'])}{rng.choice('/-_').join(word() for _ in range(rng.randint(0, 4)))}"
        for _ in range(600)
    ]
    for some in (patterns[:3], patterns[3:]):
        pages = spark.createDataFrame([(k, url, "x", "x") for k, url in enumerate(urls)], "page_id long, url string, host string, word string").repartition(3)
        rules = spark.createDataFrame([*sites, (None, "block"), ("", "block")], RULE), spark.createDataFrame([*some, (None, "block"), ("", "block")], RULE)
        rows = filter_urls(pages, *rules).collect()
        assert len(rows) == len(urls)
        for row in rows:
            assert tuple(row)[1:] == judged(urls[row.page_id], sites, some), urls[row.page_id]


def test_repeated_and_missing_ids_and_empty_tables(spark):
    none = spark.createDataFrame([], RULE)
    rules = spark.createDataFrame([("net/", "block")], RULE)
    pages = spark.createDataFrame([(1, "http://a.net/")] * 3 + [(None, "http://a.org/")] * 2, "page_id long, url string")
    assert sorted((r.page_id or 0, r.verdict) for r in filter_urls(pages, rules, none).collect()) == [(0, "allow")] * 2 + [(1, "block")] * 3
    assert {r.verdict for r in filter_urls(pages, none, none).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), rules, none).count() == 0


def test_very_long_urls_take_linear_time(spark):
    url = "http://free.example.org/" + "a-b/" * 250000
    patterns = [("a*b*a*b*c", "block"), ("^a^*^b^*^x", "block"), ("^a^*^b^*free", "block"), ("^free^*a*b*/", "block")]
    row = filter_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), spark.createDataFrame([], RULE), spark.createDataFrame(patterns, RULE)).first()
    assert (row.verdict, row.pattern) == ("block", "^free^*a*b*/")


def test_only_builtin_functions(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    plan = filter_urls(pages, spark.createDataFrame([("net/", "block")], RULE), spark.createDataFrame([("^ads^", "block")], RULE))
    text = plan._jdf.queryExecution().toString()
    assert "Python" not in text and "InArrow" not in text and "CartesianProduct" not in text
