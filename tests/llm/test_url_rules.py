"""Address rules against a plain comparison of every address with every rule."""

import random
import re

from tidewater.llm import url_rules

PAGES = "page_id long, url string, rule string, key string"


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(urls)], PAGES)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, table).collect()}


def test_standing_rules(spark):
    urls = [
        "http://a.example.net/en/1", "http://a.example.net/de/1", "HTTPS://WWW.EXAMPLE.COM/de/?q=/x", "http://example.com", None, "",
        "no scheme/de/", "http://example.net", "http://example.net?x=/en/", "http://badexample.com/de/1", "http://x.org/fr/a#b",
        "http://a.net://b.org/fr/", "http://.net/", "http://net./", "http://É.org/fr/\n?", "http://a..net/", "http://x.org/FR/",
    ]
    got = judged(spark, urls, url_rules.RULES)
    assert got == {i: plain(u, url_rules.RULES) for i, u in enumerate(urls)}
    assert got[0][2:] == ("example.net/en/", "allow") and got[1][2:] == ("net/", "block")


def test_many_nested_rules(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choice("ab-0é") for _ in range(n)) for n in (1, 2, 3, 4) for _ in range(25)]
    paths = ["/" + "".join(rng.choice("xy/") for _ in range(n)) for n in (0, 1, 2, 3) for _ in range(8)] + [""]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in zip(rng.choices(hosts, k=300), rng.choices(paths, k=300))}.values())
    urls = [f"x://{h}{p}" for h, p in zip(rng.choices(hosts, k=2000), rng.choices(paths, k=2000))] + ["x://a/xy"] * 700
    assert judged(spark, urls, rules) == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_no_pages_no_rules_and_equal_rules(spark):
    assert judged(spark, [], url_rules.RULES) == {}
    assert judged(spark, ["x://a/b"], [(None, "/", "block"), ("a", None, "block")]) == {0: ("a", "/b", None, "allow")}
    assert judged(spark, ["x://a/b"], [("A", "/", "block"), ("a", "/", "allow")]) == {0: ("a", "/b", "a/", "allow")}
