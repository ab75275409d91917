"""URL verdicts against a comparison with every rule."""

import random

from pyspark.sql import functions as F

from spotgrid.llm.url_filter import RULES, Rule, judge_urls


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    ends = [rest.index(c) for c in "/?#" if c in rest]
    host, rest = rest[: min(ends, default=len(rest))], rest[min(ends, default=len(rest)) :]
    path = rest.split("?")[0].split("#")[0]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), path


def judged(url, rules):
    host, path = split(url)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host), len(r.path), r.verdict == "block"), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_verdicts_equal_those_of_all_rules(spark):
    draw = random.Random(1)
    hosts = ["com", "COM", "example.com", "www.Example.com", "a.www.example.com", "net", "x.net", "notexample.com", "org", "", "example.com.", "É.com"]
    paths = ["", "/", "/en", "/en/", "/en/a", "/es/x", "/fr/", "/e", "//en/", "?q=/en/", "#/en/", "/en/?a://b.net/es/", "/a\nb"]
    urls = [draw.choice(["http://", "https://", "://", ""]) + h + p for h in hosts for p in paths] + [None, "", "mailto:x", "://"]
    rules = [*RULES, Rule("block", "com", "/e"), Rule("block", "example.com", "/"), Rule("allow", "example.com", "/"), Rule("allow", "x.net", "/es/x")]
    frame = spark.createDataFrame([(u,) for u in urls * 2], "url string").withColumns({"host": F.lit(1), "rule": F.lit(2)})
    for some in (RULES, rules):
        found = judge_urls(frame, some).collect()
        assert len(found) == 2 * len(urls)
        for r in found:
            assert (r.host, r.path, r.rule, r.verdict) == judged(r.url, some), r.url
    assert judge_urls(frame.limit(0)).collect() == []
