"""Allow and block lists of URLs, matched through one trie.

The trie descends the host's labels from the last to the first (``com``, ``example``, ``www``),
then the path's segments. Each level costs one dictionary look-up, however many rules there are.
The deepest rule on the way decides, whether it allows or blocks. The rules are an argument, so
their size is known before they are sent to the executors, and beyond ``MAX_RULES`` refused.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: About 1 GB in each worker process.
MAX_RULES = 2_000_000


class Rule(NamedTuple):
    """``host`` and all its subdomains, for paths that start with ``path`` (``/`` for any)."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

_PATHS, _ENDS = object(), object()  # keys of a node that no label or segment can equal


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dictionaries: labels, then ``_PATHS``, then segments, then ``_ENDS``: the rules that
    end there by what the next segment must start with. Of equal rules, a blocking one counts."""
    top: dict = {}
    for rule in rules:
        node = top
        for label in reversed(rule.host.lower().split(".")):
            node = node.setdefault(label, {})
        *segments, rest = rule.path.split("/")
        node = node.setdefault(_PATHS, {})
        for segment in segments:
            node = node.setdefault(segment, {})
        ends = node.setdefault(_ENDS, {})
        if rest not in ends or rule.verdict == "block":
            ends[rest] = rule
    return top


def match(trie: dict, host: str, path: str) -> Rule | None:
    """The rule for a URL: of all that fit, the longest host, then the longest path."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            at = node[_PATHS]
            deepest = None
            for segment in path.split("/"):
                ends = at.get(_ENDS)
                if ends:
                    fits = [rest for rest in ends if segment.startswith(rest)]
                    deepest = ends[max(fits, key=len)] if fits else deepest
                at = at.get(segment)
                if at is None:
                    break
            found = deepest or found
    return found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: Iterable[Rule] = RULES, default: str = "allow") -> DataFrame:
    """``urls`` with the columns ``host``, ``path``, ``rule`` and ``verdict`` in place of any such.

    A URL that no rule fits gets a null ``rule`` and the ``default`` verdict; so does a null URL
    or one without ``://``. Repeated rows are judged alike.
    """
    rules = tuple(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are more than the {MAX_RULES} that a worker can hold")
    shared = urls.sparkSession.sparkContext.broadcast(rules)
    trie: list[dict] = []

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if not trie:
            trie.append(build_trie(Rule(*rule) for rule in shared.value))
        found = [match(trie[0], host, path) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame(
            {
                "rule": [rule and rule.host + rule.path for rule in found],
                "verdict": [rule.verdict if rule else default for rule in found],
            }
        )

    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    return parts.withColumn("_judged", judged("host", "path")).withColumns(
        {"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}
    ).drop("_judged")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages the allow and block lists let through, and by which rule."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
