"""How a chain of document filters interacts: who removes what, in any order of the filters.

A document that fails several filters is removed by the first of them in the chain, so a filter's
count depends on its place. The audit needs one pass over the corpus: it counts the documents of
each part of the corpus by the *set* of filters that they fail, 32 sets for five filters. A coalition
of filters removes every document that fails one of its members, so those counts give the removals of
all coalitions. From them follow

- every step of every order: what a filter removes after others is the difference of two coalitions;
- each filter's Shapley value, its mean removals over all orders. It is the solution of a least-squares
  problem: the sum of the members' values shall be close to each coalition's removals, weighted by the
  Shapley kernel, and equal to them for all filters together. The normal equations are the same for all
  parts and are solved once, in rationals, so the values are exact.
"""

from __future__ import annotations

import functools
import json
import operator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored

#: Words lie between spaces and the control characters 9 to 13.
_BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


@functools.cache
def shapley_weights(filters: int) -> tuple[tuple[int, ...], ...]:
    """For each filter the weight of each coalition's removals in ``filters!`` times its Shapley value.

    Coalitions are numbered by the bits of their members. The normal equations of the kernel-weighted
    least squares, with a multiplier for the condition that all values add up to the removals of all
    filters, are solved by elimination for every coalition's removals at once.
    """
    every = (1 << filters) - 1
    bits = range(filters)
    rows = [[Fraction(0)] * (filters + 1 + every + 1) for _ in range(filters + 1)]
    for coalition in range(1, every):
        size = coalition.bit_count()
        kernel = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        members = [i for i in bits if coalition >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += kernel
            rows[i][filters + 1 + coalition] += kernel
    for i in bits:
        rows[i][filters] = rows[filters][i] = Fraction(1)
    rows[filters][filters + 1 + every] = Fraction(1)

    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and (factor := rows[r][i]):
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[i], strict=True)]
    return tuple(tuple(int(factorial(filters) * x) for x in rows[i][filters + 1 :]) for i in bits)


def _removals(tally: Column, coalitions: Column, count: str) -> Column:
    """For each coalition, how many documents of ``tally`` fail one of its members."""

    def removed(coalition: Column) -> Column:
        return F.aggregate(
            tally,
            F.lit(0).cast("long"),
            lambda total, t: total + F.when(t["fails"].bitwiseAND(coalition) != 0, t[count]).otherwise(0),
        )

    return F.transform(coalitions, removed)


def audit_orders(tally: DataFrame, filters: str) -> DataFrame:
    """The steps of all orders of ``filters``, named by one letter each, for every ``part``.

    ``tally`` has ``part``, ``fails`` (the sum of 1, 2, 4 ... for the first, second, third ... filter
    that the documents fail) and the counts ``n``, ``good`` and ``toxic``. Rows that share a part and a
    set of filters are added up. Without rows the result is empty.
    """
    counts = ("n", "good", "toxic")
    sums = tally.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in counts])
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("fails", *counts)).alias("tally"))  # one element a set
    coalitions = F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))
    parts = parts.select("part", "tally", *[_removals(F.col("tally"), coalitions, n).alias(f"_{n}") for n in counts])
    weights = _constant(shapley_weights(len(filters)), "array<array<bigint>>")
    shares = F.transform(weights, lambda row: F.aggregate(F.zip_with(row, "_n", operator.mul), F.lit(0).cast("long"), operator.add))
    steps = parts.withColumn("_shares", shares).select("*", F.inline(_constant(_steps(filters), _STEPS)))

    def removed(count: str) -> Column:
        return F.get(f"_{count}", F.col("after")) - F.get(f"_{count}", F.col("before"))

    every = (1 << len(filters)) - 1
    own = F.col("after") - F.col("before")
    documents = F.aggregate("tally", F.lit(0).cast("long"), lambda total, t: total + t["n"])
    return steps.select(
        "part",
        "filter_order",
        "step",
        (documents - F.get("_n", F.col("after"))).alias("kept"),
        removed("n").alias("removed"),
        (F.get("_n", own) - removed("n")).alias("redundant"),
        (F.get("_n", F.lit(every)) - F.get("_n", every - own)).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.get("_shares", F.col("filter")).alias("shapley"),
    )


_STEPS = "array<struct<filter_order:string,step:int,filter:int,before:int,after:int>>"


def _steps(filters: str) -> list[dict]:
    """Every step of every order: its filter's place in ``filters``, and the coalitions before and after it."""
    out = []
    for order in permutations(range(len(filters))):
        after = 0
        for step, own in enumerate(order, 1):
            before, after = after, after | 1 << own
            name = "".join(filters[i] for i in order)
            out.append({"filter_order": name, "step": step, "filter": own, "before": before, "after": after})
    return out


def _constant(values: list | tuple, kind: str) -> Column:
    """A constant of nested arrays and structs; as text it is one literal, however long."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def text_filters(text: Column) -> dict[str, Column]:
    """Filters of short, repetitive, shouting and code-like texts, by letter; true if the text fails."""
    words = F.array_remove(F.split(text, _BETWEEN_WORDS), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]++", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(
    documents: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str = "E", part: str = "source"
) -> DataFrame:
    """Audits ``filters`` and, under the letter ``copies``, a filter of texts that an earlier document has.

    ``filters`` maps letters to conditions on ``text``, which is empty where it was null; a condition
    that is null lets the document pass. ``labels`` has ``doc_id``, ``quality`` and ``toxic``: documents with a 1
    count as good or toxic, others and those without labels don't. Of equal texts the one with the smallest id is
    no copy, whatever its part; rows without an id come last, and of rows that repeat both id and text
    one is no copy. Rows without a part are together in the part ``""``. See ``audit_orders`` for the result.
    """
    letters = "".join(sorted([*filters, copies]))
    bit = {x: 1 << i for i, x in enumerate(letters)}
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(part, F.lit("")).alias("part"))
    fails = functools.reduce(operator.add, [F.when(failed, bit[x]).otherwise(0) for x, failed in filters.items()])
    judged = texts.select("doc_id", "part", fails.alias("fails"), F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("other_hash"))
    judged = judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    judged = stored(judged, "filter-failures")

    # All documents first count as copies; then the first of each text moves to where it belongs. So
    # a text that half of the corpus repeats is never joined with itself.
    counts = [F.lit(1).alias("n"), "good", "toxic"]
    as_copies = judged.select("part", (F.col("fails") + bit[copies]).alias("fails"), *counts)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "fails", "good", "toxic")
    firsts = judged.groupBy("hash", "other_hash").agg(F.min(order).alias("f")).select("f.*")
    moves = F.array(F.struct(F.lit(bit[copies]).alias("also"), F.lit(-1).alias("times")), F.struct(F.lit(0).alias("also"), F.lit(1).alias("times")))
    moved = firsts.select("*", F.inline(moves)).select(
        "part", (F.col("fails") + F.col("also")).alias("fails"), F.col("times").alias("n"), *[(F.col("times") * F.col(c)).alias(c) for c in ("good", "toxic")]
    )
    return audit_orders(as_copies.unionByName(moved), letters)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in all 120 orders."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return audit_filters(documents, spark.read.parquet(f"{base_dir}/labels.parquet"), text_filters(F.col("text")))
