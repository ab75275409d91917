"""Sketches against plain differences of the digests."""

import random
from collections import Counter

import numpy as np
from oddrows import documents
from pyspark.sql import functions as F

from spotgrid.llm.fingerprints import (
    CELLS,
    add_fingerprints,
    differences,
    digests,
    fingerprint,
    likeness,
    sketch,
    stored_differences,
)


def test_peeling_recovers_all_differences():
    draw = random.Random(2)
    one, two = [], []
    for size in (0, 1, 5, 70, 400, 3000):
        for change in (0, 1, 4, size // 2, size):
            words = [f"w{draw.randrange(500)}" for _ in range(size)]
            other = words.copy()
            for _ in range(change if size else 0):
                other[draw.randrange(size)] = "new"
            one.append(digests(" ".join(words)))
            two.append(digests("\n".join([" ".join(other[: size // 2]), " ".join(other[size // 2 :])])))
    for a, b, (gone, new) in zip(one, two, differences(one, two), strict=True):
        assert sorted(gone) == sorted(np.setdiff1d(a, b)) and sorted(new) == sorted(np.setdiff1d(b, a))
        assert max(Counter(a.tolist()).values(), default=1) == 1


def test_texts_of_any_length_are_cut_alike():
    words = [f"w{i}" for i in range(80)]
    for before, after in [(4, 5), (12, 12), (62, 64), (67, 61), (80, 50)]:
        kept = min(before, after) * 3 // 4
        other = words[:kept] + [f"new{i}" for i in range(after - kept)]
        one, two = digests(" ".join(words[:before])), digests(" ".join(other))
        assert likeness([one], [two]) == [kept / (before + after - kept)]


def test_equal_texts_have_equal_fingerprints(spark):
    rows = documents(spark, ["a b c d", "a b c d", "a b c e", "one two " * 500]).withColumns(
        {"other": F.when(F.col("doc_id") == 3, F.concat("text", F.lit("three"))).otherwise(F.col("text")), "near": F.lit("mine")}
    )
    made = add_fingerprints(rows, {"print": "text"}, {"near": ("text", "other")}, ["doc_id", "text"])
    assert made.columns == ["doc_id", "text", "print", "near"]
    found = made.collect()
    assert len(found) == rows.count()
    texts = {r.text or "" if (r.text or "").strip() else "" for r in found}
    assert len({r.print for r in found}) == len(texts)
    assert {r.near for r in found if r.doc_id != 3} == {1.0}
    assert [0.9 < r.near < 1 for r in found if r.doc_id == 3] == [True]


def test_stored_fingerprints_tell_small_differences():
    text = " ".join(f"w{i}" for i in range(500))
    versions = [text, text + " end", text.replace("w250", "changed"), "another text " * 40 + text[:900]]
    sets = [digests(x) for x in versions]
    marks = fingerprint(sketch(sets, CELLS))
    for i in (0, 1, 2):
        expected = set(sets[0].tolist()), set(sets[i].tolist())
        assert stored_differences(marks[0], marks[i]) == (expected[0] - expected[1], expected[1] - expected[0])
    assert stored_differences(marks[0], marks[3]) is None
