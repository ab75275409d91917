"""Benchmark passages in documents, against a search of every window in every text."""

import random
import re

from oddrows import DOCUMENTS, documents
from pyspark.sql import functions as F

from spotgrid.llm.decontamination import drop_contaminated, find_benchmark_windows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def leaks(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        for i in range(len(other) - size + 1) if other else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == other[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_windows_equal_a_search_of_all(spark):
    draw = random.Random(11)
    vocabulary = ["the", "of", "And", "Ünder", "x1", *(f"t{i}" for i in range(12))]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([2, 3, 5, 9, 10, 11, 30])))) for i in range(25)]
    items += [(100, "solo"), (101, None), (102, "..."), (103, "the the the the"), (103, "x1 x1")]
    texts = []
    for _ in range(60):
        own = draw.choices(vocabulary, k=draw.randrange(1, 60))
        if draw.random() < 0.7:
            passage = words(draw.choice(items)[1])
            at = draw.randrange(len(own))
            own[at:at] = passage[draw.randrange(3) :]
        texts.append(draw.choice([" ", ", ", "\n"]).join(own))
    docs = documents(spark, texts).withColumns({"words": F.lit(1), "shingle": F.lit(2), "item_id": F.lit(3)})
    benchmark = spark.createDataFrame(items, ITEMS).withColumn("size", F.lit("x"))
    found = {(r.doc_id): (r.n_words, r.n_hit, r.item_ids) for r in find_benchmark_windows(docs, benchmark).collect()}
    rows = docs.where("doc_id < 9007 or doc_id is null").select("doc_id", "text").distinct().collect()
    assert {r.doc_id: found[r.doc_id] for r in rows} == {r.doc_id: leaks(r.text, items, 10) for r in rows}
    assert found[9007] == (60_000, 0, [])

    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.distinct().collect()) == sorted(str(i) for i, (_, hit, _) in found.items() if not hit)


def test_empty_tables(spark):
    docs, none = documents(spark), spark.createDataFrame([], ITEMS)
    assert not any(r.contaminated for r in find_benchmark_windows(docs, none).collect())
    assert drop_contaminated(docs, none).count() == docs.count()
    assert find_benchmark_windows(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a b c")], ITEMS)).collect() == []
