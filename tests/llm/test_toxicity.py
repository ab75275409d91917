"""Toxicity scores on documents that the model has not learned from."""

import random

from oddrows import DOCUMENTS, documents
from pyspark.sql import functions as F

from spotgrid.llm.toxicity import drop_toxic, held_out, learn_toxicity, learned_on, score_toxicity

LABELS = "doc_id long, quality int, toxic int"


def made_up(count):
    """Texts of neutral words; the toxic ones have some of a few made-up insults."""
    draw = random.Random(5)
    rows = []
    for _ in range(count):
        toxic = int(draw.random() < 0.3)
        words = [f"word{draw.randrange(400)}" for _ in range(draw.randrange(10, 120))]
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["blorg", "snarfhead", "gritface"]))
        rows.append((" ".join(words), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(1500)
    docs = documents(spark, [text for text, _ in rows]).withColumn("score", F.lit("mine"))
    labels = spark.createDataFrame([(i, 1, toxic) for i, (_, toxic) in enumerate(rows)] + [(None, None, 1), (3, None, None)], LABELS)
    scores = score_toxicity(docs.select("doc_id", "text"), learned_on(docs, labels)).withColumn("apart", held_out(F.col("doc_id"))).collect()
    assert len(scores) == docs.count()
    assert all(0 <= r.score <= 1 for r in scores)
    apart = [r for r in scores if r.apart and r.doc_id is not None and r.doc_id < len(rows)]
    assert len(apart) > 200
    assert sum((r.score >= 0.5) == bool(rows[r.doc_id][1]) for r in apart) / len(apart) > 0.97

    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    clean = {i for i, (_, toxic) in enumerate(rows) if not toxic}
    assert len(ids & clean) > 0.98 * len(clean)
    assert {None, 9001, 9002, 9007} <= ids


def test_no_labels_and_empty_tables(spark):
    docs, nothing = documents(spark), spark.createDataFrame([], LABELS)
    assert {r.score for r in score_toxicity(docs.select("doc_id", "text"), learned_on(docs, nothing)).collect()} == {0.5}
    empty = spark.createDataFrame([], DOCUMENTS)
    model = learn_toxicity(empty, spark.createDataFrame([(1, 1)], "doc_id long, label int"))
    assert score_toxicity(empty.select("doc_id", "text"), model).collect() == []
    assert drop_toxic(docs, nothing).count() == docs.count()
