"""Toxicity scores from a logistic regression learned by FTRL-proximal.

A text's features are its distinct single words, word pairs and pairs with one word between, and
the beginnings of its words, which inflected forms share, all hashed to ``SLOTS`` weights.
FTRL-proximal gives each weight its own learning rate and keeps it at exactly zero until the
evidence outweighs the L1 penalty, so the model is a short list of weights that is small enough to
send to every executor, whatever the corpus.

The model is learned in one task from at most ``MAX_LABELLED`` labelled documents, those with the
smallest hashes of their ids. Every document is scored, over its whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .words import broadcast_if_small, few_texts

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS  # and one more for the base rate
MAX_LABELLED = 20_000
EPOCHS = 2
#: Bytes of a word's beginning.
STEM = 5
#: Learning rate and its smoothing, L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1

_SPACES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(text: str | None) -> np.ndarray:
    """The slots of a text's words, pairs, skip pairs and stems, with repeats."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_SPACES).split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = one[:-1] * _PAIR + one[1:] if len(one) > 1 else one[:0]
    skip = one[:-2] * _SKIP + one[2:] if len(one) > 2 else one[:0]
    stem = np.fromiter(map(zlib.crc32, [word[:STEM] for word in words]), np.uint64, len(words)) ^ _SKIP
    return ((np.concatenate([one, two, skip, stem]) * _PAIR) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Ftrl:
    """Logistic regression on sets of slots, one document at a time."""

    def __init__(self):
        self.z, self.n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, slots: np.ndarray, label: int) -> None:
        weights = self.weights(slots)
        error = chance(weights.sum()) - label
        square = error * error
        rate = (np.sqrt(self.n[slots] + square) - np.sqrt(self.n[slots])) / ALPHA
        self.z[slots] += error - rate * weights
        self.n[slots] += square


def chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[np.ndarray, int]] = []
    for batch in few_texts(batches):
        slots = [np.append(np.unique(features(text)), SLOTS).astype(np.int32) for text in batch.column("text").to_pylist()]
        # Views of one large array, whose memory goes back to the system in the end.
        packed = np.split(np.concatenate(slots), np.cumsum([len(x) for x in slots])[:-1])
        rows += zip(packed, batch.column("label").to_pylist(), strict=True)
    model = Ftrl()
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            model.learn(*rows[i])
    weights = model.weights()
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(kept, pa.int32()), "weight": weights[kept]})


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The nonzero weights, at most ``SLOTS`` + 1, learned from the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Rows with a null in either don't count; of
    several labels of a document the largest does. Without any the model is empty and scores 0.5.
    """
    known = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    sample = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED), "toxicity-labels")
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    ordered = rows.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "label")
    found = ordered.mapInArrow(_learn, "slot int, weight double").toPandas()
    return found["slot"].to_numpy(np.int64), found["weight"].to_numpy()


def score_toxicity(texts: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``texts`` (a frame with ``doc_id``, ``text``) as ``doc_id``, ``text_key`` and ``score``.

    ``text_key`` is a hash of the text. Null and empty texts get the model's base rate.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    dense: list[np.ndarray] = []

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not dense:
            slots, weights = shared.value
            dense.append(np.zeros(SLOTS + 1, np.float32))
            dense[0][slots] = weights
        weights = dense[0]
        for batch in few_texts(batches):
            scores = []
            for text in batch.column("text").to_pylist():
                slots = features(text)
                slots = np.unique(slots[weights[slots] != 0])
                scores.append(chance(weights[slots].sum(dtype=float) + weights[SLOTS]))
            yield batch.drop_columns(["text"]).append_column("score", pa.array(scores, pa.float64()))

    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kinds = keyed.drop("text").schema
    return keyed.mapInArrow(score, kinds.add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from learning, about one in five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_on(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A model of ``labels.toxic``, from documents that are not held out."""
    return learn_toxicity(documents, labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label")))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or less, with all their columns.

    A score of exactly 0.5, which every document gets without labels, says nothing.
    """
    scores = score_toxicity(documents.select("doc_id", "text"), learned_on(documents, labels))
    toxic = stored(scores.where("score > 0.5").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")), "toxic")
    same = documents["doc_id"].eqNullSafe(toxic["_id"]) & (F.xxhash64(documents["text"]) == toxic["_text"])
    return documents.join(broadcast_if_small(toxic.distinct()), same, "left_anti")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model learned from the labelled ones."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = learned_on(documents, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
