"""Removing lines that repeat an earlier line, or differ from one by a single word.

Equal lines fall together by a hash of their words; the earliest, by document id and line number,
stands for them. Lines of ``FUZZY_WORDS`` words or more are also compared by their deletion
neighbourhood: a line's variants are the line without one word, and the line with a gap between two
words. Two lines have a variant in common, at the same place, exactly if one word replaced, added or
left out turns one into the other. So all lines of a variant are near each other, and the earliest of
them tells for each whether it has an earlier neighbour. No pairs are made.

Most lines have no neighbour. They are left out before variants are made: a line with a neighbour
shares its first or its last half with it. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .words import broadcast_if_small, running

#: Lines of fewer words go only if equal.
FUZZY_WORDS = 8


def _running(words: Column) -> Column:
    """A hash of the words before each place, from 0 words to all."""
    return running(words, F.lit(42).cast("long"), lambda before, word: F.xxhash64(before, word))


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, line number from 0, and words (between spaces, in lower case) of all lines but blank ones."""
    # Split before the lines become rows; after that, the condition on them would split them again.
    words = F.transform(F.split("text", "\n"), lambda line: F.array_remove(F.split(F.lower(line), " "), ""))
    return documents.select("doc_id", F.posexplode(words).alias("line", "words")).where(
        F.exists("words", lambda word: word.rlike(r"[^\s\p{Z}]"))
    )


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether equal words at both ends leave one word of the longer line at most."""
    longer = F.greatest(F.size(a), F.size(b))

    def same(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(first > 0, first - 1).otherwise(longer)

    return same(a, b) + same(F.reverse(a), F.reverse(b)) >= longer - 1


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of the lines to remove.

    A line goes if an equal line comes earlier, or if its first occurrence has a neighbour that
    comes earlier. Blank lines always stay. Rows without an id or a text have no lines here; rows that are repeated count as
    one document.
    """
    lines = _lines(documents.where("doc_id is not null"))
    place = F.struct("doc_id", "line")
    size = F.size("words")
    halves = [
        F.xxhash64(F.lit(end), half, F.slice("words", size - half + 1 if end else F.lit(1), half))
        for half in (F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int"))
        for end in (0, 1)
    ]
    hashed = stored(
        lines.select("doc_id", "line", F.xxhash64("words").alias("hash"), F.when(size >= FUZZY_WORDS, F.array_distinct(F.array(*halves))).alias("halves")),
        "line-hashes",
    )
    firsts = hashed.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("halves").alias("halves"))
    firsts = stored(firsts, "distinct-lines")

    halves = firsts.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high")
    maybe = stored(halves.join(broadcast_if_small(stored(shared.select("half"), "halves")), "half", "left_semi").select("hash").distinct(), "line-candidates")
    at = firsts.join(maybe, "hash").select("first.*", "hash")
    near = stored(lines.join(broadcast_if_small(stored(at, "candidate-places")), ["doc_id", "line"]).dropDuplicates(["hash"]), "candidate-lines")

    runs = near.select("hash", place.alias("first"), _running(F.col("words")).alias("ahead"), F.reverse(_running(F.reverse("words"))).alias("behind"))

    def joined(ahead: Column, behind: Column) -> Column:
        return F.zip_with(ahead, behind, lambda a, b: F.xxhash64(a, b))

    left_out = joined(F.slice("ahead", 1, F.size("ahead") - 1), F.slice("behind", 2, F.size("behind") - 1))
    gaps = joined(F.col("ahead"), F.col("behind"))
    variants = stored(runs.select("hash", "first", F.explode(F.array_distinct(F.concat(left_out, gaps))).alias("variant")), "line-variants")
    earliest = variants.groupBy("variant").agg(F.min(F.struct("first", "hash")).alias("e"), F.max("hash").alias("high"), F.min("hash").alias("low")).where("low < high")
    pairs = (
        variants.join(earliest.select("variant", "e"), "variant")
        .where("e.first < first")
        .groupBy("hash")
        .agg(F.min("e").alias("e"))
        .select("hash", F.col("e.hash").alias("other"))
    )
    words = near.select("hash", "words")
    verified = (
        pairs.join(words, "hash")
        .join(words.select(F.col("hash").alias("other"), F.col("words").alias("other_words")), "other")
        .where(_one_word_apart(F.col("words"), F.col("other_words")))
        .select("hash", F.lit(True).alias("near"))
    )
    known = firsts.join(verified, "hash", "left").where("near or first < last").select("hash", "first", "near")
    known = stored(known, "repeated-lines")
    return (
        hashed.select("doc_id", "line", "hash")
        .join(broadcast_if_small(known), "hash")
        .where(F.col("near") | (place > F.col("first")))
        .select("doc_id", "line")
    )


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without their repeated lines, and ``n_removed`` in place of any such column.

    Every row stays, with all other columns; a text may become empty, a null text stays null.
    """
    gone = repeated_lines(documents).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone"))
    rows = documents.drop("n_removed").join(gone, F.col("doc_id") == F.col("_id"), "left")
    kept = F.filter(F.split("text", "\n"), lambda _, line: ~F.array_contains("_gone", line))
    return rows.withColumns(
        {
            "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
            "n_removed": F.coalesce(F.size("_gone"), F.lit(0)),
        }
    ).drop("_id", "_gone")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with each line kept only where it first appears."""
    return remove_repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
