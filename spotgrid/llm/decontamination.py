"""Finding benchmark items that leaked into a corpus, by a prefix-filtered set join.

An item is looked for through its windows: every run of ``window`` consecutive words, or the
whole item if it is shorter. Each window is a sequence of short shingles. A document that
contains a window contains all its shingles, so it is enough to look for the rarest one, the
window's prefix:

1. One pass over the corpus keeps the places of all shingles that occur in any item, and with
   them counts how common each is.
2. The rarest shingle of each window proposes where the window may start. Starts before the
   document's first word or too near its end are dropped.
3. A proposed place is verified by the whole chain of the window's shingles at their places,
   which fixes every word of the window.

Everything is DataFrame functions. Work after the first pass follows the number of matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .words import broadcast_if_small, lower_ascii

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_IN_WORDS), "")


def _shingles(words: Column, size: int) -> Column:
    """A hash of the ``size`` words from each place on; the last ``size - 1`` are not whole."""
    return F.transform(words, lambda _, at: F.xxhash64(F.lit(size), *[F.get(words, at + k) for k in range(size)]))


def _places(shingles: Column) -> Column:
    return F.transform(shingles, lambda shingle, at: F.struct(at.alias("at"), shingle.alias("shingle")))


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """item_id, n_words, size (of its shingles) and shingles of every window."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window, F.lit(0))
    placed = items.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at")).select(
        "item_id", F.slice("words", F.col("at") + 1, window).alias("words")
    )
    size = F.least(F.size("words"), F.lit(SHINGLE))
    chains = F.coalesce(
        *[
            F.when(size == s, F.slice(_shingles(F.col("words"), s), 1, F.size("words") - s + 1))
            for s in range(1, SHINGLE + 1)
        ]
    )
    return placed.select("item_id", F.size("words").alias("n_words"), size.alias("size"), chains.alias("shingles"))


def find_benchmark_windows(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each document has of the benchmark's items.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z in
    lower case. Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``n_items``, ``item_ids`` (sorted strings) and
    ``contaminated``.

    A null or empty text has no words; an item without words is never found. Repeated rows (same
    id and text) give one row; an item without an id counts in ``n_hit`` only. Other columns of
    both tables are ignored.
    """
    windows = stored(_windows(benchmark, window).withColumn("window_id", F.xxhash64("shingles")), "windows")
    chains = windows.select("window_id", "n_words", "shingles").dropDuplicates(["window_id"])
    wanted = stored(windows.select(F.explode("shingles").alias("shingle")).distinct(), "item-shingles")
    sizes = sorted(row.size for row in windows.select("size").distinct().collect()) or [SHINGLE]  # at most three

    split = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
    hashed = split.select(
        "doc_id",
        "text_key",
        F.size("words").alias("n_words"),
        *[_shingles(F.col("words"), s).alias(f"of_{s}") for s in sizes],
    )
    # The null in front stands for the document itself, so that one pass also counts its words.
    places = F.concat(
        F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("long").alias("shingle"))),
        *[_places(F.col(f"of_{s}")) for s in sizes],
    )
    spread = hashed.select("doc_id", "text_key", "n_words", F.inline(places))
    found = stored(
        spread.join(broadcast_if_small(wanted.withColumn("wanted", F.lit(True))), "shingle", "left")
        .where(F.col("wanted") | (F.col("at") < 0))
        .drop("wanted"),
        "shingle-places",
    )
    key = ["doc_id", "text_key"]
    places = found.where("at >= 0").dropDuplicates([*key, "at", "shingle"])

    common = places.groupBy("shingle").count()
    prefixes = (
        chains.select("window_id", "n_words", "shingles", F.posexplode("shingles").alias("offset", "shingle"))
        .join(common, "shingle")
        .groupBy("window_id")
        .agg(
            F.min_by(F.struct("shingle", "offset", F.col("n_words").alias("length"), "shingles"), F.struct("count", "shingle", "offset")).alias("w")
        )
        .select("window_id", "w.*")
    )
    start = F.col("at") - F.col("offset")
    proposed = (
        places.join(prefixes, "shingle")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select(*key, "window_id", "length", start.alias("start"), F.size("shingles").alias("needed"), F.posexplode("shingles").alias("step", "shingle"))
        .withColumn("at", F.col("start") + F.col("step"))
    )
    same = [proposed[k].eqNullSafe(places[k]) for k in key] + [proposed[k] == places[k] for k in ("at", "shingle")]
    occurrences = (
        proposed.join(places, same, "left_semi")
        .groupBy(*key, "window_id", "start", "length", "needed")
        .count()
        .where("count = needed")
    )
    occurrences = stored(occurrences.select(*key, "window_id", "start", "length"), "occurrences")

    covered = (
        occurrences.select(*key, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
        .distinct()
        .groupBy(*key)
        .agg(F.count("*").alias("n_hit"))
    )
    items = (
        occurrences.select(*key, "window_id")
        .distinct()
        .join(windows.select("window_id", F.col("item_id").cast("string").alias("item_id")), "window_id")
        .groupBy(*key)
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    none = F.array().cast("array<string>")
    totals = found.where("at < 0").select(*key, F.col("n_words").cast("long"), F.lit(0).cast("long").alias("n_hit"), none.alias("item_ids"))
    hits = covered.select(*key, F.lit(None).cast("long").alias("n_words"), "n_hit", none.alias("item_ids"))
    leaked = items.select(*key, F.lit(None).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), "item_ids")
    return (
        totals.unionByName(hits)
        .unionByName(leaked)
        .groupBy(*key)
        .agg(F.max("n_words").alias("n_words"), F.max("n_hit").alias("n_hit"), F.max("item_ids").alias("item_ids"))
        .select(*key, "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids", (F.col("n_hit") > 0).alias("contaminated"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no window of any item occurs, with all their columns."""
    found = find_benchmark_windows(documents, benchmark, window).where("contaminated")
    leaked = stored(found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")), "contaminated")
    same = documents["doc_id"].eqNullSafe(leaked["_id"]) & (F.xxhash64(documents["text"]) == leaked["_text"])
    return documents.join(broadcast_if_small(leaked), same, "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and whose."""
    found = find_benchmark_windows(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )
