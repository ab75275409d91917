"""Near-copies of documents by the Jaccard similarity of their word n-grams.

The join never looks at all pairs, nor at all pairs of a group:

1. Documents with equal shingle sets fall together by a hash of the set; one of them goes on.
2. Each set has minhash keys. Sets are in size bands so wide that two similar sets are in
   the same band or in neighbouring ones. A *tile* is one key in one band (a set is in two bands'
   tiles). There are so many keys that a pair at the threshold shares no tile with a probability
   of 10^-9; then only, a link could be lost.
3. In each tile, every document is compared with the one that shares tiles with most others. Components of these links
   join most copies of a group, with one comparison for each document and tile.
4. What remains are tiles that still hold several components. There, every document outside the
   tile's largest component is compared with the documents of the other components. Pairs inside a
   component are never made, as they can't change the result.
5. Documents made from one template can be much alike and still below the threshold. Then a tile has many
   documents outside its largest component. The documents of such crowded tiles get finer tiles first:
   one for each of their rarest shingles, by the prefix rule of set joins, which loses no
   link. What a template gives all its documents is common, so it brings none of them together.

A comparison first counts the bits in which two hashed bitmaps differ: each takes at least one
member that the other set lacks, which bounds the overlap from above. Only pairs that the
bound lets through have their sorted arrays intersected.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .components import connected_components
from .shingles import BITMAP_LONGS, MinHash, bitmap, keys_needed, rare_member_keys, shingle_set
from .words import broadcast_if_small, few_texts

ROWS_IN_KEY = 5
MISSED = 1e-9
#: A tile with more documents outside its largest component is divided. This changes the time taken, not the result.
CROWDED = 200
#: Shingles are counted by their hash in so many places, a power of two: 8 MB for every executor.
COUNT_PLACES = 1 << 20


@functools.lru_cache(maxsize=4)
def _minhash(percent: int) -> MinHash:
    return MinHash(keys_needed(percent / 100, ROWS_IN_KEY, MISSED), ROWS_IN_KEY)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *map(_signed, arrays)]))


def _signatures(words: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = _minhash(percent)
        nothing = np.zeros(0, np.uint64)
        for batch in few_texts(batches):
            sets = [shingle_set(text or b"", words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "same": pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                    "keys": _lists([minhash.keys(x) if len(x) else nothing for x in sets]),
                    "bits": _lists([bitmap(x) for x in sets]),
                }
            )

    return sign


def _sets(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            sets = [shingle_set(text or b"", words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("doc_id"),
                    "bits": pa.array([bitmap(x).tobytes() for x in sets], pa.binary()),
                    "members": _lists(sets),
                }
            )

    return make


def _similar(percent: int):
    """Of pairs with both sets, those with 100 * intersection >= percent * union."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            one, two = batch.column("a_members"), batch.column("b_members")
            sizes = np.diff(one.offsets.to_numpy()), np.diff(two.offsets.to_numpy())
            both = sizes[0].astype(np.int64) + sizes[1]
            bits = [
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                for c in ("a_bits", "b_bits")
            ]
            most = (both - np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64)) // 2
            keep = 100 * most >= percent * (both - most)
            for i in np.flatnonzero(keep):
                a, b = one[i].values.to_numpy(), two[i].values.to_numpy()
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * shared >= percent * (both[i] - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return verify


def _links(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``a``-``b`` pairs whose documents are similar."""
    pairs = stored(pairs, "pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    texts = documents.join(broadcast_if_small(wanted), "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(_sets(words), "id long, bits binary, members array<long>"), "shingle-sets")
    of = {side: sets.select(*[F.col(c).alias(f"{side}_{c}") for c in sets.columns]) for side in "ab"}
    full = pairs.join(of["a"], F.col("a") == F.col("a_id")).join(of["b"], F.col("b") == F.col("b_id"))
    return stored(full.mapInArrow(_similar(percent), "a long, b long"), "similar-pairs")


def _rare_keys(counts: np.ndarray, percent: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            sets = [x.values.to_numpy().view(np.uint64) for x in batch.column("members")]
            yield pa.RecordBatch.from_pydict(
                {"first": batch.column("id"), "keys": _lists([rare_member_keys(x, counts, percent) for x in sets])}
            )

    return make


def _finer_tiles(crowd: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Tiles of the documents in ``crowd`` by their rarest shingles."""
    wanted = broadcast_if_small(stored(crowd.select(F.col("first").alias("doc_id")).distinct(), "crowded-ids"))
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(words), "id long, bits binary, members array<long>")
    sets = stored(sets.where(F.size("members") > 0).select("id", "members"), "crowded-sets")
    place = F.col("member").bitwiseAND(F.lit(COUNT_PLACES - 1))
    found = sets.select(F.explode("members").alias("member")).groupBy(place.alias("place")).count().toArrow()
    counts = np.zeros(COUNT_PLACES, np.int64)
    counts[found["place"].to_numpy()] = found["count"].to_numpy()
    keys = sets.mapInArrow(_rare_keys(counts, percent), "first long, keys array<long>")
    keys = keys.join(crowd, "first").select(F.explode("keys").alias("key"), "first", "n_shingles", "component")
    role = F.col("key").bitwiseAND(F.lit(3)).cast("int")
    return keys.select(F.shiftright("key", 2).alias("tile"), role.alias("role"), "first", "n_shingles", "component")


def _mixed_tiles(placed: DataFrame) -> DataFrame:
    """The tiles that hold several components, with the largest as ``main`` and the number of documents ``outside`` it.

    Documents with role 1 are compared with those of role 2 only, so a tile without either is left out.
    """
    ends = [f(c).alias(f"{name}_{c}") for c in ("component", "role") for name, f in (("low", F.min), ("high", F.max))]
    mixed = placed.groupBy("tile").agg(*ends).where("low_component < high_component and (low_role = 0 or low_role < high_role)")
    placed = stored(placed.join(mixed.select("tile"), "tile", "left_semi"), "mixed-tiles")
    main = placed.groupBy("tile", "component").count().groupBy("tile").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), (F.sum("count") - F.max("count")).alias("outside")
    )
    return placed.join(main, "tile")


def ngram_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more. A component has all documents that links connect; its id is the
    smallest document id. A document with fewer words has them all as one shingle. One without words,
    a null text included, is linked with nothing. Repeated rows stay; rows that share an id
    have each other's links. A row without an id gets no component. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = stored(
        texts.mapInArrow(_signatures(words, percent), "doc_id long, n_shingles long, same binary, keys array<long>, bits array<long>"),
        "signatures",
    )
    firsts = stored(
        signed.where("same is not null and doc_id is not null")
        .groupBy("same")
        .agg(F.min("doc_id").alias("first"), F.min_by(F.struct("n_shingles", "keys", "bits"), "doc_id").alias("s"))
        .select("same", "first", "s.*"),
        "distinct-sets",
    )

    band = F.floor(F.log(F.col("n_shingles").cast("double")) / -math.log(percent / 100) + 1e-9)
    tiles = firsts.select("first", "n_shingles", F.explode("keys").alias("key"), band.alias("band")).select(
        F.explode(F.array(F.xxhash64("key", "band"), F.xxhash64("key", F.col("band") + 1))).alias("tile"), "first", "n_shingles"
    )
    shared = tiles.groupBy("tile").agg(F.min("first").alias("low"), F.max("first").alias("high"), F.count("*").alias("size"))
    members = stored(tiles.join(shared.where("low < high").select("tile", "size"), "tile"), "tiles")
    # The document that meets most others is closest to the middle of its group.
    met = members.groupBy("first").agg(F.sum("size").alias("met"))
    leaders = members.join(met, "first").groupBy("tile").agg(F.max_by("first", F.struct("met", "first")).alias("leader"))
    pairs = members.join(leaders, "tile").where("first <> leader")
    edges = _links(
        pairs.select(F.greatest("first", "leader").alias("a"), F.least("first", "leader").alias("b")).distinct(),
        texts, words, percent,
    )
    found = stored(connected_components(edges), "components")

    placed = members.join(found, F.col("first") == F.col("node"), "left").select(
        "tile", F.lit(0).alias("role"), "first", "n_shingles", F.coalesce("component", "first").alias("component")
    )
    placed = stored(_mixed_tiles(placed), "tiles-with-main")
    crowd = stored(placed.where(F.col("outside") > CROWDED).select("first", "n_shingles", "component").distinct(), "crowd")
    if not crowd.isEmpty():
        finer = _mixed_tiles(stored(_finer_tiles(crowd, texts, words, percent), "finer-tiles"))
        placed = placed.where(F.col("outside") <= CROWDED).unionByName(finer)
    maps = firsts.select("first", *[F.get("bits", F.lit(i)).alias(f"bits_{i}") for i in range(BITMAP_LONGS)])
    placed = placed.join(maps, "first")
    others = placed.where("component <> main").select(
        "tile", F.when(F.col("role") > 0, 3 - F.col("role")).otherwise(0).alias("role"),
        F.col("first").alias("a"), F.col("n_shingles").alias("a_size"), F.col("component").alias("a_component"),
        *[F.col(f"bits_{i}").alias(f"a_bits_{i}") for i in range(BITMAP_LONGS)],
    )
    both = F.col("a_size") + F.col("n_shingles")
    differ = functools.reduce(
        operator.add, [F.bit_count(F.col(f"bits_{i}").bitwiseXOR(F.col(f"a_bits_{i}"))) for i in range(BITMAP_LONGS)]
    )
    # Half of (both - differ) members are shared at most, so the union has half of (both + differ).
    bound = 100 * (both - differ) >= percent * (both + differ)
    once = (F.col("component") == F.col("main")) | (F.col("a") > F.col("first"))
    rest = (
        others.join(placed, ["tile", "role"])
        .where((F.col("a_component") != F.col("component")) & once & bound)
        .select(F.greatest("a", "first").alias("a"), F.least("a", "first").alias("b"))
        .distinct()
    )
    more = _links(rest.join(edges, ["a", "b"], "left_anti"), texts, words, percent)
    found = stored(connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)), "components")

    named = firsts.join(found, F.col("first") == F.col("node"), "left").select(
        "same", F.coalesce("component", "first").alias("component")
    )
    joined = signed.select("doc_id", "n_shingles", "same").join(named, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )
    return joined


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Rows that share an id but not the text are documents of their own; of rows that share both, one
    stays. Documents without words and rows without an id stay.
    """
    rows = documents.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    ids = stored(rows.where("doc_id is not null").groupBy("_row").agg(F.min("doc_id").alias("_id"), F.count("*").alias("_times")), "row-ids")
    found = ngram_components(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    found = stored(found.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(ids, "_row"), "row-components")
    place = F.struct("_id", "_row")
    groups = found.groupBy("component_id").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    groups = stored(groups.select("component_id", "first"), "copied-groups")
    copies = stored(found.join(broadcast_if_small(groups), "component_id").where(place > F.col("first")).select("_row"), "copies")
    kept = rows.join(broadcast_if_small(copies), "_row", "left_anti")
    repeated = stored(ids.where("_times > 1").select("_row"), "repeated-rows")
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(*documents.columns)


def ngram_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to: four-word shingles, 85 % alike."""
    return ngram_components(spark.read.parquet(f"{base_dir}/documents.parquet"), words=4, percent=85)
