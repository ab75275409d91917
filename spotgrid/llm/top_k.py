"""Exact search for the vectors with the highest inner products, by reading sorted lists.

For every dimension the candidates are sorted by their component. A query reads all of these lists
together, each from the end that raises its score, and adds up what it has seen of each candidate. The
unseen components are no better than where their lists have been read to and no worse than their
lists' far ends, which bounds every score from above and below. Reading stops when few candidates are left
whose upper bound reaches the ``k``-th best score known; their scores are then completed. Candidates come
in blocks, and the scores of one block are the known ones of the next. So every result is exact,
and most lists are read in part only.

Queries and candidates are dealt to the cells of a grid, each cell to a task of its own, and each task
returns its ``k`` best for every query. A cell has a bounded number of queries and reads its candidates
as a stream of blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .vectors import finite_vectors, matrix, of_length

#: Components are whole numbers: ``SCALE`` times the component, rounded down.
SCALE = 256
#: Queries of one cell, about; they are held in memory.
QUERIES_IN_CELL = 4096
#: Candidates of one cell at most, about; they pass by in blocks.
CANDIDATES_IN_CELL = 1 << 20
#: Candidates whose lists are sorted and read together.
BLOCK = 2048
#: Parts of a list that are read at a time, and of the candidates that may be left when reading stops.
READ, LEFT = 1 / 4, 1 / 16


class SortedLists:
    """A block of candidates and, for each dimension, their components in rising order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(vectors.T, self.order, axis=1).astype(np.float32)

    def contenders(self, queries: np.ndarray, k: int, known: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the places of all candidates that may be among its ``k`` best and reach its
        ``known`` score, and of few others. All queries read the lists in step."""
        n = len(self.ids)
        raising, lowering = (np.float32(x) for x in (queries.clip(min=0), queries.clip(max=0)))
        # Scores are bounded in 32 bits, so the bounds are kept apart by what rounding may do.
        rounding = queries.shape[1] * np.finfo(np.float32).eps * (np.abs(queries) @ np.abs(self.values).max(axis=1))
        smallest, largest = self.values[:, :1], self.values[:, -1:]
        # What the lists have shown from above and from below; unread components have no value yet.
        above, below = np.full((2, *self.values.shape), np.nan, np.float32)
        active = np.arange(len(queries))
        step = math.ceil(n * READ)
        for at in range(0, n, step):
            up, down = slice(at, at + step), slice(max(0, n - at - step), n - at)
            np.put_along_axis(below, self.order[:, up], self.values[:, up], axis=1)
            np.put_along_axis(above, self.order[:, down], self.values[:, down], axis=1)
            next_above, next_below = self.values[:, down.start, None], self.values[:, min(at + step, n) - 1, None]
            bounds = known[active]
            if n > k and np.isinf(bounds).any():
                lower = raising[active] @ np.where(np.isnan(above), smallest, above) + lowering[active] @ np.where(np.isnan(below), largest, below)
                bounds = np.maximum(bounds, np.partition(lower, n - k, axis=1)[:, n - k] - rounding[active])
            unseen = (raising[active] @ next_above + lowering[active] @ next_below)[:, 0]
            ready = unseen + rounding[active] < bounds  # no candidate that is still in no list qualifies
            if at + step >= n:
                ready[:] = True
            if not ready.any():
                continue
            some, bounds = active[ready], bounds[ready]
            upper = raising[some] @ np.where(np.isnan(above), next_above, above) + lowering[some] @ np.where(np.isnan(below), next_below, below)
            left = upper + rounding[some, None] >= bounds[:, None]
            done = (left.sum(axis=1) <= max(k, n * LEFT)) | (at + step >= n)
            for i, found in zip(some[done], left[done], strict=True):
                yield i, np.flatnonzero(found)
            active = np.setdiff1d(active, some[done])
            if not len(active):
                return


def best_of_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: Iterator[SortedLists], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of each query, best first, equal scores by id.

    A query's own id is no candidate. Where there are fewer than ``k``, scores are infinitely low.
    """
    ids = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), -np.inf)
    for block in blocks:
        # One more than k, as the query itself may be in the block.
        for i, found in block.contenders(queries, k + 1, scores[:, -1].copy()):
            found = found[block.ids[found] != query_ids[i]]
            every = np.concatenate([scores[i], block.vectors[found] @ queries[i]])
            named = np.concatenate([ids[i], block.ids[found]])
            best = np.lexsort((named, -every))[:k]
            ids[i], scores[i] = named[best], every[best]
    return ids, scores


def _search_cell(k: int):
    def whole(vectors: pa.Array) -> np.ndarray:
        return np.floor(SCALE * matrix(vectors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: list[pa.RecordBatch] = []

        def blocks() -> Iterator[SortedLists]:
            for batch in batches:  # all queries come first
                n_queries = batch.num_rows - batch.column("candidate").true_count
                if n_queries:
                    queries.append(batch.slice(0, n_queries))
                for at in range(n_queries, batch.num_rows, BLOCK):
                    part = batch.slice(at, BLOCK)
                    yield SortedLists(part.column("vec_id").to_numpy(), whole(part.column("embedding")))

        stream = blocks()
        first = next(stream, None)
        if first is None or not queries:
            return
        query_ids = np.concatenate([x.column("vec_id").to_numpy() for x in queries])
        vectors = np.concatenate([whole(x.column("embedding")) for x in queries])
        ids, scores = best_of_blocks(vectors, query_ids, itertools.chain([first], stream), k)
        real = scores.ravel() > -np.inf
        yield pa.RecordBatch.from_pydict(
            {
                "query_id": np.repeat(query_ids, k)[real],
                "vec_id": ids.ravel()[real],
                "score": scores.ravel()[real].astype(np.int64),
            }
        )

    return search


RESULT = "query_id long, rank int, vec_id long, score long"


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest score for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. The score is the inner product of the vectors in whole
    numbers, exact up to 2^53. Equal scores go by the smaller id. A query's own id is no candidate for
    it. Rows without an id take no part, nor do vectors that are null, empty, not finite, or of another
    length than most candidates. Of queries that share an id, one is searched.
    """
    spark = candidates.sparkSession
    usable = [finite_vectors(x.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null")) for x in (queries, candidates)]
    lengths = usable[1].groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    queries, candidates = (of_length(x, lengths["length"]) for x in usable)
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    rows = max(1, math.ceil(queries.count() / QUERIES_IN_CELL))
    columns = max(math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / rows), math.ceil(lengths["count"] / CANDIDATES_IN_CELL))
    dealt = F.xxhash64("vec_id")
    every_row, every_column = F.sequence(F.lit(0), F.lit(rows - 1)), F.sequence(F.lit(0), F.lit(columns - 1))
    cells = queries.select("vec_id", "embedding", F.lit(False).alias("candidate"), F.pmod(dealt, F.lit(rows)).alias("row"), F.explode(every_column).alias("column"))
    cells = cells.unionByName(
        candidates.select("vec_id", "embedding", F.lit(True).alias("candidate"), F.explode(every_row).alias("row"), F.pmod(dealt, F.lit(columns)).alias("column"))
    )
    cell = (F.col("row") * columns + F.col("column")).cast("int")
    found = (
        cells.repartitionById(rows * columns, cell)
        .select("candidate", "vec_id", "embedding")
        .sortWithinPartitions("candidate", "vec_id")
        .mapInArrow(_search_cell(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For one embedding in fifty, the five others with the highest inner product."""
    embeddings = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_k(embeddings.where("vec_id % 50 = 0"), embeddings)
