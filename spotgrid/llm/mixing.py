"""Mixing the sources of a corpus to target weights.

Sources are leaves of a tree, by default domain, language, source. A token budget flows from the
root to the leaves by the nodes' weights. A node can't take more than its subtree holds, times
``max_epochs``; what it leaves is shared by its siblings, and only if they are full by the nodes
above. Each leaf then gives its documents in a seeded order, as many whole epochs as its budget
allows and of the next epoch the first documents until the budget is reached.

The order of a leaf is a hash, so its prefix is all documents up to some hash. That bound is found
from sums over ``BUCKETS`` ranges of hashes and an exact running sum in one of them. However
large a leaf is, no task sorts it, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .words import broadcast_if_small

BUCKET_BITS = 10
BUCKETS = 1 << BUCKET_BITS
TREE = ("domain", "lang", "source")
#: Weights of the domains of ``with_domain``.
WEIGHTS = {("crawl",): 0.4, ("forum",): 0.35, ("reference",): 0.25}


def with_domain(documents: DataFrame) -> DataFrame:
    """``documents`` with the ``domain`` of their source: the crawl, forums or reference works."""
    number = F.regexp_extract("source", r"(\d+)$", 1)
    domain = F.when(number == "0", "crawl").when(F.length(number) == 1, "forum").otherwise("reference")
    return documents.withColumn("domain", F.coalesce(domain, F.lit("reference")))


def _weighted(leaves: DataFrame, path: list[str], siblings: WindowSpec, weights: dict, smoothing: float, max_epochs: float) -> DataFrame:
    """The nodes at ``path`` with ``tokens``, ``weight`` and ``room``, the most they can take."""
    nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens"))
    given = [(*[str(x) for x in k], float(w)) for k, w in weights.items() if len(k) == len(path)]
    kinds = ", ".join([f"`{c}` string" for c in path] + ["given double"])
    nodes = nodes.join(F.broadcast(leaves.sparkSession.createDataFrame(given, kinds)), path, "left")
    part = F.coalesce(F.try_divide("tokens", F.sum("tokens").over(siblings)), F.lit(0.0))
    nodes = nodes.withColumn("weight", F.greatest(F.coalesce("given", F.pow(part, F.lit(smoothing))), F.lit(1e-12)))
    return nodes.withColumn("room", F.col("tokens") * max_epochs)


def _siblings(parent: list[str]) -> WindowSpec:
    return Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))


def budget_for(leaves: DataFrame, epochs: float, tree: tuple[str, ...], weights: dict, smoothing: float, max_epochs: float) -> float:
    """The smallest budget of which ``allocate`` gives every leaf ``epochs`` times its tokens.

    From the leaves up: the node that needs most for its weight sets what its siblings get, unless
    they are full before.
    """
    needs = leaves.select(*tree, (F.col("tokens") * float(min(epochs, max_epochs))).alias("need"))
    for depth in range(len(tree), 0, -1):
        path, parent = list(tree[:depth]), list(tree[: depth - 1])
        nodes = _weighted(leaves, path, _siblings(parent), weights, smoothing, max_epochs).join(needs, path)
        nodes = nodes.withColumn("level", F.max(F.col("need") / F.col("weight")).over(_siblings(parent)))
        needs = nodes.groupBy(*parent).agg(F.sum(F.least("room", F.col("level") * F.col("weight"))).alias("need"))
    return needs.first()[0] or 0.0


def allocate(leaves: DataFrame, budget: float, tree: tuple[str, ...], weights: dict, smoothing: float, max_epochs: float) -> DataFrame:
    """``leaves`` (the tree's columns and ``tokens``) with ``share``, each leaf's part of ``budget``.

    ``weights`` maps paths from the root to weights among siblings. A node without one weighs its
    part of its siblings' tokens to the power ``smoothing``.
    """
    above = leaves.sparkSession.createDataFrame([(float(budget),)], "share double")
    for depth in range(1, len(tree) + 1):
        path, parent = list(tree[:depth]), list(tree[: depth - 1])
        siblings = _siblings(parent)
        nodes = _weighted(leaves, path, siblings, weights, smoothing, max_epochs)
        nodes = nodes.join(above, parent) if parent else nodes.crossJoin(above)  # one row above the root
        # Siblings fill up in the order of room for their weight.
        order = siblings.orderBy(F.col("room") / F.col("weight"), *path)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", before + F.col("room") / F.col("weight") * after <= F.col("share"))
        left = F.col("share") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        nodes = nodes.withColumn("part", F.when(F.col("full"), F.col("room")).otherwise(F.try_divide(left * F.col("weight"), open_weight)))
        above = nodes.select(*path, F.col("part").alias("share"))
    return leaves.join(above, list(tree))


def mix_sources(
    documents: DataFrame,
    tree: tuple[str, ...] = TREE,
    weights: dict | None = None,
    budget: float = 1.0,
    smoothing: float = 0.7,
    max_epochs: float = 4.0,
    seed: int = 1,
    least_epochs: float = 0.0,
) -> DataFrame:
    """The documents of a training mix with all their columns, a row for each time one is used,
    and ``epoch`` (from 1) and ``n_words`` in place of any such columns.

    ``budget`` is the size of the mix as a part of all words of ``documents``. The mix becomes larger
    if a leaf would get less than ``least_epochs`` times its words. A null in the tree's
    columns counts as an empty name. Documents without words are in every whole epoch, or in the mix
    once if their leaf has no words at all. Repeated rows are taken together.
    """
    names = [f"_{c}" for c in tree]
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = documents.withColumns(
        {n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, tree, strict=True)}
        | {"n_words": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")), "_order": order}
    )

    def bucket(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BUCKET_BITS).cast("int")

    sums = stored(
        rows.withColumn("bucket", bucket(F.col("_order"))).groupBy(*names, "bucket").agg(F.sum("n_words").alias("tokens")), "mix-sums"
    )
    leaves = sums.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    rules = tuple(names), weights or {}, smoothing, max_epochs
    least = budget_for(leaves, least_epochs, *rules) if least_epochs else 0.0
    shared = allocate(leaves, max(total * budget, least), *rules)
    epochs = F.coalesce(F.floor(F.try_divide(F.col("share"), F.col("tokens")) + 1e-9), F.lit(1))
    # Each epoch flips the hashes' bits in its own way, which gives it an order of its own.
    shared = stored(
        shared.withColumn("whole", epochs.cast("int"))
        .withColumn("rest", F.greatest(F.col("share") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
        .withColumn("flip", F.xxhash64(F.lit(seed), "whole"))
        .select(*names, "whole", "rest", "flip"),
        "mix-leaves",
    )
    running = Window.partitionBy(*names).orderBy("place")
    edges = (
        sums.join(shared, names)
        .withColumn("place", bucket(F.col("flip")).bitwiseXOR(F.col("bucket")))
        .withColumn("until", F.sum("tokens").over(running))
        .where((F.col("until") >= F.col("rest")) & (F.col("until") - F.col("tokens") < F.col("rest")))
        .select(*names, "bucket", "place", (F.col("rest") - F.col("until") + F.col("tokens")).alias("missing"), "flip")
    )
    edges = stored(edges, "mix-edges")
    # Signed numbers sort like hashes once their first bit is turned.
    turned = F.col("_order").bitwiseXOR(F.col("flip")).bitwiseXOR(F.lit(-(1 << 63)))
    inside = Window.partitionBy(*names).orderBy("turned").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = (
        rows.withColumn("bucket", bucket(F.col("_order")))
        .select(*names, "bucket", "n_words", "_order")
        .join(broadcast_if_small(edges), [*names, "bucket"])
        .select(*names, "n_words", "missing", turned.alias("turned"))
        .withColumn("until", F.sum("n_words").over(inside))
        .where(F.col("until") >= F.col("missing"))
        .groupBy(*names)
        .agg(F.min("turned").alias("bound"))
    )
    plan = stored(shared.join(bounds, names, "left").select(*names, "whole", "flip", "bound"), "mix-plan")
    times = F.col("whole") + F.when(turned <= F.col("bound"), 1).otherwise(0)
    return (
        rows.join(broadcast_if_small(plan), names)
        .withColumn("_times", times)
        .where("_times > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .drop(*names, "whole", "flip", "bound", "_times", "_order")
    )


def training_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents a training run reads, and how often, for the domains' target weights."""
    documents = with_domain(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mix_sources(documents, weights=WEIGHTS).select("doc_id", *TREE, "epoch", "n_words")
