"""Flat curves: one row per published point, as exported in bulk.

All series-level work (copy removal, last point per position, the fill, first-series
deduplication and the defect profile) needs only the rows of one document. The export is
therefore hash-partitioned by ``doc_id`` once, and every later aggregate and window keyed by a
superset of ``doc_id`` runs inside those partitions without another exchange. The last points and the
fill go through each series in order of position, so they share one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timezones import SLOT_SECONDS, whole_steps
from .spread import spread

SERIES = ["doc_id", "series_index"]
_SLOT_MICROS = SLOT_SECONDS * 1_000_000

# Step length in seconds of each known resolution.
RESOLUTION_SECONDS = {"PT15M": 900, "PT30M": 1800, "PT60M": 3600}


def by_document(points: DataFrame) -> DataFrame:
    """The export hash-partitioned by document, to more tasks the more points it has."""
    return spread(points, "doc_id")


def last_point_per_position(points: DataFrame) -> DataFrame:
    """Per series and position, its row with the highest point index, and ``points``, the number of points there.

    Identical repeated rows count once.
    """
    usable = points.where(F.col("position").isNotNull() & F.col("price_eur_mwh").isNotNull())
    there = Window.partitionBy(*SERIES, "position").orderBy("point_index")
    counted = usable.select("*", F.dense_rank().over(there).alias("points"), F.lead("point_index").over(there).alias("_later"))
    return counted.where("_later IS NULL").drop("_later")


def forward_fill(points: DataFrame) -> DataFrame:
    """Dense quarter-hour rows of the PT15M series of an export.

    Each in-grid position carries its price to the slot before the next published position
    (``lead`` over the series, ordered by position), or to the end of the period.
    """
    per_position = last_point_per_position(points.where(F.col("resolution") == F.lit("PT15M")))
    n = whole_steps("period_start", "period_end")
    in_grid = per_position.withColumn("_n", n).where((F.col("position") >= 1) & (F.col("position") <= F.col("_n")))
    nxt = F.lead("position").over(Window.partitionBy(*SERIES).orderBy("position"))
    runs = in_grid.withColumn("_next", F.coalesce(nxt, F.col("_n") + 1))
    slots = runs.select(
        "doc_id", "zone", "fetched_at", "series_index", "period_start", "price_eur_mwh",
        F.explode(F.sequence(F.col("position"), F.col("_next") - 1)).alias("_slot"),
    )
    return slots.select(
        "doc_id",
        "zone",
        "fetched_at",
        "series_index",
        F.timestamp_micros(F.unix_micros("period_start") + (F.col("_slot").cast("long") - 1) * F.lit(_SLOT_MICROS)).alias(
            "timestamp"
        ),
        "price_eur_mwh",
    )


def first_series(dense: DataFrame) -> DataFrame:
    """One row per document and timestamp, the smallest series index winning."""
    best = F.min(F.struct("series_index", "price_eur_mwh")).alias("_b")
    return dense.groupBy("doc_id", "timestamp").agg(
        best, F.first("zone").alias("zone"), F.first("fetched_at").alias("fetched_at")
    ).select("doc_id", "zone", "fetched_at", "timestamp", F.col("_b.price_eur_mwh").alias("price_eur_mwh"))


def anomalies(points: DataFrame) -> DataFrame:
    """Defect profile per exported series; identical repeated rows count once."""
    points = points.dropDuplicates([*SERIES, "point_index"])
    step = F.lit(None).cast("int")
    for res, seconds in RESOLUTION_SECONDS.items():
        step = F.when(F.col("resolution") == F.lit(res), F.lit(seconds)).otherwise(step)
    per_position = points.groupBy(*SERIES, "position").agg(
        F.count("*").alias("_at"),
        F.count_if(F.col("price_eur_mwh").isNull()).alias("_null_prices"),
        F.first("resolution").alias("resolution"),
        F.first("period_start").alias("period_start"),
        F.first("period_end").alias("period_end"),
    )
    n = F.when(step.isNotNull(), whole_steps("period_start", "period_end", step))
    pos = F.col("position")
    per_position = per_position.withColumn("_n", n)
    in_grid = pos.isNotNull() & (pos >= 1) & (pos <= F.col("_n"))
    out = pos.isNotNull() & ((pos < 1) | (pos > F.col("_n")))
    agg = per_position.groupBy(*SERIES).agg(
        F.first("resolution").alias("resolution"),
        F.sum("_at").alias("points"),
        F.sum(F.when(pos.isNull(), F.col("_at")).otherwise(0)).alias("null_positions"),
        F.sum("_null_prices").alias("null_prices"),
        F.count_if(pos.isNotNull() & (F.col("_at") > 1)).alias("repeated_positions"),
        F.sum(F.when(F.col("_n").isNull(), F.lit(None)).when(out, F.col("_at")).otherwise(0)).alias("out_of_range"),
        F.min(F.when(in_grid, pos)).alias("first_position"),
        F.first(F.col("period_end") <= F.col("period_start")).alias("empty_period"),
        F.max(F.col("_n").isNull().cast("int")).alias("_unknown"),
    )
    return agg.select(
        *SERIES,
        "resolution",
        F.col("points").cast("long").alias("points"),
        F.col("null_positions").cast("long").alias("null_positions"),
        F.col("null_prices").cast("long").alias("null_prices"),
        "repeated_positions",
        F.when(F.col("_unknown") == 1, F.lit(None)).otherwise(F.col("out_of_range")).cast("long").alias("out_of_range"),
        F.col("first_position").cast("int").alias("first_position"),
        "empty_period",
    )
