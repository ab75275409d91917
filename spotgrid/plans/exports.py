"""Jobs over the flat export of fetched documents (one row per published point)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timezones import market_day_of
from ..operators.flat import anomalies, by_document, first_series, forward_fill
from ..operators.flat import last_point_per_position as _last_point
from ..operators.spread import task_count
from ..sources import tables


def _export(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_document(tables.curve_points(spark, base_dir))


def last_point_per_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exported series position with its last published price (all resolutions)."""
    return _last_point(_export(spark, base_dir)).select("doc_id", "series_index", "position", "price_eur_mwh", "points")


def forward_fill_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported PT15M curves filled to dense quarter-hour series, as the document fill does."""
    return forward_fill(_export(spark, base_dir))


def archive_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One price per exported document and quarter-hour, the earliest series winning."""
    return first_series(forward_fill(_export(spark, base_dir)))


def archive_document_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One price per exported document and quarter-hour, with the Brussels market day."""
    rows = archive_rows(spark, base_dir)
    return rows.select(
        "doc_id", "zone", "fetched_at", market_day_of("timestamp").alias("market_day"), "timestamp", "price_eur_mwh"
    )


def latest_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone and quarter-hour, the row of the export with the latest fetch (ties: larger id)."""
    tasks = task_count(tables.curve_points(spark, base_dir))
    rows = archive_rows(spark, base_dir).repartition(tasks, "zone", "timestamp")
    win = F.max_by(F.struct("price_eur_mwh", "doc_id"), F.struct("fetched_at", "doc_id"))
    return rows.groupBy("zone", "timestamp").agg(win.alias("_w")).select(
        "zone", "timestamp", F.col("_w.price_eur_mwh").alias("price_eur_mwh"), F.col("_w.doc_id").alias("doc_id")
    )


def export_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect profile of every exported series, to trace bad exports to their source."""
    return anomalies(_export(spark, base_dir))


# Reference SQL (DuckDB) for the jobs above.
_EXPORT_CTE = """
pts AS (SELECT DISTINCT ON (doc_id, series_index, point_index) * FROM curve_points),
lpp AS (
  SELECT doc_id, series_index, position,
    arg_max(price_eur_mwh, point_index) AS price_eur_mwh, CAST(count(*) AS INTEGER) AS points,
    any_value(zone) AS zone, any_value(fetched_at) AS fetched_at, any_value(period_start) AS period_start,
    any_value(period_end) AS period_end, any_value(resolution) AS resolution
  FROM pts WHERE position IS NOT NULL AND price_eur_mwh IS NOT NULL
  GROUP BY doc_id, series_index, position)
"""

LAST_POINT_PER_POSITION_SQL = f"""
WITH {_EXPORT_CTE}
SELECT doc_id, series_index, position, price_eur_mwh, points FROM lpp
"""

_FILL_CTE = _EXPORT_CTE + """,
grid AS (
  SELECT *, CASE WHEN period_end > period_start
                 THEN CAST(floor((epoch(period_end) - epoch(period_start)) / 900) AS INTEGER) ELSE 0 END AS n
  FROM lpp WHERE resolution = 'PT15M'),
runs AS (
  SELECT *, coalesce(lead(position) OVER (PARTITION BY doc_id, series_index ORDER BY position), n + 1) AS nxt
  FROM grid WHERE position BETWEEN 1 AND n),
fill AS (
  SELECT doc_id, zone, fetched_at, series_index,
    period_start + to_microseconds(CAST((s - 1) * 900000000 AS BIGINT)) AS timestamp, price_eur_mwh
  FROM runs, LATERAL generate_series(position, nxt - 1) AS t(s))
"""

FORWARD_FILL_POINTS_SQL = f"""
WITH {_FILL_CTE}
SELECT * FROM fill
"""

ARCHIVE_DOCUMENT_PRICES_SQL = f"""
WITH {_FILL_CTE}
SELECT doc_id, any_value(zone) AS zone, any_value(fetched_at) AS fetched_at,
  CAST(timezone('Europe/Brussels', timestamp) AS DATE) AS market_day, timestamp,
  arg_min(price_eur_mwh, series_index) AS price_eur_mwh
FROM fill GROUP BY doc_id, timestamp
"""

EXPORT_ANOMALIES_SQL = """
WITH pts AS (SELECT DISTINCT ON (doc_id, series_index, point_index) * FROM curve_points),
s AS (
  SELECT *, CASE resolution WHEN 'PT15M' THEN 900 WHEN 'PT30M' THEN 1800 WHEN 'PT60M' THEN 3600 END AS step FROM pts),
n AS (
  SELECT *, CASE WHEN step IS NULL THEN NULL WHEN period_end > period_start
                 THEN CAST(floor((epoch(period_end) - epoch(period_start)) / step) AS INTEGER) ELSE 0 END AS n FROM s),
rep AS (
  SELECT doc_id, series_index, count(*) AS repeated_positions FROM (
    SELECT doc_id, series_index, position FROM pts WHERE position IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL)
SELECT n.doc_id, n.series_index, any_value(resolution) AS resolution, count(*) AS points,
  count(*) FILTER (WHERE position IS NULL) AS null_positions,
  count(*) FILTER (WHERE price_eur_mwh IS NULL) AS null_prices,
  coalesce(any_value(rep.repeated_positions), 0) AS repeated_positions,
  CASE WHEN bool_or(n.n IS NULL) THEN NULL
       ELSE count(*) FILTER (WHERE position IS NOT NULL AND (position < 1 OR position > n.n)) END AS out_of_range,
  CAST(min(position) FILTER (WHERE position BETWEEN 1 AND n.n) AS INTEGER) AS first_position,
  any_value(period_end <= period_start) AS empty_period
FROM n LEFT JOIN rep ON n.doc_id = rep.doc_id AND n.series_index = rep.series_index
GROUP BY n.doc_id, n.series_index
"""
