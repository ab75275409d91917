"""Declared schemas of the stored and landed tables, and their readers.

Every reader passes an explicit schema, so a job never infers types from the files, a missing
column fails loudly, and Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Bidding zones and their trading span.
BIDDING_ZONES = "zone string, zone_name string, first_market_day date, retired_on date"

# Landed responses of the price service, one row per fetch; xml is null when the fetch failed.
MARKET_DOCUMENTS = (
    "doc_id bigint, zone string, market_day date, fetched_at timestamp, xml string, error string"
)

# Flat export of fetched documents, one row per published point.
CURVE_POINTS = (
    "doc_id bigint, zone string, fetched_at timestamp, series_index int, period_start timestamp, "
    "period_end timestamp, resolution string, point_index int, position int, price_eur_mwh decimal(18,6)"
)

# The stored price table, partitioned by market_month.
ELECTRICITY_PRICES = (
    "zone string, timestamp timestamp, price_eur_mwh decimal(18,6), created_at timestamp, market_month date"
)

# History of load attempts.
LOAD_ATTEMPTS = (
    "attempt_id bigint, zone string, market_day date, attempted_at timestamp, passed boolean, "
    "reason string, expected_rows int, actual_rows int"
)

# Decoded day batches waiting to be merged into the price table.
PRICE_BATCHES = "batch_id bigint, zone string, timestamp timestamp, price_eur_mwh decimal(18,6), fetched_at timestamp"

SCHEMAS = {
    "bidding_zones": BIDDING_ZONES,
    "market_documents": MARKET_DOCUMENTS,
    "curve_points": CURVE_POINTS,
    "electricity_prices": ELECTRICITY_PRICES,
    "load_attempts": LOAD_ATTEMPTS,
    "price_batches": PRICE_BATCHES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: ``name.parquet`` file or folder, else ``name``."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def bidding_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bidding_zones")


def market_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_documents")


def curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "curve_points")


def electricity_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "electricity_prices")


def load_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_attempts")


def price_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_batches")
