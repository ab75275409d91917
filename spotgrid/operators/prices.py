"""Building blocks over the stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import DEFAULT_VAT_PERCENTAGE, cents, round_cents, vat_cents


def stored_prices(prices: DataFrame) -> DataFrame:
    """One row per zone and timestamp: null prices ignored; the earliest insert, then the
    lowest price, stands among rows sharing a key.

    ``min`` over ``(created_at, price)`` is an ordinary aggregate, so repeated keys are combined
    map-side before the shuffle.
    """
    kept = prices.where(F.col("price_eur_mwh").isNotNull())
    best = F.min(F.struct("created_at", "price_eur_mwh")).alias("_b")
    return kept.groupBy("zone", "timestamp").agg(best).select(
        "zone", "timestamp", F.col("_b.price_eur_mwh").alias("price_eur_mwh"), F.col("_b.created_at").alias("created_at")
    )


def with_consumer_prices(rows: DataFrame, vat_percentage: float = DEFAULT_VAT_PERCENTAGE) -> DataFrame:
    """Add cents/kWh without and with VAT, exact decimals."""
    price = F.col("price_eur_mwh")
    return rows.withColumn("price_cent_kwh", cents(price)).withColumn(
        "price_vat_cent_kwh", vat_cents(price, vat_percentage)
    )


def consumer_view(prices: DataFrame, vat_percentage: float = DEFAULT_VAT_PERCENTAGE) -> DataFrame:
    """The interval view: zone, timestamp, price, cents, VAT cents and first-insert time."""
    return with_consumer_prices(stored_prices(prices), vat_percentage).select(
        "zone", "timestamp", "price_eur_mwh", "price_cent_kwh", "price_vat_cent_kwh", "created_at"
    )


def rounded_view(rows: DataFrame, vat_percentage: float = DEFAULT_VAT_PERCENTAGE) -> DataFrame:
    """Rows with the VAT price rounded to cents, as the range and upcoming queries return them."""
    return rows.select(
        "zone",
        "timestamp",
        "price_eur_mwh",
        round_cents(vat_cents(F.col("price_eur_mwh"), vat_percentage)).alias("price_vat_cent_kwh"),
        "created_at",
    )
