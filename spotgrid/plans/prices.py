"""Consumer questions over the stored price table.

All jobs start from ``stored_prices`` (one row per zone and quarter-hour) and bucket instants
by explicit time-zone arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import DEFAULT_VAT_PERCENTAGE, PRICE_TYPE, cents, round_cents, vat_cents
from ..functions.timezones import (
    REPORT_TZ,
    SLOT_SECONDS,
    as_instant,
    instant_lit,
    local_date,
    local_day_bucket,
    local_midnight,
    local_month_bucket,
    local_wall_clock,
    market_day_of,
    market_month,
)
from ..operators.prices import consumer_view, rounded_view, stored_prices
from ..operators.spread import spread
from ..sources import tables

# Half-open range of the sample range query: one UTC day.
DEFAULT_RANGE_START = "2026-03-09T00:00:00Z"
DEFAULT_RANGE_END = "2026-03-10T00:00:00Z"


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_prices(tables.electricity_prices(spark, base_dir))


def _span(spark: SparkSession, base_dir: str, start: datetime | str, end: datetime | str | None = None) -> DataFrame:
    """Stored prices with ``start <= timestamp < end``.

    The table is stored by market month, so the months of the bounds limit which files are opened.
    """
    prices = tables.electricity_prices(spark, base_dir).where(
        (F.col("timestamp") >= instant_lit(start)) & (F.col("market_month") >= F.lit(market_month(start)))
    )
    if end is not None:
        prices = prices.where((F.col("timestamp") < instant_lit(end)) & (F.col("market_month") <= F.lit(market_month(end))))
    return stored_prices(prices)


def _now() -> datetime:
    return datetime.now().astimezone()


def consumer_prices(spark: SparkSession, base_dir: str, vat_percentage: float = DEFAULT_VAT_PERCENTAGE) -> DataFrame:
    """Consumer price per zone and quarter-hour in cents/kWh, without and with VAT."""
    return consumer_view(tables.electricity_prices(spark, base_dir), vat_percentage)


def _bucket_means(rows: DataFrame, bucket, name: str, vat_percentage: float) -> DataFrame:
    price = F.col("price_eur_mwh")
    return rows.groupBy("zone", bucket.alias(name)).agg(
        F.avg(cents(price)).cast("double").alias("avg_price_cent_kwh"),
        F.avg(vat_cents(price, vat_percentage)).cast("double").alias("avg_price_vat_cent_kwh"),
        F.count("*").alias("intervals"),
    )


def daily_prices(
    spark: SparkSession, base_dir: str, vat_percentage: float = DEFAULT_VAT_PERCENTAGE, tz: str = REPORT_TZ
) -> DataFrame:
    """Mean consumer price per zone and local calendar day, without and with VAT."""
    return _bucket_means(_stored(spark, base_dir), local_day_bucket("timestamp", tz), "bucket_day", vat_percentage)


def monthly_prices(
    spark: SparkSession, base_dir: str, vat_percentage: float = DEFAULT_VAT_PERCENTAGE, tz: str = REPORT_TZ
) -> DataFrame:
    """Mean consumer price per zone and local calendar month, over quarter-hours."""
    return _bucket_means(_stored(spark, base_dir), local_month_bucket("timestamp", tz), "bucket_month", vat_percentage)


def prices_between(
    spark: SparkSession,
    base_dir: str,
    start: datetime | str = DEFAULT_RANGE_START,
    end: datetime | str = DEFAULT_RANGE_END,
    vat_percentage: float = DEFAULT_VAT_PERCENTAGE,
) -> DataFrame:
    """Stored prices of every zone with ``start <= timestamp < end``, VAT price rounded to cents.

    The bounds are literals on the scanned column, so they reach the Parquet scan as pushed
    filters before the per-key reduction.
    """
    return rounded_view(_span(spark, base_dir, start, end), vat_percentage).orderBy("timestamp", "zone")


def today_start(as_of: datetime | str | None, tz: str) -> datetime:
    """Midnight, as an aware instant, of the calendar day of ``as_of`` in ``tz``."""
    from zoneinfo import ZoneInfo

    moment = as_instant(as_of) if as_of is not None else _now()
    local = moment.astimezone(ZoneInfo(tz))
    return datetime(local.year, local.month, local.day, tzinfo=ZoneInfo(tz))


def _upcoming(spark: SparkSession, base_dir: str, as_of, tz: str) -> DataFrame:
    return _span(spark, base_dir, today_start(as_of, tz))


def upcoming_prices(
    spark: SparkSession,
    base_dir: str,
    as_of: datetime | str | None = None,
    tz: str = "UTC",
    vat_percentage: float = DEFAULT_VAT_PERCENTAGE,
) -> DataFrame:
    """Prices from the start of today (midnight of ``as_of``'s date in ``tz``) onward."""
    return rounded_view(_upcoming(spark, base_dir, as_of, tz), vat_percentage).orderBy("timestamp", "zone")


def cheapest_intervals(
    spark: SparkSession,
    base_dir: str,
    as_of: datetime | str | None = None,
    tz: str = "UTC",
    vat_percentage: float = DEFAULT_VAT_PERCENTAGE,
    k: int = 10,
) -> DataFrame:
    """The ``k`` cheapest upcoming quarter-hours of each zone by rounded VAT price.

    Rows equal after rounding go to the earlier timestamp. ``row_number() <= k`` lets Spark
    keep only each partition's best ``k`` rows per zone before the shuffle.
    """
    rows = rounded_view(_upcoming(spark, base_dir, as_of, tz), vat_percentage)
    order = Window.partitionBy("zone").orderBy("price_vat_cent_kwh", "timestamp")
    ranked = rows.select("zone", "timestamp", "price_vat_cent_kwh", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "zone", F.col("rank").cast("int").alias("rank"), "timestamp", "price_vat_cent_kwh"
    )


def cheapest_block(
    spark: SparkSession,
    base_dir: str,
    as_of: datetime | str | None = None,
    tz: str = "UTC",
    vat_percentage: float = DEFAULT_VAT_PERCENTAGE,
    k: int = 4,
) -> DataFrame:
    """Per zone, the cheapest run of ``k`` consecutive upcoming quarter-hours.

    Each row contributes to the ``k`` blocks that could contain it (starting 0..k-1 slots
    earlier); a block is complete when all ``k`` slots are present. Both steps are ordinary
    aggregates, so a zone with very many rows is combined map-side, never sorted in one task.
    """
    rows = _upcoming(spark, base_dir, as_of, tz)
    step = F.lit(SLOT_SECONDS * 1_000_000).cast("long")
    offsets = F.sequence(F.lit(0), F.lit(k - 1))
    contributions = rows.select(
        "zone",
        "price_eur_mwh",
        F.explode(F.transform(offsets, lambda j: F.unix_micros("timestamp") - j * step)).alias("start_us"),
    )
    blocks = contributions.groupBy("zone", "start_us").agg(
        F.count("*").alias("n"), F.sum("price_eur_mwh").alias("total")
    ).where(F.col("n") == k)
    best = blocks.groupBy("zone").agg(F.min(F.struct("total", "start_us")).alias("_b"))
    start = F.timestamp_micros(F.col("_b.start_us"))
    return best.select(
        "zone",
        start.alias("block_start"),
        F.timestamp_micros(F.col("_b.start_us") + k * step).alias("block_end"),
        (vat_cents(F.col("_b.total"), vat_percentage) / F.lit(k)).cast("double").alias("avg_price_vat_cent_kwh"),
    )


def current_price(
    spark: SparkSession,
    base_dir: str,
    as_of: datetime | str | None = None,
    vat_percentage: float = DEFAULT_VAT_PERCENTAGE,
) -> DataFrame:
    """The price in force at ``as_of`` (default now) in every zone that has one."""
    moment = as_instant(as_of) if as_of is not None else _now()
    tick = timedelta(microseconds=1)
    rows = _span(spark, base_dir, moment - timedelta(seconds=SLOT_SECONDS) + tick, moment + tick)
    return rounded_view(rows, vat_percentage).select(
        "zone", "timestamp", "price_eur_mwh", "price_vat_cent_kwh"
    )


def hourly_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean price per zone (UTC hours), partial hours averaged as they stand."""
    hour_us = F.lit(3_600 * 1_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / hour_us).cast("long") * hour_us)
    return _stored(spark, base_dir).groupBy("zone", hour.alias("hour_start")).agg(
        F.avg("price_eur_mwh").cast("double").alias("avg_price_eur_mwh"), F.count("*").alias("quarter_hours")
    )


def daily_price_range(spark: SparkSession, base_dir: str, tz: str = REPORT_TZ) -> DataFrame:
    """Lowest and highest price per zone and local day, with the earliest time of each."""
    rows = _stored(spark, base_dir)
    low = F.min(F.struct("price_eur_mwh", "timestamp")).alias("_lo")
    high = F.max(F.struct("price_eur_mwh", F.negative(F.unix_micros("timestamp")).alias("t"))).alias("_hi")
    agg = rows.groupBy("zone", local_day_bucket("timestamp", tz).alias("bucket_day")).agg(low, high)
    return agg.select(
        "zone",
        "bucket_day",
        F.col("_lo.price_eur_mwh").alias("min_price"),
        F.col("_lo.timestamp").alias("min_at"),
        F.col("_hi.price_eur_mwh").alias("max_price"),
        F.timestamp_micros(F.negative(F.col("_hi.t"))).alias("max_at"),
    )


def approx_daily_median(
    spark: SparkSession, base_dir: str, tz: str = REPORT_TZ, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median price per zone and local day; the value occurs in the group.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy).
    """
    rows = _stored(spark, base_dir)
    return rows.groupBy("zone", local_day_bucket("timestamp", tz).alias("bucket_day")).agg(
        F.percentile_approx("price_eur_mwh", 0.5, accuracy).cast(PRICE_TYPE).alias("median_price"),
        F.count("*").alias("intervals"),
    )


def approx_monthly_quantiles(
    spark: SparkSession, base_dir: str, tz: str = REPORT_TZ, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per zone and local month."""
    rows = _stored(spark, base_dir)
    q = F.percentile_approx("price_eur_mwh", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("zone", local_month_bucket("timestamp", tz).alias("bucket_month")).agg(
        q.alias("_q"), F.count("*").alias("intervals")
    )
    return agg.select(
        "zone",
        "bucket_month",
        *[F.col("_q")[i].cast(PRICE_TYPE).alias(name) for i, name in enumerate(["p10", "p50", "p90"])],
        "intervals",
    )


def negative_price_intervals(spark: SparkSession, base_dir: str, tz: str = REPORT_TZ) -> DataFrame:
    """Zero and negative quarter-hours per zone and local month, with the lowest price."""
    price = F.col("price_eur_mwh")
    return _stored(spark, base_dir).groupBy("zone", local_month_bucket("timestamp", tz).alias("bucket_month")).agg(
        F.count("*").alias("intervals"),
        F.count_if(price < 0).alias("negative"),
        F.count_if(price == 0).alias("zero"),
        F.min(price).alias("min_price"),
    )


def price_profile_by_hour(
    spark: SparkSession, base_dir: str, vat_percentage: float = DEFAULT_VAT_PERCENTAGE, tz: str = REPORT_TZ
) -> DataFrame:
    """Mean VAT price per zone, local month and local hour of day."""
    rows = _stored(spark, base_dir)
    hour = F.hour(local_wall_clock("timestamp", tz)).cast("int")
    return rows.groupBy("zone", local_month_bucket("timestamp", tz).alias("bucket_month"), hour.alias("local_hour")).agg(
        F.avg(vat_cents(F.col("price_eur_mwh"), vat_percentage)).cast("double").alias("avg_price_vat_cent_kwh"),
        F.count("*").alias("intervals"),
    )


def rolling_weekly_mean(
    spark: SparkSession, base_dir: str, vat_percentage: float = DEFAULT_VAT_PERCENTAGE, tz: str = REPORT_TZ
) -> DataFrame:
    """Seven-day trailing mean of each zone's daily VAT price; missing days are skipped.

    The window runs over daily rows (one per zone and day), so a zone holds at most one row per
    calendar day whatever the table size.
    """
    daily = daily_prices(spark, base_dir, vat_percentage, tz)
    day_number = F.datediff(local_date("bucket_day", tz), F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("zone").orderBy("_day").rangeBetween(-6, 0)
    return daily.withColumn("_day", day_number).select(
        "zone",
        "bucket_day",
        "avg_price_vat_cent_kwh",
        F.avg("avg_price_vat_cent_kwh").over(week).alias("weekly_mean_vat_cent_kwh"),
        F.count("*").over(week).cast("int").alias("days_in_window"),
    )


def zone_daily_ranking(
    spark: SparkSession,
    base_dir: str,
    vat_percentage: float = DEFAULT_VAT_PERCENTAGE,
    tz: str = REPORT_TZ,
    min_intervals: int = 92,
) -> DataFrame:
    """Zones ranked cheapest to dearest on each local day by mean VAT price (full days only)."""
    daily = daily_prices(spark, base_dir, vat_percentage, tz).where(F.col("intervals") >= min_intervals)
    order = Window.partitionBy("bucket_day").orderBy("avg_price_vat_cent_kwh", "zone")
    return daily.select(
        "bucket_day",
        F.row_number().over(order).cast("int").alias("rank"),
        "zone",
        "avg_price_vat_cent_kwh",
        F.count("*").over(Window.partitionBy("bucket_day")).alias("zones_that_day"),
    )


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored keys with more than one row or a null price."""
    prices = spread(tables.electricity_prices(spark, base_dir), "zone", "timestamp")
    agg = prices.groupBy("zone", "timestamp").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("price_eur_mwh").isNull()).alias("null_prices"),
        F.count_distinct("price_eur_mwh").alias("distinct_prices"),
    )
    return agg.where((F.col("row_count") > 1) | (F.col("null_prices") > 0))


def data_freshness(spark: SparkSession, base_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """How far each zone's stored prices reach and how far they lag ``as_of`` (default now)."""
    moment = as_instant(as_of) if as_of is not None else _now()
    prices = tables.electricity_prices(spark, base_dir).where(F.col("price_eur_mwh").isNotNull())
    reach = prices.groupBy("zone").agg(
        F.max("timestamp").alias("latest_timestamp"), F.count_distinct("timestamp").alias("stored_rows")
    )
    zones = tables.bidding_zones(spark, base_dir).select("zone")
    joined = zones.join(reach, "zone", "left")
    ahead = (F.unix_micros("latest_timestamp") + F.lit(SLOT_SECONDS * 1_000_000) - F.unix_micros(F.lit(moment))) / F.lit(
        3_600_000_000.0
    )
    return joined.select(
        "zone", "latest_timestamp", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), ahead.alias("hours_ahead")
    )


def out_of_service_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices of zones outside their trading span, or of zones missing from the zone list."""
    rows = _stored(spark, base_dir)
    per_day = rows.groupBy("zone", market_day_of("timestamp").alias("market_day")).agg(F.count("*").alias("rows"))
    zones = tables.bidding_zones(spark, base_dir).select("zone", "first_market_day", "retired_on")
    joined = per_day.join(zones, "zone", "left")
    status = (
        F.when(F.col("first_market_day").isNull(), F.lit("unknown_zone"))
        .when(F.col("market_day") < F.col("first_market_day"), F.lit("before_start"))
        .when(F.col("retired_on").isNotNull() & (F.col("market_day") > F.col("retired_on")), F.lit("after_retirement"))
    )
    return joined.select("zone", "market_day", status.alias("status"), "rows").where(F.col("status").isNotNull())


# Reference SQL (DuckDB) for the jobs above, over the tables registered under their names.
# ``stored`` is the per-key reduction every job starts from.
STORED_PRICES_CTE = """
stored AS (
  SELECT zone, timestamp, price_eur_mwh, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, timestamp ORDER BY created_at, price_eur_mwh) AS rn
    FROM electricity_prices WHERE price_eur_mwh IS NOT NULL)
  WHERE rn = 1)
"""

CONSUMER_PRICES_SQL = f"""
WITH {STORED_PRICES_CTE}
SELECT zone, timestamp, price_eur_mwh,
  CAST(price_eur_mwh * 0.1 AS DECIMAL(21,7)) AS price_cent_kwh,
  CAST(price_eur_mwh * 0.1 * 1.255 AS DECIMAL(28,13)) AS price_vat_cent_kwh,
  created_at
FROM stored
"""

DAILY_PRICES_SQL = f"""
WITH {STORED_PRICES_CTE}
SELECT zone,
  timezone('Europe/Helsinki', date_trunc('day', timezone('Europe/Helsinki', timestamp))) AS bucket_day,
  avg(price_eur_mwh * 0.1)::DOUBLE AS avg_price_cent_kwh,
  avg(price_eur_mwh * 0.1 * 1.255)::DOUBLE AS avg_price_vat_cent_kwh,
  count(*) AS intervals
FROM stored GROUP BY ALL
"""

MONTHLY_PRICES_SQL = f"""
WITH {STORED_PRICES_CTE}
SELECT zone,
  timezone('Europe/Helsinki', date_trunc('month', timezone('Europe/Helsinki', timestamp))) AS bucket_month,
  avg(price_eur_mwh * 0.1)::DOUBLE AS avg_price_cent_kwh,
  avg(price_eur_mwh * 0.1 * 1.255)::DOUBLE AS avg_price_vat_cent_kwh,
  count(*) AS intervals
FROM stored GROUP BY ALL
"""

PRICES_BETWEEN_SQL = f"""
WITH {STORED_PRICES_CTE}
SELECT zone, timestamp, price_eur_mwh,
  CAST(round(price_eur_mwh * 0.1 * 1.255, 2) AS DECIMAL(18,2)) AS price_vat_cent_kwh, created_at
FROM stored
WHERE timestamp >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-03-10 00:00:00+00'
ORDER BY timestamp, zone
"""

HOURLY_PRICES_SQL = f"""
WITH {STORED_PRICES_CTE}
SELECT zone, to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour_start,
  avg(price_eur_mwh)::DOUBLE AS avg_price_eur_mwh, count(*) AS quarter_hours
FROM stored GROUP BY ALL
"""

DAILY_PRICE_RANGE_SQL = f"""
WITH {STORED_PRICES_CTE},
b AS (SELECT *, timezone('Europe/Helsinki', date_trunc('day', timezone('Europe/Helsinki', timestamp))) AS bucket_day FROM stored)
SELECT zone, bucket_day,
  min(price_eur_mwh) AS min_price, arg_min(timestamp, (price_eur_mwh, timestamp)) AS min_at,
  max(price_eur_mwh) AS max_price, arg_min(timestamp, (-price_eur_mwh, timestamp)) AS max_at
FROM b GROUP BY ALL
"""

NEGATIVE_PRICE_INTERVALS_SQL = f"""
WITH {STORED_PRICES_CTE}
SELECT zone,
  timezone('Europe/Helsinki', date_trunc('month', timezone('Europe/Helsinki', timestamp))) AS bucket_month,
  count(*) AS intervals, count(*) FILTER (WHERE price_eur_mwh < 0) AS negative,
  count(*) FILTER (WHERE price_eur_mwh = 0) AS zero, min(price_eur_mwh) AS min_price
FROM stored GROUP BY ALL
"""

PRICE_PROFILE_BY_HOUR_SQL = f"""
WITH {STORED_PRICES_CTE}
SELECT zone,
  timezone('Europe/Helsinki', date_trunc('month', timezone('Europe/Helsinki', timestamp))) AS bucket_month,
  CAST(hour(timezone('Europe/Helsinki', timestamp)) AS INTEGER) AS local_hour,
  avg(price_eur_mwh * 0.1 * 1.255)::DOUBLE AS avg_price_vat_cent_kwh, count(*) AS intervals
FROM stored GROUP BY ALL
"""

ROLLING_WEEKLY_MEAN_SQL = f"""
WITH daily AS ({DAILY_PRICES_SQL}),
d AS (SELECT *, CAST(timezone('Europe/Helsinki', bucket_day) AS DATE) AS local_day FROM daily)
SELECT a.zone, a.bucket_day, a.avg_price_vat_cent_kwh,
  avg(b.avg_price_vat_cent_kwh) AS weekly_mean_vat_cent_kwh, CAST(count(*) AS INTEGER) AS days_in_window
FROM d a JOIN d b ON a.zone = b.zone AND b.local_day BETWEEN a.local_day - 6 AND a.local_day
GROUP BY a.zone, a.bucket_day, a.avg_price_vat_cent_kwh
"""

ZONE_DAILY_RANKING_SQL = f"""
WITH daily AS ({DAILY_PRICES_SQL})
SELECT bucket_day,
  CAST(row_number() OVER (PARTITION BY bucket_day ORDER BY avg_price_vat_cent_kwh, zone) AS INTEGER) AS rank,
  zone, avg_price_vat_cent_kwh, count(*) OVER (PARTITION BY bucket_day) AS zones_that_day
FROM daily WHERE intervals >= 92
"""

KEY_VIOLATIONS_SQL = """
SELECT zone, timestamp, count(*) AS row_count,
  count(*) FILTER (WHERE price_eur_mwh IS NULL) AS null_prices,
  count(DISTINCT price_eur_mwh) AS distinct_prices
FROM electricity_prices GROUP BY ALL
HAVING count(*) > 1 OR count(*) FILTER (WHERE price_eur_mwh IS NULL) > 0
"""

OUT_OF_SERVICE_PRICES_SQL = f"""
WITH {STORED_PRICES_CTE},
d AS (SELECT zone, CAST(timezone('Europe/Brussels', timestamp) AS DATE) AS market_day, count(*) AS rows
      FROM stored GROUP BY ALL),
s AS (SELECT d.*, CASE WHEN z.zone IS NULL THEN 'unknown_zone'
                       WHEN d.market_day < z.first_market_day THEN 'before_start'
                       WHEN z.retired_on IS NOT NULL AND d.market_day > z.retired_on THEN 'after_retirement' END AS status
      FROM d LEFT JOIN bidding_zones z ON d.zone = z.zone)
SELECT zone, market_day, status, rows FROM s WHERE status IS NOT NULL
"""
