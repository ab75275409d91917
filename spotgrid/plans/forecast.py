"""A price forecast for the week after the last known prices.

Prices follow the day and the week, so a quarter-hour's forecast is its mean over the last weeks at the same
local time of the week. Where a zone has none of these, the time of day stands in, then all its prices.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timezones import MARKET_TZ, SLOT_SECONDS, as_instant, instant_lit, local_wall_clock
from ..operators.prices import stored_prices
from ..sources import tables
from ..sources.scratch import scratch_dir

DEFAULT_CUTOFF = "2026-03-02T23:00Z"
#: Weeks whose prices count for the time of the week and of the day.
WEEKS = 5


def _time_of_day(ts: str) -> Column:
    local = local_wall_clock(ts, MARKET_TZ)
    return F.hour(local) * 4 + F.floor(F.minute(local) / 15)


def _day_of_week(ts: str) -> Column:
    return F.dayofweek(local_wall_clock(ts, MARKET_TZ))


def forecast_prices(stored: DataFrame, cutoff: datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """A forecast for each quarter-hour of the week from ``cutoff``, in every zone with a price before it."""
    start = as_instant(cutoff)
    known = stored_prices(stored.where(F.col("timestamp") < instant_lit(start))).select(
        "zone", "timestamp", F.col("price_eur_mwh").cast("double").alias("price"), _day_of_week("timestamp").alias("day"), _time_of_day("timestamp").alias("time")
    )
    recent = F.when(F.col("timestamp") >= instant_lit(start - timedelta(weeks=WEEKS)), F.col("price"))
    # One pass: each zone has at most 700 sums, from which the coarser means follow.
    sums = known.groupBy("zone", "day", "time").agg(
        F.sum(recent).alias("sum"), F.count(recent).alias("n"), F.sum("price").alias("all_sum"), F.count("price").alias("all_n")
    )
    profile = sums.groupBy("zone").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("n") > 0, F.struct(F.col("day") * 100 + F.col("time"), F.col("sum") / F.col("n"))))).alias("weekly"),
        F.collect_list(F.struct("time", "sum", "n")).alias("times"),
        (F.sum("all_sum") / F.sum("all_n")).alias("mean"),
    )
    slots = F.sequence(F.lit(0), F.lit(7 * 24 * 3600 // SLOT_SECONDS - 1))
    grid = profile.select("*", F.explode(slots).alias("slot")).withColumn(
        "timestamp", F.timestamp_micros(F.unix_micros(instant_lit(start)) + F.col("slot").cast("long") * F.lit(SLOT_SECONDS * 1_000_000))
    )
    time = _time_of_day("timestamp")
    same_time = F.aggregate(
        F.filter("times", lambda t: (t["time"] == time) & (t["n"] > 0)),
        F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("n")),
        lambda total, t: F.struct((total["sum"] + t["sum"]).alias("sum"), (total["n"] + t["n"]).alias("n")),
        lambda total: F.when(total["n"] > 0, total["sum"] / total["n"]),
    )
    weekly = F.try_element_at("weekly", _day_of_week("timestamp") * 100 + time)
    return grid.select("zone", "timestamp", F.coalesce(weekly, same_time, "mean").alias("forecast_eur_mwh"))


def forecast_errors(forecast: DataFrame, stored: DataFrame) -> DataFrame:
    """Mean absolute error of a forecast per zone, over the quarter-hours whose price is known by now."""
    actual = stored_prices(stored).select("zone", "timestamp", F.col("price_eur_mwh").cast("double").alias("actual"))
    return forecast.join(actual, ["zone", "timestamp"]).groupBy("zone").agg(
        F.avg(F.abs(F.col("forecast_eur_mwh") - F.col("actual"))).alias("mean_absolute_error"), F.count(F.lit(1)).alias("intervals")
    )


def price_forecast(
    spark: SparkSession, base_dir: str, cutoff: datetime | str = DEFAULT_CUTOFF, report_dir: str | None = None
) -> DataFrame:
    """Forecast the week from ``cutoff``; the error per zone, where prices are known, goes to ``report_dir``."""
    stored = tables.electricity_prices(spark, base_dir)
    forecast = forecast_prices(stored, cutoff)
    errors = forecast_errors(forecast, stored.where(F.col("timestamp") >= instant_lit(cutoff)))
    errors.write.mode("overwrite").parquet(report_dir or scratch_dir(spark, "forecast-errors"))
    return forecast
