"""What quarter-hour prices mean for households: bills, revised bills, car charging, batteries.

Meter readings are rows of ``user_id``, ``zone``, ``used_at`` and ``kwh``; charging sessions are rows of ``event_id``,
``user_id``, ``zone``, ``parked_at`` and ``kwh``. Prices are the rows of a stored price table, and costs are in cents with
VAT. Negative prices lower a cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import DEFAULT_VAT_PERCENTAGE, vat_cents
from ..functions.timezones import REPORT_TZ, SLOT_SECONDS, local_day_bucket, local_month_bucket
from ..operators.prices import stored_prices
from ..sources import tables
from ..sources.scratch import scratch_dir

#: A car takes in so many kWh in a quarter-hour, and stays for so many quarter-hours.
CHARGE_KWH, PARKED_SLOTS = 2.75, 48
#: Units that a battery holds, kWh of a unit, and what has to be bought for each unit stored.
BATTERY_UNITS, UNIT_KWH, LOSSES = 8, 1.25, 1.1

_SLOT_MICROS = SLOT_SECONDS * 1_000_000


def slot_of(at: str) -> Column:
    """The start of the quarter-hour that holds an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(at) / _SLOT_MICROS) * _SLOT_MICROS)


def _priced(stored: DataFrame, name: str, vat_percentage: float) -> DataFrame:
    price = vat_cents(F.col("price_eur_mwh"), vat_percentage).cast("double")
    return stored_prices(stored).select("zone", F.col("timestamp").alias("slot"), price.alias(name))


def _by_slot(readings: DataFrame) -> DataFrame:
    """Readings added up by customer and quarter-hour, which is all that a price needs."""
    return readings.groupBy("zone", slot_of("used_at").alias("slot"), "user_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("kwh").alias("kwh")
    )


def _sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def monthly_costs(readings: DataFrame, stored: DataFrame, vat_percentage: float = DEFAULT_VAT_PERCENTAGE) -> DataFrame:
    """What each customer's consumption costs per local month, with the number of readings without a price."""
    priced = _by_slot(readings).join(_priced(stored, "price", vat_percentage), ["zone", "slot"], "left")
    month = local_month_bucket("slot", REPORT_TZ).alias("bucket_month")
    return priced.groupBy("user_id", month, "zone").agg(
        F.sum("readings").alias("readings"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("readings"))), F.lit(0).cast("long")).alias("unpriced"),
        _sum(F.when(F.col("price").isNotNull(), F.col("kwh"))).alias("kwh"),
        _sum(F.col("kwh") * F.col("price")).alias("cost_vat_cent"),
    ).select("user_id", "bucket_month", "zone", "readings", "unpriced", "kwh", "cost_vat_cent")


def bill_corrections(
    readings: DataFrame, before: DataFrame, after: DataFrame, vat_percentage: float = DEFAULT_VAT_PERCENTAGE
) -> DataFrame:
    """How the monthly bills change when the price table ``before`` becomes ``after``.

    Only months with a reading whose price changes or is new have a row. A negative correction is a refund.
    """
    prices = _priced(before, "old", vat_percentage).join(_priced(after, "new", vat_percentage), ["zone", "slot"], "full")
    priced = _by_slot(readings).join(prices, ["zone", "slot"])
    old, new = F.col("old"), F.col("new")
    none = F.lit(0).cast("long")
    bills = priced.groupBy("user_id", local_month_bucket("slot", REPORT_TZ).alias("bucket_month"), "zone").agg(
        F.coalesce(F.sum(F.when(old != new, F.col("readings"))), none).alias("revised"),
        F.coalesce(F.sum(F.when(old.isNull() & new.isNotNull(), F.col("readings"))), none).alias("newly_priced"),
        _sum(F.col("kwh") * old).alias("old_cost_vat_cent"),
        _sum(F.col("kwh") * new).alias("new_cost_vat_cent"),
    )
    correction = (F.col("new_cost_vat_cent") - F.col("old_cost_vat_cent")).alias("correction_vat_cent")
    return bills.where("revised + newly_priced > 0").select("*", correction).select(
        "user_id", "bucket_month", "zone", "revised", "newly_priced", "old_cost_vat_cent", "new_cost_vat_cent", "correction_vat_cent"
    )


def _block(slot: Column) -> Column:
    """The number of the block of ``PARKED_SLOTS`` quarter-hours that holds a numbered quarter-hour."""
    return F.floor(slot / PARKED_SLOTS)


def _two_blocks(prices: DataFrame) -> DataFrame:
    """By zone and block, the priced quarter-hours of that block and the next, in order: ``slots``.

    A stay that begins in the block ends in one of the two.
    """
    block = _block(F.unix_micros("slot") / _SLOT_MICROS).alias("block")
    blocks = prices.groupBy("zone", block).agg(F.collect_list(F.struct("slot", "price")).alias("slots"))
    shared = blocks.select("zone", F.explode(F.array("block", F.col("block") - 1)).alias("block"), "slots")
    return shared.groupBy("zone", "block").agg(F.sort_array(F.flatten(F.collect_list("slots"))).alias("slots"))


def charging_plan(sessions: DataFrame, stored: DataFrame, vat_percentage: float = DEFAULT_VAT_PERCENTAGE) -> DataFrame:
    """Every session with the quarter-hours to charge in, ``planned``, and those it would take on arrival, ``arrival``.

    A car needs whole quarter-hours and can use those that lie within its stay and have a price. The cheapest
    are planned, of equal prices the earlier. Each session meets its zone's prices of a day as one array, so
    its quarter-hours are never rows of their own.
    """
    needed = F.ceil(F.col("kwh") / CHARGE_KWH).cast("long").alias("needed")
    first = F.ceil(F.unix_micros("parked_at") / _SLOT_MICROS)
    last = F.floor(F.unix_micros("parked_at") / _SLOT_MICROS) + PARKED_SLOTS - 1
    stays = sessions.select("event_id", "user_id", "zone", needed, first.alias("_first"), last.alias("_last"))
    priced = stays.withColumn("block", _block(F.col("_first"))).join(
        _two_blocks(_priced(stored, "price", vat_percentage)), ["zone", "block"], "left"
    )
    number = lambda slot: F.unix_micros(slot) / _SLOT_MICROS
    within = F.filter("slots", lambda s: number(s["slot"]).between(F.col("_first"), F.col("_last")))
    found = priced.select("event_id", "user_id", "zone", "needed", F.coalesce(within, F.array()).alias("usable"))
    cheapest = F.sort_array(F.transform("usable", lambda s: F.struct(s["price"].alias("price"), s["slot"].alias("slot"))))
    count = F.least(F.col("needed"), F.size("usable").cast("long")).cast("int")
    return found.select(
        "event_id", "user_id", "zone", "needed", F.slice(cheapest, 1, count).alias("planned"), F.slice("usable", F.lit(1), count).alias("arrival")
    )


def smart_charging(
    sessions: DataFrame, stored: DataFrame, vat_percentage: float = DEFAULT_VAT_PERCENTAGE, plan_dir: str | None = None
) -> DataFrame:
    """Write the charging plan to ``plan_dir`` and return what each session costs by it and on arrival."""
    spark = sessions.sparkSession
    folder = plan_dir or scratch_dir(spark, "charging-plan")
    plan = charging_plan(sessions, stored, vat_percentage)
    plan.write.mode("overwrite").parquet(folder)

    def cost(slots: str) -> Column:
        return CHARGE_KWH * F.aggregate(slots, F.lit(0.0), lambda total, s: total + s["price"])

    return spark.read.schema(plan.schema).parquet(folder).select(
        "event_id", "user_id", "zone", "needed", F.size("planned").cast("long").alias("charged"),
        cost("planned").alias("planned_vat_cent"), cost("arrival").alias("arrival_vat_cent"),
    )


def battery_savings(spark: SparkSession, base_dir: str, vat_percentage: float = DEFAULT_VAT_PERCENTAGE) -> DataFrame:
    """The most that a home battery could have saved in each zone on each local day.

    The battery is empty when the day begins and ends. The day's quarter-hours are gone through in order
    with the best saving so far for each number of units held; in each, a unit is taken in, given out or neither.
    """
    prices = _priced(tables.electricity_prices(spark, base_dir), "price", vat_percentage)
    days = prices.groupBy("zone", local_day_bucket("slot", REPORT_TZ).alias("bucket_day")).agg(
        F.sort_array(F.collect_list(F.struct("slot", "price"))).alias("slots")  # a day has 100 at most
    )
    impossible = F.lit(float("-inf"))
    held = F.sequence(F.lit(0), F.lit(BATTERY_UNITS))

    def next_best(best: Column, slot: Column) -> Column:
        buy, sell = LOSSES * UNIT_KWH * slot["price"], UNIT_KWH * slot["price"]
        other = lambda units: F.coalesce(F.get(best, units), impossible)
        return F.transform(held, lambda units: F.greatest(other(units), other(units - 1) - buy, other(units + 1) + sell))

    start = F.transform(held, lambda units: F.when(units == 0, F.lit(0.0)).otherwise(impossible))
    saving = F.aggregate("slots", start, next_best, lambda best: F.get(best, F.lit(0)))
    return days.select("zone", "bucket_day", F.size("slots").cast("long").alias("intervals"), saving.alias("saving_vat_cent"))
