"""Household jobs and the forecast against plain loops, over made-up prices, readings and charging sessions."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from spotgrid.plans import forecast, households
from spotgrid.sources.tables import ELECTRICITY_PRICES

UTC, HELSINKI = timezone.utc, ZoneInfo("Europe/Helsinki")
START = datetime(2026, 3, 28, 18, tzinfo=UTC)  # the clocks change on the next night
QUARTER = timedelta(minutes=15)
READINGS = "user_id long, zone string, used_at timestamp, kwh double"
SESSIONS = "event_id long, user_id long, zone string, parked_at timestamp, kwh double"


def stored(spark, prices):
    return spark.createDataFrame([(z, t, Decimal(p), START, START.date()) for (z, t), p in prices.items()], ELECTRICITY_PRICES)


def cents(price):
    return price / 10 * 1.255


def local_start(t, **parts):
    return t.astimezone(HELSINKI).replace(hour=0, minute=0, second=0, microsecond=0, **parts).astimezone(UTC)


def slot(t):
    return t.replace(minute=t.minute // 15 * 15, second=0, microsecond=0)


@pytest.fixture(scope="module")
def made_up():
    """Prices of two zones over three days with gaps, negative ones and ties, and times to use them at."""
    draw = random.Random(8)
    every = [(z, START + i * QUARTER) for z in "ab" for i in range(300)]
    prices = {key: draw.choice([-20, 0, 5, 5, 40, 90]) for key in every if draw.random() < 0.9}
    times = [START + timedelta(seconds=draw.randrange(-9000, 290_000), microseconds=draw.choice([0, 1])) for _ in range(200)]
    return prices, times + [START, START + QUARTER]


def agree(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-6), key


def test_monthly_costs_and_their_corrections(spark, made_up):
    old, times = made_up
    draw = random.Random(9)
    new = {key: draw.choice([p, p + 10]) for key, p in old.items()} | {("a", START + i * QUARTER): 70 for i in range(300, 400)}
    readings = [(i % 7, "ab"[i % 7 % 2], t + timedelta(days=2 * (i % 2)), draw.choice([0.5, 2.0])) for i, t in enumerate(times)]
    costs, changes = defaultdict(lambda: [0, 0, 0.0, 0.0]), defaultdict(lambda: [0, 0, 0.0, 0.0])
    for user, zone, t, kwh in readings:
        key, before, after = (user, local_start(t, day=1), zone), old.get((zone, slot(t))), new.get((zone, slot(t)))
        costs[key][0] += 1
        costs[key][1] += before is None
        changes[key][0] += before is not None and before != after
        changes[key][1] += before is None and after is not None
        changes[key][3] += kwh * cents(after or 0)
        if before is not None:
            costs[key][2] += kwh
            costs[key][3] += kwh * cents(before)
            changes[key][2] += kwh * cents(before)
    frame = spark.createDataFrame(readings, READINGS)
    found = households.monthly_costs(frame, stored(spark, old)).collect()
    agree({(r[0], r[1].astimezone(UTC), r[2]): list(r[3:]) for r in found}, costs)
    found = households.bill_corrections(frame, stored(spark, old), stored(spark, new)).collect()
    agree({(r[0], r[1].astimezone(UTC), r[2]): list(r[3:]) for r in found}, {k: [*v, v[3] - v[2]] for k, v in changes.items() if v[0] + v[1]})
    assert households.bill_corrections(frame, stored(spark, new), stored(spark, new)).collect() == []


def test_charging_takes_the_cheapest_quarter_hours_of_a_stay(spark, made_up, scratch):
    prices, times = made_up
    sessions = [(i, i % 5, "abc"[i % 3], t, 1.0 + i % 40 * 2.75) for i, t in enumerate(times)]
    found = households.smart_charging(spark.createDataFrame(sessions, SESSIONS), stored(spark, prices), plan_dir=f"{scratch}/plan")
    expected, plans = {}, {}
    for event, user, zone, t, kwh in sessions:
        first = slot(t) if slot(t) == t else slot(t) + QUARTER
        stay = [first + i * QUARTER for i in range(48) if first + (i + 1) * QUARTER <= t + timedelta(hours=12)]
        usable = [(prices[zone, s], s) for s in stay if (zone, s) in prices]
        needed = math.ceil(kwh / 2.75)
        plans[event] = [s for _, s in sorted(usable)[:needed]]
        costs = [2.75 * sum(cents(p) for p, _ in some[:needed]) for some in (sorted(usable), usable)]
        expected[event] = [user, zone, needed, min(needed, len(usable)), *costs]
    found = {r[0]: list(r[1:]) for r in found.collect()}
    assert {k: v[:4] for k, v in found.items()} == {k: v[:4] for k, v in expected.items()}
    agree({k: v[4:] for k, v in found.items()}, {k: v[4:] for k, v in expected.items()})
    written = spark.read.parquet(f"{scratch}/plan").collect()
    assert {r.event_id: [s.slot.astimezone(UTC) for s in r.planned] for r in written} == plans


def best_saving(prices):
    """The best of all schedules, by trying each choice in turn."""
    best = {0: 0.0}
    for p in prices:
        choices = [(u + step, total - cost * p) for u, total in best.items() for step, cost in ((0, 0), (1, 1.375), (-1, -1.25))]
        best = {u: max(t for w, t in choices if w == u) for u, _ in choices if 0 <= u <= 8}
    return best[0]


def test_battery_savings(spark, made_up, scratch):
    prices, _ = made_up
    flat = {("flat", START + i * QUARTER): 30 for i in range(50)}
    stored(spark, prices | flat).write.parquet(f"{scratch}/electricity_prices.parquet")
    days = defaultdict(list)
    for (zone, t), p in sorted((prices | flat).items()):
        days[zone, local_start(t)].append(cents(p))
    found = {(r[0], r[1].astimezone(UTC)): list(r[2:]) for r in households.battery_savings(spark, scratch).collect()}
    agree(found, {key: [len(p), best_saving(p)] for key, p in days.items()})
    assert {v[1] for (zone, _), v in found.items() if zone == "flat"} == {0}


def test_forecast_follows_the_week_and_ignores_later_prices(spark, scratch):
    """Zone a repeats its week; b has one price only, c two at one time of day, and d none before the cutoff."""
    cutoff = datetime(2026, 3, 2, 23, tzinfo=UTC)
    week = {("a", cutoff - i * QUARTER): (i % 672) / 4 for i in range(1, 3 * 672 + 1)}
    some = {("b", cutoff - timedelta(days=90)): 7, ("c", cutoff - timedelta(days=2)): 10, ("c", cutoff - timedelta(days=3)): 20, ("d", cutoff): 5}
    stored(spark, week | some).write.parquet(f"{scratch}/electricity_prices.parquet")
    found = forecast.price_forecast(spark, scratch, cutoff, f"{scratch}/errors").collect()
    by_zone = defaultdict(dict)
    for r in found:
        by_zone[r.zone][r.timestamp.astimezone(UTC)] = r.forecast_eur_mwh
    slots = [cutoff + i * QUARTER for i in range(672)]
    assert {z: sorted(x) for z, x in by_zone.items()} == dict.fromkeys("abc", slots)
    assert by_zone["a"] == {t: week["a", t - timedelta(days=7)] for t in slots}
    assert set(by_zone["b"].values()) == {7}
    assert by_zone["c"][cutoff + timedelta(days=1)] == 15 and by_zone["c"][cutoff + timedelta(days=5)] == 10
    later = stored(spark, week | some | {(z, t): 999 for z in "abc" for t in slots})
    assert sorted(forecast.forecast_prices(later, cutoff).collect()) == sorted(found)
    (error, *_) = forecast.forecast_errors(forecast.forecast_prices(later, cutoff), later).where("zone = 'b'").collect()
    assert (error.mean_absolute_error, error.intervals) == (992, 672)
