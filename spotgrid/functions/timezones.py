"""Calendar arithmetic that never depends on ``spark.sql.session.timeZone``.

Instants are Spark ``TimestampType`` values. Local wall clocks are derived explicitly:
the UTC wall clock of an instant is rebuilt from its epoch microseconds as a
``TimestampNTZType`` value, then shifted with ``convert_timezone``. Local midnights are turned
back into instants with ``make_timestamp(..., tz)``.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone that defines a market day (the delivery day of the day-ahead auction).
MARKET_TZ = "Europe/Brussels"
# Time zone in which consumer reports bucket days and months.
REPORT_TZ = "Europe/Helsinki"
# Length of one slot of the price curve, in seconds.
SLOT_SECONDS = 900
# First market day the price service publishes quarter-hour prices for.
FIRST_MARKET_DAY = "2025-10-02"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall clock of an instant, as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def local_wall_clock(ts: Column | str, tz: str) -> Column:
    """The wall clock of an instant in ``tz``, as a ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def local_date(ts: Column | str, tz: str) -> Column:
    """The calendar date of an instant in ``tz``."""
    return F.to_date(local_wall_clock(ts, tz))


def local_midnight(day: Column | str, tz: str) -> Column:
    """The instant of midnight starting ``day`` (a date) in ``tz``."""
    d = _col(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(tz))


def local_day_bucket(ts: Column | str, tz: str = REPORT_TZ) -> Column:
    """Local midnight, as an instant, of the day in ``tz`` that contains ``ts``."""
    return local_midnight(local_date(ts, tz), tz)


def local_month_bucket(ts: Column | str, tz: str = REPORT_TZ) -> Column:
    """Local midnight, as an instant, of the first day of the month in ``tz`` containing ``ts``."""
    return local_midnight(F.trunc(local_date(ts, tz), "month"), tz)


def market_day_of(ts: Column | str) -> Column:
    """The market day (Brussels date) an instant belongs to."""
    return local_date(ts, MARKET_TZ)


def market_month_of(ts: Column | str) -> Column:
    """First day of the month of the market day of an instant: the table's storage partition."""
    return F.trunc(market_day_of(ts), "month")


def window_start(market_day: Column | str) -> Column:
    """Brussels midnight starting a market day."""
    return local_midnight(market_day, MARKET_TZ)


def window_end(market_day: Column | str) -> Column:
    """Brussels midnight ending a market day: the next local midnight, not start plus 24 h."""
    return local_midnight(F.date_add(_col(market_day), 1), MARKET_TZ)


def whole_steps(start: Column | str, end: Column | str, step_seconds: int | Column = SLOT_SECONDS) -> Column:
    """Whole steps between two instants, rounded down; 0 when ``end`` is not after ``start``."""
    span = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    step = (step_seconds if isinstance(step_seconds, Column) else F.lit(step_seconds)).cast("long") * F.lit(1_000_000)
    return F.when(span > 0, F.floor(span / step)).otherwise(F.lit(0)).cast("int")


def slot_instant(start: Column | str, position: Column | str, step_seconds: int = SLOT_SECONDS) -> Column:
    """Start instant of slot ``position`` (1-based) of a curve starting at ``start``."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + (_col(position).cast("long") - 1) * F.lit(step_seconds * 1_000_000))


def expected_slots(market_day: Column | str) -> Column:
    """Quarter-hours in a market day: 92, 96 or 100, from elapsed time between local midnights."""
    return whole_steps(window_start(market_day), window_end(market_day))


def utc_text(ts: Column | str, pattern: str) -> Column:
    """An instant written as its UTC wall clock with a ``date_format`` pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


def as_instant(value: datetime | str) -> datetime:
    """A time-zone aware ``datetime`` from an aware value or ISO text; naive values are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value if value.tzinfo is not None else value.replace(tzinfo=timezone.utc)


def market_month(value: datetime | str) -> date:
    """The first day of the market month that an instant falls in."""
    return as_instant(value).astimezone(ZoneInfo(MARKET_TZ)).date().replace(day=1)


def instant_lit(value: datetime | str) -> Column:
    """A literal instant; naive values and text without an offset are read as UTC."""
    return F.lit(as_instant(value))


def as_date(value: date | str) -> date:
    """A ``date`` from a date or ISO text."""
    return date.fromisoformat(value) if isinstance(value, str) else value


def today_utc() -> date:
    """Today's date in UTC, the default ``as_of`` of calendar jobs."""
    return datetime.now(timezone.utc).date()


def parse_instant(text: Column | str) -> Column:
    """An instant from document text such as ``2026-03-13T23:00Z`` or ``2026-03-14T13:59:11Z``."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm[:ss]XXX"))
