"""Per-document curve work as array expressions: decode, fill, deduplicate, clip, check.

A market document is small (a few hundred points), so all of its work happens inside its own
row with higher-order functions. Decoding, the forward fill, the first-series deduplication,
the market-day clip and the completeness count therefore run with **no exchange**, on a batch
or a stream alike. Rows are exploded only at the end, for the jobs that return rows.

The fill is a run-length expansion: the in-grid points of a series are sorted by position,
each keeps the price of its last point, and each covers the slots up to the next published
position (or the end of the period).

Spark does not share subexpressions inside lambdas, so every array that a lambda looks into
(sorted points, in-grid points, sorted rows) is first stored as a field or column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import PRICE_TYPE
from ..functions.timezones import SLOT_SECONDS, expected_slots, parse_instant, whole_steps
from ..functions.timezones import window_end as market_window_end
from ..functions.timezones import window_start as market_window_start
from ..sources.documents import array_len

# Resolution of the series that are decoded; other resolutions are skipped, not resampled.
ACCEPTED_RESOLUTION = "PT15M"

# Failure reasons, in order of precedence.
FETCH_ERROR = "fetch_error"
MALFORMED = "malformed"
NO_DATA = "no_data"
INSUFFICIENT = "insufficient"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_SLOT_MICROS = SLOT_SECONDS * 1_000_000

POINTS_TYPE = f"array<struct<position:int,point_index:int,price:{PRICE_TYPE}>>"
DENSE_TYPE = f"array<struct<timestamp:timestamp,series_index:int,price_eur_mwh:{PRICE_TYPE}>>"


def _series(s: Column, i: Column) -> Column:
    """One TimeSeries element, described by its first Period, with its points as text."""
    period = F.get(s["Period"], 0)
    points = F.transform(
        period["Point"],
        lambda p, j: F.struct(
            (j + 1).alias("point_index"),
            p["position"].alias("position_text"),
            p.getField("price.amount").alias("price_text"),
        ),
    )
    return F.struct(
        (i + 1).cast("int").alias("series_index"),
        F.regexp_replace(s.getField("in_Domain.mRID"), r"\s", "").alias("zone_in"),
        array_len(s["Period"]).alias("period_count"),
        period["resolution"].alias("resolution"),
        parse_instant(period["timeInterval"]["start"]).alias("period_start"),
        parse_instant(period["timeInterval"]["end"]).alias("period_end"),
        array_len(period["Point"]).alias("point_count"),
        F.filter(points, lambda p: p["position_text"].isNotNull() & p["price_text"].isNotNull()).alias("usable"),
    )


def _type_points(s: Column) -> Column:
    """Usable points with typed position and price, sorted by position then document order."""
    n_usable = array_len(s["usable"])
    accepted = F.coalesce(s["resolution"] == F.lit(ACCEPTED_RESOLUTION), F.lit(False)) & (n_usable > 0)
    typed = F.transform(
        s["usable"],
        lambda p: F.struct(
            F.when(p["position_text"].rlike(_INTEGER_TEXT), p["position_text"].try_cast("int")).alias("position"),
            p["point_index"].alias("point_index"),
            p["price_text"].try_cast(PRICE_TYPE).alias("price"),
        ),
    )
    return (
        s.withField("usable_points", n_usable)
        .withField("accepted", accepted)
        .withField("sorted_points", F.when(accepted, F.sort_array(typed)))
        .dropFields("usable")
    )


def _check(s: Column) -> Column:
    """Flag a bad value or interval in an accepted series; count its slots."""
    bad_value = F.exists(s["sorted_points"], lambda p: p["position"].isNull() | p["price"].isNull())
    bad = s["accepted"] & (s["period_start"].isNull() | s["period_end"].isNull() | F.coalesce(bad_value, F.lit(False)))
    n = F.when(s["accepted"], whole_steps(s["period_start"], s["period_end"]))
    return s.withField("bad", bad).withField("slot_count", n)


def _decode(s: Column) -> Column:
    """Points sorted by position, a repeated position keeping its last point in document order."""
    ordered = s["sorted_points"]
    decoded = F.filter(
        ordered, lambda p, k: F.coalesce(F.get(ordered, k + 1)["position"] != p["position"], F.lit(True))
    )
    return s.withField("decoded_points", decoded)


def _in_grid(s: Column) -> Column:
    n = s["slot_count"]
    return s.withField("in_grid", F.filter(s["decoded_points"], lambda p: (p["position"] >= 1) & (p["position"] <= n)))


def _fill(s: Column) -> Column:
    """Dense rows: each in-grid point covers the slots up to the next published position."""
    grid = s["in_grid"]
    start_us = F.unix_micros(s["period_start"])
    dense = F.flatten(
        F.transform(
            grid,
            lambda p, k: F.transform(
                F.sequence(p["position"], F.coalesce(F.get(grid, k + 1)["position"], s["slot_count"] + 1) - 1),
                lambda q: F.struct(
                    F.timestamp_micros(start_us + (q.cast("long") - 1) * F.lit(_SLOT_MICROS)).alias("timestamp"),
                    s["series_index"].alias("series_index"),
                    p["price"].alias("price_eur_mwh"),
                ),
            ),
        )
    )
    return s.withField("dense", dense).dropFields("in_grid", "sorted_points")


def curve_columns(parsed: DataFrame) -> DataFrame:
    """Add the per-document curve work to the output of ``parse_documents``.

    Added columns:

    - ``series``: every TimeSeries in document order with ``series_index``, first-Period facts,
      ``accepted`` and ``bad``; accepted series of a valid document also carry ``slot_count``,
      ``decoded_points`` (all positions) and ``dense`` (filled rows).
    - ``malformed``: a price document whose accepted series holds a bad value or interval.
    - ``deduped``: filled rows of a valid document, one per timestamp, earliest series winning.
    - ``window_start``, ``window_end``, ``expected_rows``: the requested Brussels market day.
    - ``clipped``: ``deduped`` rows inside the window, or all of them if no day was requested;
      ``actual_rows``, ``latest_timestamp``.
    - ``reason`` and ``passed``: the document's verdict.
    """
    keep = [c for c in parsed.columns if c != "doc"]
    raw_series = F.when(F.col("is_price_document"), F.transform(F.col("doc")["TimeSeries"], _series))
    df = parsed.select(*keep, F.transform(F.transform(raw_series, _type_points), _check).alias("_series"))
    df = df.select(
        *keep,
        "_series",
        (F.col("is_price_document") & F.coalesce(F.exists("_series", lambda s: s["bad"]), F.lit(False))).alias("malformed"),
    )
    valid = F.when(~F.col("malformed"), F.col("_series"))
    decoded = F.transform(F.transform(valid, _decode), _in_grid)
    df = df.select(*keep, "malformed", "_series", decoded.alias("_decoded"))
    expanded = F.transform("_decoded", _fill)
    series = F.coalesce(
        expanded,
        F.transform(
            "_series",
            lambda s: s.dropFields("sorted_points")
            .withField("decoded_points", F.lit(None).cast(POINTS_TYPE))
            .withField("dense", F.lit(None).cast(DENSE_TYPE)),
        ),
    )
    df = df.select(*keep, "malformed", series.alias("series"))
    dense_rows = F.flatten(
        F.transform(
            F.filter("series", lambda s: s["accepted"]),
            lambda s: F.coalesce(s["dense"], F.array().cast(DENSE_TYPE)),
        )
    )
    df = df.select(
        *keep,
        "malformed",
        "series",
        F.when(F.col("is_price_document") & ~F.col("malformed"), F.sort_array(dense_rows)).alias("_sorted"),
        market_window_start("market_day").alias("window_start"),
        market_window_end("market_day").alias("window_end"),
        expected_slots("market_day").alias("expected_rows"),
    )
    ordered = F.col("_sorted")
    deduped = F.filter(
        ordered, lambda r, k: F.coalesce(F.get(ordered, k - 1)["timestamp"] != r["timestamp"], F.lit(True))
    )
    df = df.select(*keep, "malformed", "series", "window_start", "window_end", "expected_rows", deduped.alias("deduped"))
    df = df.withColumn(
        "clipped",
        F.filter(
            "deduped",
            lambda r: F.col("market_day").isNull()
            | (r["timestamp"] >= F.col("window_start")) & (r["timestamp"] < F.col("window_end")),
        ),
    )
    actual = array_len(F.col("clipped")).cast("long")
    reason = (
        F.when(F.col("xml").isNull(), F.lit(FETCH_ERROR))
        .when(~F.col("well_formed") | F.col("malformed"), F.lit(MALFORMED))
        .when(array_len(F.col("deduped")) == 0, F.lit(NO_DATA))
        .when(actual < F.col("expected_rows"), F.lit(INSUFFICIENT))
    )
    return df.select(
        "*",
        actual.alias("actual_rows"),
        F.array_max(F.transform("clipped", lambda r: r["timestamp"])).alias("latest_timestamp"),
        reason.alias("reason"),
        reason.isNull().alias("passed"),
    )


__all__ = [
    "ACCEPTED_RESOLUTION",
    "DENSE_TYPE",
    "FETCH_ERROR",
    "INSUFFICIENT",
    "MALFORMED",
    "NO_DATA",
    "POINTS_TYPE",
    "curve_columns",
]
