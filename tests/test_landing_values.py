"""Reports over a small made-up landing area, each against values worked out by hand."""

from datetime import date, datetime, timedelta, timezone

import pytest
from docbuilder import document, period, series

from spotgrid.plans import landing
from spotgrid.sources import tables

UTC = timezone.utc
DAY, MONTH = date(2026, 1, 20), date(2026, 1, 1)
START = datetime(2026, 1, 19, 23, tzinfo=UTC)
QUARTER = timedelta(minutes=15)


def day(points, start="2026-01-19T23:00Z", end="2026-01-20T23:00Z"):
    return document(series(period(start, end, points)))


def fetched(hour):
    return datetime(2026, 1, 19, hour, tzinfo=UTC)


# Zone a: a failed fetch, a whole day landed twice, its revision, and a day without its first quarter-hour.
# Zone b: a whole day whose quarter-hours begin five minutes late.
DOCUMENTS = [
    (1, "a", DAY, fetched(13), None, "HTTP 503 Busy"),
    (2, "a", DAY, fetched(14), day([(1, 5)]), None),
    (2, "a", DAY, fetched(14), day([(1, 5)]), None),
    (3, "a", DAY, fetched(15), day([(1, 5), (50, 6)]), None),
    (4, "a", DAY, fetched(16), day([(2, 9)]), None),
    (5, "b", DAY, fetched(14), day([(1, 7)], "2026-01-19T23:05Z", "2026-01-20T23:05Z"), None),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    spark.createDataFrame(DOCUMENTS, tables.MARKET_DOCUMENTS).write.parquet(f"{folder}/market_documents.parquet")
    return folder


def found(df, *columns):
    return sorted(tuple(x.astimezone(UTC) if isinstance(x, datetime) else x for x in r) for r in df.select(*columns).collect())


def test_slots_of_every_series(spark, base):
    slots = found(landing.slot_grid(spark, base), "doc_id", "series_index", "position", "timestamp")
    late = {5: timedelta(minutes=5)}
    assert slots == [(i, 1, p + 1, START + late.get(i, timedelta()) + p * QUARTER) for i in (2, 3, 4, 5) for p in range(96)]


def test_complete_and_rejected_days(spark, base):
    rows = found(landing.complete_days(spark, base), "doc_id", "timestamp", "price_eur_mwh")
    assert [r[0] for r in rows] == [2] * 96 + [3] * 96 + [5] * 96
    assert rows[96:192] == [(3, START + p * QUARTER, 5 if p < 49 else 6) for p in range(96)]
    rejected = landing.rejected_documents(spark, base).select("doc_id", "reason", "actual_rows", "error").collect()
    assert sorted(map(tuple, rejected)) == [(1, "fetch_error", 0, "HTTP 503 Busy"), (4, "insufficient", 95, None)]
    latest = landing.latest_passing_documents(spark, base)
    assert found(latest, "zone", "doc_id", "passing_documents", "landed_documents") == [("a", 3, 2, 4), ("b", 5, 1, 1)]
    days = landing.approx_loaded_zone_days(spark, base)
    assert found(days, "month", "zone_days", "passing_documents") == [(MONTH, 2, 3)]


def test_fetches(spark, base):
    assert found(landing.duplicate_landings(spark, base), "doc_id", "copies", "identical") == [(2, 2, True)]
    size = {r[0]: len(r[4] or "") for r in DOCUMENTS}
    volume = found(landing.fetch_volume(spark, base), "zone", "month", "documents", "zone_days", "refetches", "failed_fetches", "bytes")
    assert volume == [("a", MONTH, 4, 1, 3, 1, size[2] + size[3] + size[4]), ("b", MONTH, 1, 1, 0, 0, size[5])]
    latency = found(landing.fetch_latency(spark, base), "zone", "first_pass_at", "fetches_before_pass", "latency_hours")
    assert latency == [("a", fetched(14), 1, -9.0), ("b", fetched(14), 0, -9.0)]


def test_faults_and_revisions_of_days(spark, base):
    off = found(landing.off_grid_rows(spark, base), "doc_id", "off_grid_rows", "grid_rows", "missing_slots")
    assert off == [(5, 96, 0, 96)]
    changes = found(landing.document_revision_diff(spark, base), "doc_id", "previous_doc_id", "timestamp", "old_price", "new_price")
    assert changes == [(3, 2, START + p * QUARTER, 5, 6) for p in range(49, 96)]
