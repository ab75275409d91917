"""The price service's client and data source, with the network replaced by the test."""

import io
import os
import urllib.error
from datetime import date

import pytest
from spotgrid.sources.service import MarketDocumentSource, request_bound

TOKEN = "made-up-token-of-this-test"


def test_a_failed_request_fills_only_its_own_error(spark, scratch):
    for zone in ("a", "b"):
        for day in (date(2026, 3, 28), date(2026, 3, 29), date(2026, 3, 30)):
            if (zone, day.day) != ("b", 29):
                os.makedirs(f"{scratch}/{zone}", exist_ok=True)
                with open(f"{scratch}/{zone}/{request_bound(day)}.xml", "w") as f:
                    f.write(f"<{zone}{day.day}/>")
    spark.dataSource.register(MarketDocumentSource)
    source = spark.read.format("market_documents").options(
        folder=f"file://{scratch}", zones="a, b", first_day="2026-03-28", last_day="2026-03-30", batch=2
    )
    found = source.load()
    assert found.rdd.getNumPartitions() == 3
    found = found.collect()
    texts = {(r.zone, r.market_day.day): (r.xml, r.error) for r in found}
    assert texts.pop(("b", 29)) == (None, "HTTP 404 Not Found")
    assert texts == {key: ("<%s%d/>" % key, None) for key in [("a", 28), ("a", 29), ("a", 30), ("b", 28), ("b", 30)]}
    assert len({r.doc_id for r in found}) == 6


def test_days_are_asked_for_from_midnight_to_midnight():
    assert [request_bound(date(2026, 3, d)) for d in (29, 30)] == ["202603282300", "202603292200"]
    with pytest.raises(ValueError, match="first_day"):
        MarketDocumentSource({"zones": "a", "url": "x", "last_day": "2026-01-01"}).reader(None)
