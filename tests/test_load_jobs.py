"""Loads, rebuilds and reconciliations agree with a plain-Python statement of the rules.

The brute force decodes every landed document with the standard library, picks the latest
passing document of each zone-day, and merges it into the stored rows by dictionary updates.
"""

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from spotgrid.plans import landing

UTC = timezone.utc
LOAD_TIME = datetime(2026, 4, 30, 12, 0, tzinfo=UTC)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    docs = brute.distinct_docs(pq.read_table(f"{base}/market_documents.parquet").to_pylist())
    decoded = [(d, brute.document_rows(d)) for d in docs]
    table = pq.read_table(f"{base}/electricity_prices.parquet").to_pylist()
    return base, decoded, table


def _latest(decoded, keep):
    """Per (zone, market_day): the chosen document among those ``keep`` accepts, latest fetch, larger id."""
    best = {}
    for d, b in decoded:
        if keep(b):
            key = (d["zone"], d["market_day"])
            cand = (d["fetched_at"], d["doc_id"])
            if key not in best or cand > best[key][0]:
                best[key] = (cand, b)
    return best


def _passing(decoded):
    return _latest(decoded, lambda b: b["reason"] is None)


def _first_passing_fetch(decoded):
    first = {}
    for d, b in decoded:
        if b["reason"] is None:
            key = (d["zone"], d["market_day"])
            first[key] = min(first.get(key, d["fetched_at"]), d["fetched_at"])
    return first


def _stored(table):
    """One row per key: null prices ignored, the earliest insert (then lowest price) stands."""
    best = {}
    for r in table:
        if r["price_eur_mwh"] is None:
            continue
        key = (r["zone"], r["timestamp"])
        cand = (r["created_at"], r["price_eur_mwh"])
        if key not in best or cand < best[key]:
            best[key] = cand
    return best


def _market_month(ts):
    d = ts.astimezone(brute.BRUSSELS).date()
    return date(d.year, d.month, 1)


def _utc(ts):
    return ts.astimezone(UTC)


def test_daily_vat_prices_from_documents(spark, case):
    base, decoded, _ = case
    sums = {}
    for (zone, _), (_, b) in _latest(decoded, lambda b: len(b["clipped"]) > 0).items():
        for ts, (_, v) in b["clipped"].items():
            local = ts.astimezone(brute.HELSINKI).date()
            bucket = datetime(local.year, local.month, local.day, tzinfo=brute.HELSINKI).astimezone(UTC)
            s = sums.setdefault((zone, bucket), [Decimal(0), 0])
            s[0] += v
            s[1] += 1
    got = {(r.zone, _utc(r.bucket_day)): r for r in landing.daily_vat_prices_from_documents(spark, base).collect()}
    assert set(got) == set(sums)
    for key, (total, n) in sums.items():
        r = got[key]
        assert r.intervals == n
        mean_cents = float(total / n / 10)
        assert math.isclose(r.avg_price_cent_kwh, mean_cents, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.avg_price_vat_cent_kwh, mean_cents * 1.255, rel_tol=1e-9, abs_tol=1e-9)
