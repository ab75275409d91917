"""Landing-area jobs agree with a plain-Python statement of the rules on the given tables."""

import os
from datetime import timezone

import pyarrow.parquet as pq
import pytest

import brute
from spotgrid.plans import landing

UTC = timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    docs = brute.distinct_docs(pq.read_table(f"{base}/market_documents.parquet").to_pylist())
    return base, {d["doc_id"]: (d, brute.document_rows(d)) for d in docs}


def test_completeness_report(spark, case):
    base, expected = case
    got = {r.doc_id: r for r in landing.completeness_report(spark, base).collect()}
    assert set(got) == set(expected)
    for doc_id, (_, b) in expected.items():
        g = got[doc_id]
        assert (g.reason, g.expected_rows, g.actual_rows, g.passed) == (
            b["reason"], b["expected"], len(b["clipped"]), b["reason"] is None,
        ), doc_id


def test_clip_and_dedup(spark, case):
    base, expected = case
    clip = {(k, ts): v for k, (_, b) in expected.items() for ts, (_, v) in b["clipped"].items()}
    got = {(r.doc_id, r.timestamp.astimezone(UTC)): r.price_eur_mwh for r in landing.clip_market_day(spark, base).collect()}
    assert got == clip
    dedup = {(k, ts): sv for k, (_, b) in expected.items() for ts, sv in b["deduped"].items()}
    got = {
        (r.doc_id, r.timestamp.astimezone(UTC)): (r.series_index, r.price_eur_mwh)
        for r in landing.dedup_first_series(spark, base).collect()
    }
    assert got == dedup


def test_expand_and_decode(spark, case):
    base, expected = case
    dense, points = {}, {}
    for k, (_, b) in expected.items():
        if b["status"] != "ok":
            continue
        for s in b["series"]:
            if s["accepted"]:
                for ts, v in brute.dense(s):
                    dense[(k, s["series_index"], ts)] = v
                for pos, v in brute.last_per_position(s).items():
                    points[(k, s["series_index"], pos)] = v
    got = {(r.doc_id, r.series_index, r.timestamp.astimezone(UTC)): r.price_eur_mwh for r in landing.expand_curves(spark, base).collect()}
    assert got == dense
    got = {(r.doc_id, r.series_index, r.position): r.price_eur_mwh for r in landing.decode_points(spark, base).collect()}
    assert got == points


def test_series_inventory(spark, case):
    base, expected = case
    want = {}
    for k, (_, b) in expected.items():
        if b["status"] in ("ok", "malformed"):
            for s in b["series"]:
                want[(k, s["series_index"])] = (s["period_count"], s["resolution"], s["point_count"], s["usable_points"], s["accepted"])
    got = {
        (r.doc_id, r.series_index): (r.period_count, r.resolution, r.point_count, r.usable_points, r.accepted)
        for r in landing.series_inventory(spark, base).collect()
    }
    assert got == want


def test_latest_passing_and_summary(spark, case):
    base, expected = case
    best = {}
    for k, (d, b) in expected.items():
        if b["reason"] is None:
            key = (d["zone"], d["market_day"])
            cand = (d["fetched_at"], k)
            if key not in best or cand > best[key][0]:
                best[key] = (cand, len(b["clipped"]))
    got = {(r.zone, r.market_day): r for r in landing.load_summary(spark, base).collect()}
    assert set(got) == set(best)
    for key, ((_, doc_id), n) in best.items():
        assert (got[key].doc_id, got[key].num_rows) == (doc_id, n)
        assert got[key].latest_text.endswith(" UTC")


def test_batch_preview_ranks(spark, case):
    base, expected = case
    rows = landing.batch_preview(spark, base).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    for doc_id, rs in by_doc.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 5
        assert [r.timestamp.astimezone(UTC) for r in rs] == sorted(expected[doc_id][1]["clipped"])[: len(rs)]


def test_document_headers(spark, case):
    base, expected = case
    got = {r.doc_id: r for r in landing.document_headers(spark, base).collect()}
    for k, (d, b) in expected.items():
        g = got[k]
        assert g.well_formed == (b["status"] not in (None, "bad_xml")), k
        if b["status"] in ("ok", "malformed"):
            assert g.root == "Publication_MarketDocument" and g.series_count == len(b["series"])
