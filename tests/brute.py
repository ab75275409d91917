"""Plain-Python statements of the document rules, used to check the Spark jobs on small inputs.

Each function works on a list of dicts row by row, with the standard library's XML parser,
in the most direct way the rules can be written; it is slow and serves only as a yardstick.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from zoneinfo import ZoneInfo

BRUSSELS = ZoneInfo("Europe/Brussels")
HELSINKI = ZoneInfo("Europe/Helsinki")
STEP = timedelta(minutes=15)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _text(el):
    if el is None:
        return None
    return (el.text or "").strip()


def parse_instant(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2}))?Z", text)
    if not m:
        return None
    y, mo, d, h, mi, s = m.groups()
    return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), tzinfo=timezone.utc)


def window(market_day: date):
    start = datetime(market_day.year, market_day.month, market_day.day, tzinfo=BRUSSELS).astimezone(timezone.utc)
    nxt = market_day + timedelta(days=1)
    end = datetime(nxt.year, nxt.month, nxt.day, tzinfo=BRUSSELS).astimezone(timezone.utc)
    return start, end


def _price(text):
    try:
        v = Decimal(text)
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    v = v.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 12 else None


def decode(xml):
    """(status, root, series list). status: None (no xml), 'bad_xml', 'other_root', 'malformed', 'ok'."""
    if xml is None:
        return None, None, []
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "bad_xml", None, []
    name = _local(root.tag)
    if name != "Publication_MarketDocument":
        return "other_root", root, []
    series = []
    bad = False
    for i, ts in enumerate(_children(root, "TimeSeries"), start=1):
        periods = _children(ts, "Period")
        p = periods[0] if periods else None
        res = _text(_child(p, "resolution")) if p is not None else None
        ti = _child(p, "timeInterval") if p is not None else None
        start = parse_instant(_text(_child(ti, "start"))) if ti is not None else None
        end = parse_instant(_text(_child(ti, "end"))) if ti is not None else None
        pts = _children(p, "Point") if p is not None else []
        usable = []
        for j, pt in enumerate(pts, start=1):
            pos, pr = _child(pt, "position"), _child(pt, "price.amount")
            if pos is None or pr is None:
                continue
            ptext, vtext = _text(pos), _text(pr)
            position = int(ptext) if re.fullmatch(r"[+-]?\d+", ptext) and abs(int(ptext)) < 2**31 else None
            usable.append((j, position, _price(vtext)))
        accepted = res == "PT15M" and len(usable) > 0
        s = dict(series_index=i, zone_in=re.sub(r"\s", "", _text(_child(ts, "in_Domain.mRID")) or "") if _child(ts, "in_Domain.mRID") is not None else None,
                 period_count=len(periods), resolution=res, period_start=start, period_end=end,
                 point_count=len(pts), usable_points=len(usable), accepted=accepted, points=usable)
        if accepted and (start is None or end is None or any(pos is None or v is None for _, pos, v in usable)):
            bad = True
        series.append(s)
    return ("malformed" if bad else "ok"), root, series


def slots(s):
    span = (s["period_end"] - s["period_start"]).total_seconds()
    return int(span // 900) if span > 0 else 0


def last_per_position(s):
    out = {}
    for j, pos, v in sorted(s["points"], key=lambda t: t[0]):
        out[pos] = v
    return out


def dense(s):
    n = slots(s)
    pts = last_per_position(s)
    rows, last = [], None
    for pos in range(1, n + 1):
        if pos in pts:
            last = pts[pos]
        if last is not None:
            rows.append((s["period_start"] + (pos - 1) * STEP, last))
    return rows


def document_rows(doc):
    """Per document: dict with deduped rows, clipped rows, expected, reason."""
    status, _, series = decode(doc["xml"])
    deduped = {}
    if status == "ok":
        for s in series:
            if not s["accepted"]:
                continue
            for ts, v in dense(s):
                deduped.setdefault(ts, (s["series_index"], v))
    start, end = window(doc["market_day"])
    expected = int((end - start).total_seconds() // 900)
    clipped = {ts: v for ts, v in deduped.items() if start <= ts < end}
    if doc["xml"] is None:
        reason = "fetch_error"
    elif status in ("bad_xml", "malformed"):
        reason = "malformed"
    elif not deduped:
        reason = "no_data"
    elif len(clipped) < expected:
        reason = "insufficient"
    else:
        reason = None
    return dict(status=status, series=series, deduped=deduped, clipped=clipped, expected=expected, reason=reason)


def distinct_docs(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["doc_id"], r)
    return list(seen.values())
