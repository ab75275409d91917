"""Builds small market documents for tests. All content is made up for the tests."""

from __future__ import annotations

NS = "urn:iec62325.351:tc57wg16:451-3:publicationdocument:7:3"


def point(position=None, price=None) -> str:
    parts = []
    if position is not None:
        parts.append(f"<position>{position}</position>")
    if price is not None:
        parts.append(f"<price.amount>{price}</price.amount>")
    return "<Point>" + "".join(parts) + "</Point>"


def period(start: str, end: str, points, resolution: str | None = "PT15M") -> str:
    res = f"<resolution>{resolution}</resolution>" if resolution is not None else ""
    body = "".join(point(*p) if isinstance(p, tuple) else p for p in points)
    return f"<Period><timeInterval><start>{start}</start><end>{end}</end></timeInterval>{res}{body}</Period>"


def series(*periods: str, zone: str = "19Y-TEST-ZONE--A") -> str:
    return (
        "<TimeSeries><mRID>1</mRID><businessType>A62</businessType>"
        f'<in_Domain.mRID codingScheme="A01">{zone}</in_Domain.mRID>'
        "<currency_Unit.name>EUR</currency_Unit.name><curveType>A03</curveType>"
        + "".join(periods)
        + "</TimeSeries>"
    )


def document(*series_xml: str, mrid: str = "doc-1", revision: str = "1", created: str = "2026-03-14T13:59:11Z") -> str:
    return (
        '<?xml version="1.0" encoding="utf-8"?>\n'
        f'<Publication_MarketDocument xmlns="{NS}">\n'
        f"<mRID>{mrid}</mRID><revisionNumber>{revision}</revisionNumber><type>A44</type>"
        f"<createdDateTime>{created}</createdDateTime>"
        + "".join(series_xml)
        + "</Publication_MarketDocument>"
    )


def acknowledgement() -> str:
    return (
        '<?xml version="1.0" encoding="utf-8"?>'
        '<Acknowledgement_MarketDocument xmlns="urn:example:ack"><mRID>ack-1</mRID>'
        "<Reason><code>999</code><text>No matching data found.</text></Reason></Acknowledgement_MarketDocument>"
    )
