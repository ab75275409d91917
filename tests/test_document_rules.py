"""The document rules, each on a small document built by the test."""

import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docbuilder import acknowledgement, document, period, point, series
from spotgrid.operators.documents import decode_documents
from spotgrid.sources.documents import PROLOG_PATTERN, header_columns, parse_documents, without_prolog
from spotgrid.sources.tables import MARKET_DOCUMENTS

UTC = timezone.utc
DAY = date(2026, 3, 14)  # window 2026-03-13T23:00Z .. 2026-03-14T23:00Z
H0 = "2026-03-13T23:00Z"
H1 = "2026-03-14T00:00Z"
H2 = "2026-03-14T01:00Z"


def decode(spark, *xmls, market_day=DAY):
    rows = [(i + 1, "19Y-TEST-ZONE--A", market_day, datetime(2026, 3, 13, 12, tzinfo=UTC), x, None) for i, x in enumerate(xmls)]
    df = spark.createDataFrame(rows, MARKET_DOCUMENTS)
    return {r.doc_id: r for r in decode_documents(df).collect()}


def one(spark, xml, market_day=DAY):
    return decode(spark, xml, market_day=market_day)[1]


def prices(rows):
    return [None if r is None else float(r.price_eur_mwh) for r in rows]


def slots_of(row, start=H0, n=4):
    got = {r.timestamp.astimezone(UTC): r.price_eur_mwh for r in (row.deduped or [])}
    t0 = datetime.fromisoformat(start.replace("Z", "+00:00"))
    return [None if got.get(t0 + timedelta(minutes=15 * i)) is None else float(got[t0 + timedelta(minutes=15 * i)]) for i in range(n)]


def test_only_first_period_is_read(spark):
    xml = document(series(period(H0, H1, [(1, 10)]), period(H1, H2, [(1, 99)])))
    row = one(spark, xml)
    assert slots_of(row) == [10, 10, 10, 10]
    assert slots_of(row, H1) == [None] * 4


def test_other_resolution_is_skipped(spark):
    row = one(spark, document(series(period(H0, H1, [(1, 10)], resolution="PT60M"))))
    assert row.reason == "no_data"


def test_absent_tag_skips_point(spark):
    row = one(spark, document(series(period(H0, H1, [(1, 10), (2, None)]))))
    assert slots_of(row) == [10, 10, 10, 10]


def test_zero_and_negative_prices_are_kept(spark):
    row = one(spark, document(series(period(H0, H1, [(1, 0), (3, -5)]))))
    assert slots_of(row) == [0, 0, -5, -5]


@pytest.mark.parametrize("bad", ["", "abc", "NaN", "1,5", "12.3.4"])
def test_bad_number_fails_whole_document(spark, bad):
    xml = document(series(period(H0, H1, [(1, 10)])), series(period(H1, H2, [(1, 10), (2, bad)])))
    row = one(spark, xml)
    assert row.reason == "malformed" and row.actual_rows == 0


def test_bad_number_in_skipped_series_is_harmless(spark):
    xml = document(series(period(H0, H1, [(1, 10)])), series(period(H0, H1, [(1, "abc")], resolution="PT60M")))
    assert slots_of(one(spark, xml)) == [10, 10, 10, 10]


def test_non_integer_position_fails_document(spark):
    assert one(spark, document(series(period(H0, H1, [("1.0", 10)])))).reason == "malformed"


def test_positions_off_the_grid_are_ignored(spark):
    row = one(spark, document(series(period(H0, H1, [(0, 7), (2, 10), (9, 8)]))))
    assert slots_of(row) == [None, 10, 10, 10]


def test_odd_and_empty_periods(spark):
    fifty = one(spark, document(series(period(H0, "2026-03-13T23:50Z", [(1, 10)]))))
    assert len(fifty.deduped) == 3
    empty = one(spark, document(series(period(H0, H0, [(1, 10)]))))
    assert empty.reason == "no_data"


def test_inner_and_trailing_gaps_are_filled(spark):
    assert slots_of(one(spark, document(series(period(H0, H1, [(1, 10), (3, 20)]))))) == [10, 10, 20, 20]


def test_fill_does_not_cross_series(spark):
    xml = document(series(period(H0, H1, [(1, 10)])), series(period(H1, H2, [(3, 20)])))
    assert slots_of(one(spark, xml), H0, 8) == [10, 10, 10, 10, None, None, 20, 20]


def test_repeated_position_keeps_last(spark):
    assert slots_of(one(spark, document(series(period(H0, H1, [(1, 10), (1, 11)]))))) == [11, 11, 11, 11]


def test_earliest_series_wins_even_with_filled_price(spark):
    xml = document(series(period(H0, H1, [(1, 10)])), series(period(H0, H1, [(1, 20), (2, 21)])))
    row = one(spark, xml)
    assert slots_of(row) == [10, 10, 10, 10]
    assert {r.series_index for r in row.deduped} == {1}


def test_price_from_before_window_fills_into_it(spark):
    xml = document(series(period("2026-03-13T22:30Z", "2026-03-13T23:30Z", [(1, 10)])))
    row = one(spark, xml)
    assert [float(r.price_eur_mwh) for r in row.clipped] == [10, 10]
    assert min(r.timestamp for r in row.clipped).astimezone(UTC) == datetime(2026, 3, 13, 23, tzinfo=UTC)


def test_incomplete_day_is_insufficient(spark):
    day = period(H0, "2026-03-14T23:00Z", [(2, 10)])
    row = one(spark, document(series(day)))
    assert (row.expected_rows, row.actual_rows, row.reason, row.passed) == (96, 95, "insufficient", False)


@pytest.mark.parametrize(
    "day, start, end, slots",
    [
        (date(2025, 10, 26), "2025-10-25T22:00Z", "2025-10-26T23:00Z", 100),
        (date(2026, 3, 29), "2026-03-28T23:00Z", "2026-03-29T22:00Z", 92),
        (date(2026, 3, 14), "2026-03-13T23:00Z", "2026-03-14T23:00Z", 96),
    ],
)
def test_clock_change_days(spark, day, start, end, slots):
    row = one(spark, document(series(period(start, end, [(1, 10)]))), market_day=day)
    assert (row.expected_rows, row.actual_rows, row.passed) == (slots, slots, True)
    assert row.window_start.astimezone(UTC) == datetime.fromisoformat(start.replace("Z", "+00:00"))


def test_not_a_price_document_and_truncated_text(spark):
    full = document(series(period(H0, H1, [(1, 10)])))
    rows = decode(spark, acknowledgement(), full[: len(full) // 2], None, "not xml at all")
    assert [rows[i].reason for i in (1, 2, 3, 4)] == ["no_data", "malformed", "fetch_error", "malformed"]


def test_padded_values_and_long_decimals(spark):
    xml = document(series(period(H0, H1, [(" \n 1 \n", "  4.1234565\n "), (3, "-0.0000005")])))
    row = one(spark, xml)
    assert [r.price_eur_mwh for r in row.deduped] == [Decimal("4.123457")] * 2 + [Decimal("-0.000001")] * 2


def generated_sample_day():
    """Two consecutive series like a real response: the day with gaps, then the next full day."""
    missing = set(range(6, 96, 11))
    first = [(p, f"{5 + p * 0.25:.2f}") for p in range(1, 97) if p not in missing]
    second = [(p, f"{20 + p * 0.5:.2f}") for p in range(1, 97)]
    return document(
        series(period("2026-01-20T23:00Z", "2026-01-21T23:00Z", first)),
        series(period("2026-01-21T23:00Z", "2026-01-22T23:00Z", second)),
    )


def test_sample_day_gives_96_unique_rows_in_window(spark):
    row = one(spark, generated_sample_day(), date(2026, 1, 21))
    assert len(row.deduped) == 192
    stamps = [r.timestamp.astimezone(UTC) for r in row.clipped]
    assert len(stamps) == 96 and len(set(stamps)) == 96
    assert min(stamps) == datetime(2026, 1, 20, 23, tzinfo=UTC)
    assert max(stamps) == datetime(2026, 1, 21, 22, 45, tzinfo=UTC)
    assert set(row.clipped[0].asDict()) >= {"timestamp", "price_eur_mwh"}
    assert row.passed


def test_text_after_the_root_is_malformed(spark):
    whole = document(series(period(H0, H1, [(1, 10)])))
    rows = decode(spark, whole + "junk", whole + whole, whole + " <!-- end --> \n", whole + "<other/>")
    assert [rows[i].reason == "malformed" for i in (1, 2, 3, 4)] == [True, True, False, True]


def test_namespace_prefix_is_ignored(spark):
    plain = document(series(period(H0, H1, [(1, 10)])))
    prefixed = re.sub(r"<(/?)(?=[A-Za-z])", r"<\1m:", plain).replace("xmlns=", "xmlns:m=")
    assert slots_of(one(spark, prefixed)) == slots_of(one(spark, plain)) == [10] * 4


def test_closing_tags_inside_a_document_do_not_end_it(spark):
    """The root's name may also stand in a comment, in character data or within the document."""
    end = "</Publication_MarketDocument>"
    whole = document(series(period(H0, H1, [(1, 10)])))
    inside = [f"<!-- {end} -->", f"<note><![CDATA[{end}]]></note>", f"<Publication_MarketDocument>1{end}", '<note of="a > b"/>']
    found = decode(spark, *[whole.replace("<type>", f"{x}<type>") for x in inside], "<a><a>1</a></a>", whole.replace("<type>", "<a><a></a><type>"))
    assert [slots_of(found[i]) for i in range(1, 5)] == [[10] * 4] * 4
    assert [found[i].reason for i in (5, 6)] == ["no_data", "malformed"]


def test_header_of_other_documents(spark):
    found = one(spark, acknowledgement())
    assert (found.root, found.is_price_document) == ("Acknowledgement_MarketDocument", False)
    parsed = parse_documents(spark.createDataFrame([(acknowledgement(),)], "xml string")).select(*header_columns()).first()
    assert (parsed.mrid, parsed.series_count) == ("ack-1", 0)


def test_without_a_requested_day_all_rows_stay(spark):
    found = one(spark, document(series(period("2026-03-13T22:30Z", "2026-03-15T23:30Z", [(1, 10)]))), market_day=None)
    assert (len(found.clipped), found.expected_rows, found.passed) == (196, 0, True)


def test_prolog_is_cut_off_as_its_pattern_says(spark):
    declared = '<?xml version="1.0"?>'
    texts = [
        f"{declared}<a/>", f" \n{declared}\u00e9<a/>", "<?xml\nversion='1.0'\n?>\n<a/>", "<?xmlish ?><a/>", "<?xml without end", f"<a/>{declared}",
        f"?>{declared}<a/>", "<!DOCTYPE a><a/>", f"{declared}<!DOCTYPE a><a/>", f"<!DOCTYPE a>{declared}<a/>", "<a/>", "", None,
    ]
    by_pattern = F.regexp_replace("xml", PROLOG_PATTERN, "")
    rows = spark.createDataFrame([(t,) for t in texts], "xml string").select(without_prolog(F.col("xml")).alias("cut"), by_pattern.alias("expected"))
    assert [r.cut for r in rows.collect()] == [r.expected for r in rows.collect()]
