"""Market-document scan: XML text to nested records, inside Spark.

A landed document is decoded with the built-in ``from_xml`` against a narrow read schema:
only the header fields and the five leaves the price curve needs. Leaves are read as strings,
so an absent tag (NULL) can be told from an empty one (``''``), and surrounding white space is
trimmed by the reader.

The parser takes a text's first element as the whole document and stops at its end. So each text is
parsed as the content of an element put around it: the parser then reads to the end of the text, and
a well-formed document is one element with nothing but comments and instructions beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timezones import parse_instant

# Root element of a price document.
PRICE_DOCUMENT_ROOT = "Publication_MarketDocument"

# Narrow read schema of a price document (header, then TimeSeries -> Period -> Point).
DOCUMENT_TYPE = (
    "STRUCT<mRID: STRING, revisionNumber: STRING, createdDateTime: STRING, "
    "TimeSeries: ARRAY<STRUCT<`in_Domain.mRID`: STRING, "
    "Period: ARRAY<STRUCT<timeInterval: STRUCT<start: STRING, `end`: STRING>, resolution: STRING, "
    "Point: ARRAY<STRUCT<position: STRING, `price.amount`: STRING>>>>>>>"
)

# What a text holds: price documents, other elements (each as text), and text outside of elements.
TEXT_SCHEMA = (
    f"{PRICE_DOCUMENT_ROOT} ARRAY<{DOCUMENT_TYPE}>, xs_any ARRAY<STRING>, _VALUE STRING, _corrupt_record STRING"
)

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "true", "ignoreNamespace": "true"}

# Local name of the root element: skips the XML declaration, processing instructions,
# comments and a doctype, then reads the first start tag without its namespace prefix.
ROOT_NAME_PATTERN = (
    r"^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)"
)

# May only stand at the beginning of a document, so not within another element.
PROLOG_PATTERN = r"(?s)^\s*+<\?xml\s.*?\?>|<!DOCTYPE[^>]*+>"
DECLARATION_START = r"^\s*+<\?xml\s"


def array_len(arr: Column) -> Column:
    """Length of an array, 0 for NULL, whatever the session's ANSI and legacy settings."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def root_name(xml: Column) -> Column:
    """Local name of the root element of an XML text; NULL when there is none."""
    name = F.regexp_extract(xml, "(?s)" + ROOT_NAME_PATTERN, 1)
    return F.when(xml.isNotNull() & (name != ""), name)


def without_prolog(xml: Column) -> Column:
    """An XML text without what ``PROLOG_PATTERN`` matches.

    Looking for the pattern all through a text takes half as long as parsing it, so only texts with a
    doctype are searched; from the others, the declaration is cut off.
    """
    declaration_end = F.instr(xml, "?>")
    declared = xml.rlike(DECLARATION_START) & (declaration_end > 0)
    return (
        F.when(xml.contains("<!DOCTYPE"), F.regexp_replace(xml, PROLOG_PATTERN, ""))
        .when(declared, F.substr(xml, declaration_end + 2))
        .otherwise(xml)
    )


def _within_element(content: Column) -> Column:
    return F.concat(F.lit("<text>"), content, F.lit("</text>"))


def parse_documents(documents: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add the decoded document ``doc``, ``root``, ``well_formed`` and ``is_price_document``.

    ``doc`` is NULL for documents that are absent or not well-formed; other documents than
    price documents have their header in it.
    """
    xml = F.col(xml_col)
    text = _within_element(without_prolog(xml))
    parsed = documents.withColumn("_parsed", F.from_xml(text, TEXT_SCHEMA, XML_OPTIONS))
    prices, others = F.col("_parsed")[PRICE_DOCUMENT_ROOT], F.col("_parsed.xs_any")
    one_element = (array_len(prices) + array_len(others) == 1) & F.col("_parsed._VALUE").isNull()
    well_formed = F.coalesce(one_element & F.col("_parsed._corrupt_record").isNull(), F.lit(False))
    header = F.from_xml(_within_element(F.get(others, 0)), DOCUMENT_TYPE, XML_OPTIONS)
    return (
        parsed.withColumn("well_formed", well_formed)
        .withColumn("is_price_document", F.col("well_formed") & (array_len(prices) == 1))
        .withColumn("root", F.when(F.col("well_formed"), root_name(xml)))
        .withColumn("doc", F.when(F.col("is_price_document"), F.get(prices, 0)).when(F.col("well_formed"), header))
        .drop("_parsed")
    )


def header_columns() -> list[Column]:
    """Header of a parsed document: root, identifier, revision, creation time, series count."""
    doc = F.col("doc")
    revision = doc["revisionNumber"]
    return [
        F.col("well_formed"),
        F.col("root"),
        doc["mRID"].alias("mrid"),
        F.when(revision.rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(doc.revisionNumber AS INT)")).alias("revision_number"),
        parse_instant(doc["createdDateTime"]).alias("created_datetime"),
        F.when(F.col("well_formed"), array_len(doc["TimeSeries"])).alias("series_count"),
    ]
