"""Decoded landed documents: one row per distinct document with its curve work done.

``decode_documents`` is the shared first stage of every job over the landing area. XML is stored over
twenty times smaller than it is, so one normal split of a file would give a task gigabytes to
parse. The texts are therefore dealt to all tasks by ``doc_id`` first, and decoded in place. Keeping one
row per ``doc_id`` (landed copies are identical) needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.documents import parse_documents
from .curves import curve_columns

DOCUMENT_KEYS = ["doc_id", "zone", "market_day", "fetched_at"]


def decode_documents(landed: DataFrame, distinct: bool = True) -> DataFrame:
    """Parse, decode and check landed documents.

    With ``distinct`` (the default) one row per ``doc_id`` is kept. Jobs whose next step is
    insensitive to identical copies (picking the latest document of a zone-day) pass
    ``distinct=False`` and save that step.
    """
    decoded = curve_columns(parse_documents(landed.repartition("doc_id")))
    return decoded.dropDuplicates(["doc_id"]) if distinct else decoded


def explode_rows(docs: DataFrame, array_col: str, fields: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per element of ``array_col``, with the document keys and the chosen fields."""
    keys = DOCUMENT_KEYS if keys is None else keys
    return docs.select(*keys, F.explode(array_col).alias("_r")).select(*keys, *[F.col("_r")[f].alias(f) for f in fields])


def latest_first(fetched_at: str = "fetched_at", doc_id: str = "doc_id"):
    """Ordering key of "the latest fetch wins, ties to the larger id"."""
    return F.struct(F.col(fetched_at), F.col(doc_id))


def choose_latest_per_day(docs: DataFrame, value_cols: list[str], eligible: Column | None = None) -> DataFrame:
    """Per zone and market day, the chosen document's ``value_cols``: latest fetch, larger id.

    An aggregate rather than a window, so that a zone-day fetched very often is combined
    map-side before the shuffle instead of landing in one task. Only documents meeting
    ``eligible`` compete, and zone-days without one give no row. The condition is applied inside
    the aggregate, not as a filter before it: over undeduplicated documents, a filter on a
    decoded column would be pushed beneath the decode and parse each document again for every
    reference to it.
    """
    order = latest_first() if eligible is None else F.when(eligible, latest_first())
    chosen = F.max_by(F.struct("doc_id", "fetched_at", *value_cols), order)
    return (
        docs.groupBy("zone", "market_day")
        .agg(chosen.alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("zone", "market_day", *[F.col("_c")[c].alias(c) for c in ["doc_id", "fetched_at", *value_cols]])
    )
