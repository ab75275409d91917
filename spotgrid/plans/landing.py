"""Jobs over the landing area of market documents.

Every job starts from ``decode_documents``: the documents are decoded, filled, deduplicated,
clipped and checked inside their own rows, so the jobs below differ only in what they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.money import PRICE_TYPE, cents, vat_cents, DEFAULT_VAT_PERCENTAGE
from ..functions.timezones import (
    REPORT_TZ,
    SLOT_SECONDS,
    local_day_bucket,
    market_month_of,
    utc_text,
)
from ..operators.documents import DOCUMENT_KEYS, choose_latest_per_day, decode_documents, explode_rows
from ..sources import tables
from ..sources.documents import header_columns, parse_documents


def documents(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded landed documents of ``base_dir``, one row per ``doc_id`` unless ``distinct=False``."""
    return decode_documents(tables.market_documents(spark, base_dir), distinct)


def decode_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published points of every accepted series: one row per document, series and position.

    A repeated position keeps its last price; positions off the period are kept. Documents that
    are missing, not well-formed, not price documents or hold a bad value give no rows.
    """
    series = explode_rows(documents(spark, base_dir), "series", ["series_index", "period_start", "period_end", "decoded_points"])
    return series.select(
        *DOCUMENT_KEYS, "series_index", "period_start", "period_end", F.explode("decoded_points").alias("p")
    ).select(
        *DOCUMENT_KEYS,
        "series_index",
        "period_start",
        "period_end",
        F.col("p.position").alias("position"),
        F.col("p.price").alias("price_eur_mwh"),
    )


def series_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every TimeSeries of every readable price document, accepted or not, with its first Period."""
    docs = documents(spark, base_dir).where("is_price_document")
    fields = ["series_index", "zone_in", "period_count", "resolution", "period_start", "period_end",
              "point_count", "usable_points", "accepted"]
    return explode_rows(docs, "series", fields, keys=["doc_id"])


def slot_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarter-hour slots 1..n of every accepted series of a valid document."""
    series = explode_rows(
        documents(spark, base_dir).where("NOT malformed"), "series",
        ["series_index", "period_start", "slot_count", "accepted"], keys=["doc_id"],
    ).where("accepted AND slot_count IS NOT NULL")
    slots = series.select(
        "doc_id",
        "series_index",
        "period_start",
        F.explode(F.when(F.col("slot_count") >= 1, F.sequence(F.lit(1), F.col("slot_count")))).alias("position"),
    )
    start_us = F.unix_micros("period_start")
    return slots.select(
        "doc_id",
        "series_index",
        "position",
        F.timestamp_micros(start_us + (F.col("position").cast("long") - 1) * F.lit(SLOT_SECONDS * 1_000_000)).alias("timestamp"),
    )


def expand_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense quarter-hour rows of every accepted sparse curve, prices carried forward."""
    series = explode_rows(documents(spark, base_dir), "series", ["dense"])
    return explode_rows(series, "dense", ["series_index", "timestamp", "price_eur_mwh"])


def dedup_first_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document and quarter-hour, the earliest series in the document winning."""
    return explode_rows(documents(spark, base_dir), "deduped", ["series_index", "timestamp", "price_eur_mwh"])


def clip_market_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's rows inside its requested Brussels market day."""
    return explode_rows(documents(spark, base_dir), "clipped", ["timestamp", "price_eur_mwh"])


REPORT_COLUMNS = [*DOCUMENT_KEYS, "expected_rows", "actual_rows", "passed", "reason", "latest_timestamp"]


def completeness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected and actual rows of every landed document's market day, with verdict and reason."""
    return documents(spark, base_dir).select(*REPORT_COLUMNS)


def complete_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clipped rows of the documents whose market day is complete."""
    return explode_rows(documents(spark, base_dir).where("passed"), "clipped", ["timestamp", "price_eur_mwh"])


def rejected_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine list: documents that cannot be loaded, with reason and fetch error text."""
    return documents(spark, base_dir).where("NOT passed").select(
        *DOCUMENT_KEYS, "reason", "actual_rows", "error"
    )


def latest_passing(docs: DataFrame, value_cols: list[str] | None = None) -> DataFrame:
    """Per zone-day, the passing document a load must store, with document counts."""
    value_cols = value_cols or []
    chosen = F.max_by(
        F.struct("doc_id", "fetched_at", *value_cols),
        F.when(F.col("passed"), F.struct("fetched_at", "doc_id")),
    )
    agg = docs.groupBy("zone", "market_day").agg(
        chosen.alias("_c"),
        F.count_if("passed").alias("passing_documents"),
        F.count("*").alias("landed_documents"),
    )
    return agg.where("passing_documents > 0").select(
        "zone",
        "market_day",
        *[F.col("_c")[c].alias(c) for c in ["doc_id", "fetched_at", *value_cols]],
        "passing_documents",
        "landed_documents",
    )


def latest_passing_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each zone and market day, the latest passing document (ties to the larger id)."""
    return latest_passing(documents(spark, base_dir))


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and latest quarter-hour a load would write per zone and market day."""
    chosen = latest_passing(documents(spark, base_dir), ["actual_rows", "latest_timestamp"])
    return chosen.select(
        "zone",
        "market_day",
        "doc_id",
        F.col("actual_rows").alias("num_rows"),
        "latest_timestamp",
        utc_text("latest_timestamp", "yyyy-MM-dd HH:mm:ss 'UTC'").alias("latest_text"),
    )


def batch_preview(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` quarter-hours of each passing document's day, ranked in time order."""
    docs = documents(spark, base_dir).where("passed")
    return docs.select(
        "doc_id", "zone", "market_day", F.posexplode(F.slice("clipped", 1, rows)).alias("_i", "_r")
    ).select(
        "doc_id",
        "zone",
        "market_day",
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_r.timestamp").alias("timestamp"),
        F.col("_r.price_eur_mwh").alias("price_eur_mwh"),
    )


def document_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header of every landed document: root element, identifier, revision, creation, series."""
    parsed = parse_documents(tables.market_documents(spark, base_dir))
    return parsed.select("doc_id", *header_columns()).dropDuplicates(["doc_id"])


def duplicate_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents landed more than once, with the number of copies and whether they are identical.

    The XML text is compared through its SHA-256 digest and length. They are taken before the rows are
    grouped, so that neither the sort nor the shuffle carries a text.
    """
    row = F.struct(
        "zone", "market_day", "fetched_at", F.sha2("xml", 256).alias("xml_sha"), F.length("xml").alias("xml_len"), "error"
    )
    landed = tables.market_documents(spark, base_dir).select("doc_id", row.alias("row"))
    agg = landed.groupBy("doc_id").agg(
        F.count("*").alias("copies"), F.min("row").alias("_lo"), F.max("row").alias("_hi")
    )
    return agg.where("copies > 1").select("doc_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def fetch_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing volume per zone and month: documents, days, re-fetches, failures and bytes."""
    landed = tables.market_documents(spark, base_dir).select(
        "doc_id", "zone", "market_day", F.col("xml").isNull().alias("failed"), F.length("xml").alias("chars")
    ).dropDuplicates(["doc_id"])
    agg = landed.groupBy("zone", F.trunc("market_day", "month").alias("month")).agg(
        F.count("*").alias("documents"),
        F.count_distinct("market_day").alias("zone_days"),
        F.count_if("failed").alias("failed_fetches"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("bytes"),
    )
    return agg.select(
        "zone", "month", "documents", "zone_days", (F.col("documents") - F.col("zone_days")).alias("refetches"),
        "failed_fetches", "bytes",
    )


def fetch_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each zone-day that passed: first passing fetch, fetches before it, and its latency."""
    report = documents(spark, base_dir).select("zone", "market_day", "fetched_at", "passed", "window_start")
    first = report.where("passed").groupBy("zone", "market_day").agg(
        F.min("fetched_at").alias("first_pass_at"), F.first("window_start").alias("window_start")
    )
    before = report.select("zone", "market_day", F.col("fetched_at").alias("f")).join(first, ["zone", "market_day"])
    counts = before.groupBy("zone", "market_day").agg(
        F.first("first_pass_at").alias("first_pass_at"),
        F.first("window_start").alias("window_start"),
        F.count_if(F.col("f") < F.col("first_pass_at")).alias("fetches_before_pass"),
    )
    latency = (F.unix_micros("first_pass_at") - F.unix_micros("window_start")) / F.lit(3_600_000_000.0)
    return counts.select("zone", "market_day", "first_pass_at", "fetches_before_pass", latency.alias("latency_hours"))


def off_grid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of complete days that lie off the day's quarter-hour grid, per document."""
    docs = documents(spark, base_dir).where("passed")
    step = F.lit(SLOT_SECONDS * 1_000_000)
    off = F.filter(
        "clipped", lambda r: ((F.unix_micros(r["timestamp"]) - F.unix_micros(F.col("window_start"))) % step) != 0
    )
    counted = docs.select(
        "doc_id", "zone", "market_day", "expected_rows",
        F.size(off).cast("long").alias("off_grid_rows"), "actual_rows",
    ).where("off_grid_rows > 0")
    grid = F.col("actual_rows") - F.col("off_grid_rows")
    return counted.select(
        "doc_id", "zone", "market_day", "off_grid_rows", grid.alias("grid_rows"),
        (F.col("expected_rows") - grid).cast("long").alias("missing_slots"),
    )


def daily_vat_prices_from_documents(
    spark: SparkSession, base_dir: str, vat_percentage: float = DEFAULT_VAT_PERCENTAGE
) -> DataFrame:
    """Each zone's mean consumer price per Helsinki day straight from the landed documents.

    Per zone and market day the latest document with clipped rows is used, complete or not.
    """
    docs = documents(spark, base_dir, distinct=False)
    chosen = choose_latest_per_day(docs, ["clipped"], eligible=F.col("actual_rows") > 0)
    rows = chosen.select("zone", F.explode("clipped").alias("r")).select(
        "zone", F.col("r.timestamp").alias("timestamp"), F.col("r.price_eur_mwh").alias("price_eur_mwh")
    )
    return daily_means(rows, vat_percentage)


def daily_means(rows: DataFrame, vat_percentage: float = DEFAULT_VAT_PERCENTAGE, tz: str = REPORT_TZ) -> DataFrame:
    """Mean cents and VAT cents of ``zone, timestamp, price_eur_mwh`` rows per local day."""
    price = F.col("price_eur_mwh")
    return rows.groupBy("zone", local_day_bucket("timestamp", tz).alias("bucket_day")).agg(
        F.avg(cents(price)).cast("double").alias("avg_price_cent_kwh"),
        F.avg(vat_cents(price, vat_percentage)).cast("double").alias("avg_price_vat_cent_kwh"),
        F.count("*").alias("intervals"),
    )


def document_revision_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price changes between successive passing fetches of the same zone and market day."""
    docs = documents(spark, base_dir).where("passed").select("zone", "market_day", "doc_id", "fetched_at", "clipped")
    order = Window.partitionBy("zone", "market_day").orderBy("fetched_at", "doc_id")
    paired = docs.select(
        "zone", "market_day", "doc_id", "clipped",
        F.lag("doc_id").over(order).alias("previous_doc_id"),
        F.lag("clipped").over(order).alias("previous"),
    ).where("previous_doc_id IS NOT NULL")
    to_map = lambda arr: F.map_from_entries(F.transform(arr, lambda r: F.struct(r["timestamp"], r["price_eur_mwh"])))
    paired = paired.withColumn("_old", to_map(F.col("previous"))).withColumn("_new", to_map(F.col("clipped")))
    changed_or_added = F.transform(
        F.filter("clipped", lambda r: ~F.try_element_at(F.col("_old"), r["timestamp"]).eqNullSafe(r["price_eur_mwh"])),
        lambda r: F.struct(
            r["timestamp"].alias("timestamp"),
            F.try_element_at(F.col("_old"), r["timestamp"]).alias("old_price"),
            r["price_eur_mwh"].alias("new_price"),
        ),
    )
    removed = F.transform(
        F.filter("previous", lambda r: ~F.map_contains_key(F.col("_new"), r["timestamp"])),
        lambda r: F.struct(
            r["timestamp"].alias("timestamp"),
            r["price_eur_mwh"].alias("old_price"),
            F.lit(None).cast(PRICE_TYPE).alias("new_price"),
        ),
    )
    diffs = paired.select(
        "zone", "market_day", "doc_id", "previous_doc_id", F.explode(F.concat(changed_or_added, removed)).alias("d")
    )
    return diffs.select(
        "zone", "market_day", "doc_id", "previous_doc_id",
        F.col("d.timestamp").alias("timestamp"), F.col("d.old_price").alias("old_price"), F.col("d.new_price").alias("new_price"),
    )


def approx_loaded_zone_days(spark: SparkSession, base_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Per month, approximately how many distinct zone-days have a passing document.

    ``approx_count_distinct`` (HyperLogLog++) keeps a fixed-size sketch per month however large
    the landing area grows; the count of passing documents is exact.
    """
    docs = documents(spark, base_dir).where("passed")
    return docs.groupBy(F.trunc("market_day", "month").alias("month")).agg(
        F.approx_count_distinct(F.struct("zone", "market_day"), relative_error).alias("zone_days"),
        F.count("*").alias("passing_documents"),
    )
