"""The price service as a Spark data source: ``spark.read.format("market_documents")``.

    spark.dataSource.register(MarketDocumentSource)
    spark.read.format("market_documents").options(
        url="https://...", token_variable="PRICE_TOKEN", zones="zone-a,zone-b", first_day="2026-01-01", last_day="2026-01-31"
    ).load()

Each zone and market day is one request, and ``batch`` requests are one partition, so Spark spreads the
calls and repeats only a lost partition's. A request that fails gives a row with its ``error``. Rows are
those of the landing area; land them once, as a second read calls the service again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions.timezones import MARKET_TZ
from .fetch import FileTransport, HttpTransport, fetch_one
from .tables import MARKET_DOCUMENTS

#: Requests of one partition, unless the option ``batch`` says otherwise.
BATCH = 20


class Requests(InputPartition):
    """Zones and market days that one task fetches."""

    def __init__(self, days: list[tuple[str, date]]):
        super().__init__(days)


def request_bound(day: date) -> str:
    """The Brussels midnight that starts ``day``, as the service writes instants."""
    midnight = datetime.combine(day, time(), ZoneInfo(MARKET_TZ))
    return midnight.astimezone(timezone.utc).strftime("%Y%m%d%H%M")


class MarketDocumentReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        missing = [x for x in ("zones", "first_day", "last_day") if not options.get(x)]
        if missing or not (options.get("url") or options.get("folder")):
            raise ValueError(f"market_documents needs the options {', '.join(missing) or 'url or folder'}")

    def partitions(self) -> list[Requests]:
        first, last = (date.fromisoformat(self.options[x]) for x in ("first_day", "last_day"))
        days = [first + timedelta(n) for n in range((last - first).days + 1)]
        wanted = [(zone.strip(), day) for day in days for zone in self.options["zones"].split(",")]
        batch = int(self.options.get("batch", BATCH))
        return [Requests(wanted[at : at + batch]) for at in range(0, len(wanted), batch)]

    def read(self, partition: Requests) -> Iterator[tuple]:
        if self.options.get("folder"):
            transport = FileTransport(self.options["folder"])
        else:
            # The token is read where it is used, so that no plan or log holds it.
            transport = HttpTransport(self.options["url"], os.environ.get(self.options.get("token_variable", ""), ""))
        retries = int(self.options.get("retries", 0))
        for zone, day in partition.value:
            xml, error = fetch_one(transport, zone, request_bound(day), request_bound(day + timedelta(1)), retries)
            at = datetime.now(timezone.utc)
            digest = hashlib.blake2b(f"{zone} {day} {at.isoformat()}".encode(), digest_size=8).digest()
            yield int.from_bytes(digest) >> 1, zone, day, at, xml, error


class MarketDocumentSource(DataSource):
    """Day-ahead documents of ``zones`` from ``first_day`` to ``last_day``, from the service at ``url`` or from
    responses saved in ``folder`` (see ``FileTransport``)."""

    @classmethod
    def name(cls) -> str:
        return "market_documents"

    def schema(self) -> str:
        return MARKET_DOCUMENTS

    def reader(self, schema) -> MarketDocumentReader:
        return MarketDocumentReader(self.options)
