"""The price table by name in Spark's catalog, for SQL users and scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables


def create_price_table(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Create the price table ``name`` if it is absent, and return the folder that holds its months.

    An existing table keeps its rows and its folder. A new one takes ``folder``, by default one of its own
    name in the session's warehouse; months that are there already belong to it.
    """
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
    escaped = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted} ({tables.ELECTRICITY_PRICES}) USING parquet "
        f"PARTITIONED BY (market_month) LOCATION '{escaped}'"
    )
    facts = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted}").collect()}
    return facts["Location"].rstrip("/")


def read_price_table(spark: SparkSession, name: str) -> DataFrame:
    """The table ``name`` with all months that loads have written to its folder."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
