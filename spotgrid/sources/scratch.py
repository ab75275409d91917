"""Folders for intermediate tables, in storage that the driver and every executor share."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="spotgrid-")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine may leave the setting out and gets a temporary folder; on a cluster
    a machine-local folder would lose data, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if context.master.startswith("local") and not context.master.startswith("local-cluster"):
        return _local_root()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path; Spark removes the folder when its driver ends."""
    folder = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    files, path = file_system(spark, folder)
    files.deleteOnExit(path)
    return folder


def file_system(spark: SparkSession, folder: str):
    """The file system that holds ``folder``, and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def read_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The Parquet files of ``folder``; no rows if nothing has been written there yet."""
    files, path = file_system(spark, folder)
    if not files.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet in the shared folder and read back.

    Later steps start from the files, so a lost executor never repeats the work before them.
    """
    spark = rows.sparkSession
    folder = scratch_dir(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextlib.contextmanager
def staged(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """``rows`` stored as by ``stored`` while a ``with`` block runs; the folder goes after it."""
    spark = rows.sparkSession
    folder = scratch_dir(spark, name)
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        files, path = file_system(spark, folder)
        files.delete(path, True)
