"""Corpora as flat files of token ids that training jobs memory-map.

A written corpus is a folder of shards. Each shard has three flat little-endian files: the token
ids (16-bit unsigned if the vocabulary allows it, else 32-bit), 64-bit offsets of its documents
(one more than documents) and the 64-bit document ids. Shards hold documents in ascending id
order. A manifest lists the shards with the number of tokens before each, a prefix sum of the
shards' token counts, so that any document's place in the whole corpus is one addition away.

A task names its files by its attempt and only the manifest says which attempts count. A task
that is repeated after a lost executor, or runs twice, therefore never damages a shard.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import scratch
from .encoder import REMEMBERED, encoder

MANIFEST = "shard int, file string, width int, n_documents long, n_tokens long, first_token long"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _write_shard(folder: str, tokenizer_file: str, end_id: int | None, remembered: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encode = encoder(tokenizer_file, remembered)
        end = b"" if end_id is None else np.array([end_id], encode.dtype).tobytes()
        files, root = fs.FileSystem.from_uri(folder)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        lengths, ids = [np.zeros(1, np.int64)], []
        with files.open_output_stream(f"{root}/{name}.tokens") as out:
            for batch in batches:
                size = []
                for tokens in encode.encode(batch.column("text").to_pylist()):
                    out.write(tokens + end)
                    size.append((len(tokens) + len(end)) // encode.width)
                lengths.append(np.array(size, np.int64))
                ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
        offsets = np.cumsum(np.concatenate(lengths)).astype("<u8")
        for suffix, values in (("offsets", offsets), ("ids", np.concatenate([np.zeros(0, "<i8"), *ids]))):
            with files.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard], pa.int32()),
                "file": [name],
                "width": pa.array([encode.width], pa.int32()),
                "n_documents": [len(offsets) - 1],
                "n_tokens": [int(offsets[-1])],
            }
        )

    return write


#: Written for a document without an id.
NO_ID = -(1 << 63)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    shards: int | None = None,
    remembered: int = REMEMBERED,
) -> None:
    """Encode ``text`` of every document and write the corpus to ``folder``, which must be new.

    ``folder`` is a path or URI that all executors reach. A null text has only the end id; rows
    without an id come first; rows that share an id keep one order, by text. An empty
    table gives an empty corpus. ``shards`` defaults to the session's shuffle partitions. Encoding is
    faster if workers may remember more pieces of text: 100,000 take about 20 MB, twice over.
    """
    spark = documents.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    written = ordered.mapInArrow(
        _write_shard(folder, tokenizer_file, end_id, remembered), MANIFEST.rpartition(",")[0]
    ).collect()  # one row a shard
    first, rows = 0, []
    for row in sorted(written):
        rows.append((*row, first))
        first += row.n_tokens
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")


def _read_shards(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)

        def ranges(name: str, dtype: str) -> Callable[[int, int], np.ndarray]:
            """Reads items from one place to another: mapped if the file is local, else fetched."""
            path, size = f"{root}/{name}", np.dtype(dtype).itemsize
            if isinstance(files, fs.LocalFileSystem):
                whole = np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
                return lambda start, end: whole[start:end]
            source = files.open_input_file(path)
            return lambda start, end: np.frombuffer(source.read_at((end - start) * size, start * size), dtype)

        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens = ranges(f"{row['file']}.tokens", f"<u{row['width']}")
            n = row["n_documents"]
            offsets = ranges(f"{row['file']}.offsets", "<u8")(0, n + 1).astype(np.int64)
            ids = ranges(f"{row['file']}.ids", "<i8")(0, n)
            at = 0
            while at < n:  # about 4 MB of ids at a time
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 20), "right")) - 1)
                data = tokens(offsets[at], offsets[to]).astype("<u4").tobytes()
                cuts = (offsets[at : to + 1] - offsets[at]) * 4
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(ids[at:to], mask=ids[at:to] == NO_ID),
                        "start": offsets[at:to] + row["first_token"],
                        "token_ids": pa.Array.from_buffers(
                            pa.binary(), to - at, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
                        ),
                    }
                )
                at = to

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a written corpus: ``doc_id``, ``start`` (tokens before it in the whole
    corpus) and ``token_ids``, its ids as little-endian unsigned 32-bit integers."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").where("n_documents > 0")
    shards = max(1, manifest.count())
    return manifest.repartition(shards, "shard").mapInArrow(
        _read_shards(folder), "doc_id long, start long, token_ids binary"
    )


def token_file_digest(
    documents: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, remembered: int = REMEMBERED
) -> DataFrame:
    """Write ``documents`` as token files, read them back and return a digest of each document:
    ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` over its ids with the end id."""
    spark = documents.sparkSession
    folder = scratch.scratch_dir(spark, "tokens")
    write_token_files(documents, folder, tokenizer_file or default_tokenizer(), end_id, remembered=remembered)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def token_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place, length and checksum of every document in the corpus's token files."""
    return token_file_digest(spark.read.parquet(f"{base_dir}/documents.parquet"), remembered=600_000)
