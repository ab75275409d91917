"""Column helpers on text that several operators use."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that are sent to every executor at most, about 64 MB.
BROADCAST_ROWS = 2_000_000
TEXTS_AT_ONCE = 500


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``TEXTS_AT_ONCE`` at most, to hold little in memory at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def running(values: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``first`` and what ``step`` makes of the last result and each value in turn: one element more than ``values``.

    Appending copies an array, so results are gathered in blocks; long arrays would else take squared time.
    """
    block = 256
    blocks = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(values), F.lit(block)), lambda at: at < F.size(values)),
        lambda at: F.slice(values, at + 1, F.lit(block)),
    )

    def go_on(done: Column, part: Column) -> Column:
        last = F.element_at(F.element_at(done, -1), -1)
        found = F.aggregate(part, F.array(last), lambda some, value: F.array_append(some, step(F.element_at(some, -1), value)))
        return F.array_append(done, F.slice(found, 2, F.size(part)))

    return F.flatten(F.aggregate(blocks, F.array(F.array(first)), go_on))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Marks a stored table for broadcast after counting that it is small; else Spark shuffles it."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
