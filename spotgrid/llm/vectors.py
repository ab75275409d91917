"""Embedding vectors as matrices inside tasks, and which of them can be used."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not null or empty and has neither null nor non-finite components."""
    vector = F.col(column)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(vector.isNotNull() & (F.size(vector) > 0) & usable)


def of_length(rows: DataFrame, length: int, column: str = "embedding") -> DataFrame:
    return rows.where(F.size(column) == length)


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch, which are all of one length, as the rows of a matrix of doubles."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)
