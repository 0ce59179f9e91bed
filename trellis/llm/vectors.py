"""Helpers for operators on tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components are held to this size, so that sums of products stay within 64 bits.
MOST = 1 << 40


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def scaled(vector: str, factor: int, most: int = MOST) -> Column:
    """``floor(factor * x)`` of each component as a 64-bit integer, held to +-``most``."""
    product = lambda x: F.least(F.greatest(F.floor(x.cast("double") * factor), F.lit(-most)), F.lit(most))
    return F.transform(F.col(vector), lambda x: product(x).cast("long"))


def dimensions(rows: DataFrame, vector: str) -> int:
    """Components of the longest vector; 0 for an empty table."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` columns; zeros fill up shorter lists."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def matrices(batches: Iterator[pa.RecordBatch], column: str, width: int,
             rows: int = 1 << 14) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch, cut to at most ``rows`` rows, with its vectors as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            piece = batch.slice(at, rows)
            yield piece, matrix(piece.column(column), width)
