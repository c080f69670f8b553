"""Columns of embedding vectors, and their values as arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    def odd(entry: Column) -> Column:
        value = entry.cast("double")
        return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))
    return F.coalesce(~F.exists(vector, odd), F.lit(False))


def usual_length(saved: DataFrame, vector: str) -> int:
    """The length that most vectors of a saved table have, the greater one of equals; 0 for
    an empty table."""
    lengths = saved.groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def block(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [p.flatten().to_numpy(zero_copy_only=False) for p in parts]
    return np.concatenate(flat).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
