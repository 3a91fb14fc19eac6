"""Vectors in Spark tables as numbers in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has no null, infinite or undefined component, and as many as the longest vector."""
    whole = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    size = rows.agg(F.coalesce(F.max(F.size(column)), F.lit(0))).first()[0]
    return rows.where((F.size(column) == max(size, 1)) & whole)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
