"""Readers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector array<double>)`` of the rows whose vector is not null or empty and has finite components only."""
    value = F.col("vector")
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                   .where((F.size(value) > 0) & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows; all have ``size`` components."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
