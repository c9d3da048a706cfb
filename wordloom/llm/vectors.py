"""Stored vectors as clean rows and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """(id, vector array<double>, others...) with one row for each id.

    Rows are left out if the id or vector is null, or the vector is empty or
    holds a null or a non-finite component.  Of several rows with one id the
    smallest vector counts.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others)
    rows = rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & fine)
    least = F.min(F.struct("vector", *others)).alias("row")
    return rows.groupBy("id").agg(least).select("id", "row.*")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long lists as a float64 matrix."""
    flat = np.concatenate([np.asarray(chunk.flatten(), np.float64) for chunk in column.chunks] or [np.zeros(0)])
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))
