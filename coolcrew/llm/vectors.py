"""Rows of vectors that whole-table operators can take as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``vector``, the embedding as doubles.

    Rows whose embedding is null, empty or holds null or non-finite components are left out, and so are
    vectors whose length isn't the most common one, as no matrix holds them beside the others.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    found = rows.filter(F.size("embedding") > 0).filter(finite)
    usual = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("embedding") == (usual.n if usual else 0)).select(*keep, F.col("embedding").cast("array<double>").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))
