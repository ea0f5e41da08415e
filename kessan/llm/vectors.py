"""Usable rows of a table of vectors, and their Arrow columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector holds finite components only and has the table's most common length.

    Null vectors, null or non-finite components and empty vectors are left out, and so are vectors
    of another length, as no distance to the rest exists. Of equally common lengths the longest counts.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = table.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0))
    lengths = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(column) == (lengths["n"] if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists without nulls, as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
