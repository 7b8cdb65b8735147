"""Integer vectors made from embeddings, for results that are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(rows: DataFrame, vector: str, scale: int, shift: int = 0) -> DataFrame:
    """(vec_id, vector) with each entry c as the long floor(scale * c) + shift.

    Rows whose vector is null or empty, or holds a null, NaN or infinite entry, are left out.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    entries = F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double")) + F.lit(shift))
    return rows.where((F.size(vector) > 0) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("vector"))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column as one row for each list; vectors of another length than the first raise ValueError."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes != sizes[0]).any():
        raise ValueError("vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
