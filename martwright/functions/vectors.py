"""Vector column helpers: validation, aggregation and Arrow/NumPy conversion on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

DIMENSION = 384


def vector_validation_error(col_name: str, dimension: int = DIMENSION) -> Column:
    """Return the reason a vector cannot be indexed, or null for ``dimension`` finite values."""
    # array_contains returns null rather than false when the array contains a null element.
    return F.expr(f"""
        CASE
            WHEN `{col_name}` IS NULL THEN 'missing'
            WHEN size(`{col_name}`) <> {dimension} THEN 'wrong_dimension'
            WHEN array_max(`{col_name}`) >= float('inf')
              OR array_min(`{col_name}`) <= float('-inf') THEN 'not_finite'
            WHEN array_contains(`{col_name}`, float('inf')) IS NULL THEN 'null_value'
        END""")


def mean_vector(col_name: str, weight: str | None = None) -> Column:
    """Compute the mean of a group's vectors in double precision. The vectors must be valid."""
    vectors = array_to_vector(F.col(col_name))
    return vector_to_array(Summarizer.mean(vectors, F.col(weight) if weight else None))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of valid vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm and cast to float32. All-zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)
