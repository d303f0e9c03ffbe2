"""Quantise embeddings to integers, so that sums are exact and independent of summation order and hardware."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector and all its components are non-null and finite; otherwise false or null."""
    return F.forall(vector, lambda component: F.abs(component) < float("inf"))


def quantise(vector: Column | str, scale: int) -> Column:
    """Cast each component ``x`` to double and quantise it to the integer ``floor(scale * x)``."""
    return F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )


def to_integer_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector. Raise if a squared distance between rows could overflow."""
    padded = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    matrix = np.asarray(pc.list_flatten(padded).fill_null(0), np.int64).reshape(
        -1, dimensions
    )
    max_abs = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    if dimensions * (2 * max_abs) ** 2 >= 1 << 63:
        raise OverflowError(
            f"a scaled component of {max_abs} is too large for exact 64-bit sums; lower the scale"
        )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
