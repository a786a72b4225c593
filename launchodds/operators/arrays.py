"""Vectorized conversion between batches of equal-length Arrow lists and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. The input must not be empty."""
    return pc.list_flatten(arrays).to_numpy().reshape(len(arrays), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
