"""NumPy matrix helpers for use inside tasks, including conversion to and from Arrow columns of equal-length lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of an integer matrix and the inverse indices that reconstruct it."""
    column_bytes = (
        np.ascontiguousarray(matrix.T).view(f"V{len(matrix) * matrix.itemsize}").ravel()
    )
    _, first_indices, inverse_indices = np.unique(
        column_bytes, return_index=True, return_inverse=True
    )
    return matrix.take(first_indices, axis=1), inverse_indices


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert a `levels x rows` score matrix to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
