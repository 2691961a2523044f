"""Executor-side helpers that process a batch of vectors as a NumPy matrix."""

import numpy as np
import pyarrow as pa

from tricurve.functions.scalars import RANK_DECIMALS
from tricurve.functions.vectors import LENGTH_MISMATCH_MESSAGE


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per vector. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    lengths = vectors.value_lengths().unique().to_pylist() or [0]
    if len(lengths) > 1 or None in lengths:
        raise ValueError(LENGTH_MISMATCH_MESSAGE)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), lengths[0])


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row. NaN elements become null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, nan_to_null(matrix.ravel()))


def nan_to_null(values: np.ndarray) -> pa.Array:
    """Convert values to an Arrow array, replacing NaN with null."""
    return pa.array(values, from_pandas=True)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms along the last axis."""
    return np.sqrt(np.vecdot(matrix, matrix))


def safe_divide(values: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Return ``values / divisor``, with NaN where ``divisor`` is zero. NaN means "no score" and fails every threshold."""
    return values / np.where(divisor == 0, np.nan, divisor)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding overflow and underflow in the norm. A zero row becomes NaN."""
    scaled = safe_divide(matrix, np.abs(matrix).max(axis=1, initial=0.0)[:, None])
    scaled /= row_norms(scaled)[:, None]
    return scaled


def row_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute cosine similarities along the last axis, returning NaN for a zero vector."""
    return safe_divide(np.vecdot(a, b), row_norms(a) * row_norms(b))


def to_ranking_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to ranking precision and replace NaN with ``-inf`` so missing scores rank last."""
    return np.nan_to_num(np.round(scores, RANK_DECIMALS), nan=-np.inf)
