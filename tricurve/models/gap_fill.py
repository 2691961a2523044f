"""Impute single-step gaps using the movement of all other series at the same time step.

A value's *residual* is its relative deviation from the mean of its two neighbours. The *common factor* at a step is
the mean residual across series, such as a market-wide move, and each series has its own sensitivity (beta) to it.
A missing value is imputed as the mean of its neighbours, adjusted by the common factor times beta.
"""

import numpy as np
from pyspark.sql import DataFrame

from tricurve.functions.matrices import safe_divide, from_matrix
from tricurve.operators.blocks import map_blocks, sum_blocks
from tricurve.runtime import checkpoint

# Clip residuals so that a stock split or data entry error is not treated as a market move.
_MAX_RESIDUAL = 0.05


def _compute_midpoints(block: np.ndarray) -> np.ndarray:
    padded = np.pad(block, ((0, 0), (1, 1)), constant_values=np.nan)
    return (padded[:, :-2] + padded[:, 2:]) / 2


def _compute_residuals(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipped residuals (0 where a value or its neighbour is missing) and a validity mask."""
    residuals = (safe_divide(block, _compute_midpoints(block)) - 1).clip(
        -_MAX_RESIDUAL, _MAX_RESIDUAL
    )
    return np.nan_to_num(residuals), ~np.isnan(residuals)


def fill_from_peers(vectors: DataFrame, length: int) -> DataFrame:
    """Impute nulls in ``vec`` that have two non-null neighbours. Other columns pass through without being read."""
    vectors = checkpoint(vectors)
    total, count = sum_blocks(
        vectors, lambda block: np.sum(_compute_residuals(block), axis=1), (2, length)
    )

    def impute(block: np.ndarray) -> dict:
        residuals, is_valid = _compute_residuals(block)
        factor = np.nan_to_num(safe_divide(total - residuals, count - is_valid))
        beta = np.nan_to_num(
            safe_divide(
                np.vecdot(residuals, factor), np.vecdot(factor * is_valid, factor)
            )
        )
        expected = (beta[:, None] * factor).clip(-_MAX_RESIDUAL, _MAX_RESIDUAL)
        return {
            "vec": from_matrix(
                np.where(
                    np.isnan(block), _compute_midpoints(block) * (1 + expected), block
                )
            )
        }

    return map_blocks(vectors, ["vec"], impute, "vec array<double>")
