"""Diagnostics for selected triples, on DataFrames with ``target_vec`` and ``combined`` curve columns.

Rows are processed independently, so no shuffle is needed. All other columns are passed through.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import (
    from_matrix,
    nan_to_null,
    to_ranking_scores,
    row_cosines,
    normalise_rows,
)
from tricurve.operators.blocks import map_blocks

_CURVE_COLUMNS = ("target_vec", "combined")


def compute_rolling_scores(curves: DataFrame, window: int, stride: int) -> DataFrame:
    """Compute the ``score`` over the ``window`` steps ending at ``end_step``, every ``stride`` steps.

    The score is null if either curve is zero in the window. Each window is summed independently because, with
    running sums, one very large value would reduce the precision of all later windows.
    """

    def score_windows(target: np.ndarray, combined: np.ndarray) -> dict:
        windows = (
            sliding_window_view(curve, window, axis=1)[:, ::stride]
            for curve in (target, combined)
        )
        return {"scores": from_matrix(row_cosines(*windows))}

    scored = map_blocks(curves, _CURVE_COLUMNS, score_windows, "scores array<double>")
    scored = scored.selectExpr("*", "posexplode(scores) AS (i, score)")
    return scored.withColumn("end_step", F.col("i") * stride + window).drop(
        "scores", "i"
    )


def best_lag(curves: DataFrame, max_lag: int) -> DataFrame:
    """Find the ``lag`` that maximises the ``score`` over the curves' overlapping steps.

    At a positive lag the combined curve leads. Ties go to the lag nearest zero, then to the positive one. Rows
    with no valid score at any lag are dropped.
    """
    lags = np.array(
        sorted(range(-max_lag, max_lag + 1), key=lambda lag: (abs(lag), -lag)), np.int32
    )

    def find_best_lag(target: np.ndarray, combined: np.ndarray) -> dict:
        def slice_overlap(curve: np.ndarray, lag: int) -> np.ndarray:
            return curve[:, lag:] if lag >= 0 else curve[:, :lag]

        scores = np.column_stack(
            [
                row_cosines(slice_overlap(target, lag), slice_overlap(combined, -lag))
                for lag in lags
            ]
        )
        best_idx = to_ranking_scores(scores).argmax(axis=1)
        return {
            "lag": lags[best_idx],
            "score": nan_to_null(scores[np.arange(len(best_idx)), best_idx]),
        }

    return map_blocks(
        curves, _CURVE_COLUMNS, find_best_lag, "lag int, score double"
    ).filter("score IS NOT NULL")


def run_rotation_test(curves: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Test each ``score`` against every circular shift of the combined curve, which preserves shape but not timing.

    ``n_as_good`` counts the shifts that score at least as high, and ``p_value`` is their fraction, including the
    unshifted curve. All shifts are scored at once using the FFT. Rows with a zero curve are dropped.
    """

    def compute_p_values(target: np.ndarray, combined: np.ndarray) -> dict:
        target, combined, length = (
            normalise_rows(target),
            normalise_rows(combined),
            target.shape[1],
        )
        score = np.vecdot(target, combined)
        shifted_scores = np.fft.irfft(
            np.fft.rfft(target) * np.fft.rfft(combined).conj(), length
        )[:, 1:]
        n_as_good = (shifted_scores >= score[:, None] - tolerance).sum(
            axis=1, dtype=np.int32
        )
        return {
            "score": nan_to_null(score),
            "n_as_good": n_as_good,
            "p_value": (n_as_good + 1) / length,
        }

    results = map_blocks(
        curves,
        _CURVE_COLUMNS,
        compute_p_values,
        "score double, n_as_good int, p_value double",
    )
    return results.filter("score IS NOT NULL")
