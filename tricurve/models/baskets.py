"""Generalise pair matching to baskets of candidates whose mean is similar to a target."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import safe_divide, row_cosines, normalise_rows
from tricurve.models.pursuit import run_greedy_selection
from tricurve.operators.vectors import filter_nonzero_vectors
from tricurve.search.scoring import CANCELLATION_THRESHOLD


def greedy_baskets(
    targets: DataFrame, candidates: DataFrame, max_size: int, min_gain: float = 1e-6
) -> DataFrame:
    """Build a basket per target, greedily adding candidates to maximise the target's cosine with the basket mean.

    Returns one ``(target, size, key, score)`` row per added candidate. Zero vectors are excluded.
    """
    states = run_greedy_selection(
        filter_nonzero_vectors(targets),
        filter_nonzero_vectors(candidates),
        _cosine_of_mean,
        max_size,
        min_gain,
        _add_to_basket_sum,
    )
    nonempty = states.filter("size(picks) > 0")
    return nonempty.selectExpr(
        "key AS target", "size(picks) AS size", "element_at(picks, -1) AS key", "score"
    )


def _add_to_basket_sum(total: Column, vec: Column) -> Column:
    """Add ``vec`` to the basket's running sum, which starts as an empty array. Scoring needs only this sum."""
    return F.zip_with(total, vec, lambda acc, value: F.coalesce(acc + value, value))


def _cosine_of_mean(
    targets: np.ndarray, picked: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute (x.s + x.c) / |s + c| for each normalised target x with basket sum s, and each candidate c."""
    targets = normalise_rows(targets)
    sums = picked.sum(axis=1)
    sum_of_squares = np.vecdot(sums, sums)[:, None] + np.vecdot(candidates, candidates)
    squared_norms = sum_of_squares + 2 * sums @ candidates.T
    scores = safe_divide(
        np.vecdot(targets, sums)[:, None] + targets @ candidates.T,
        np.sqrt(np.abs(squared_norms)),
    )

    has_cancellation = squared_norms < CANCELLATION_THRESHOLD * sum_of_squares
    for row in np.flatnonzero(has_cancellation.any(axis=1)):
        scores[row, has_cancellation[row]] = row_cosines(
            targets[row], sums[row] + candidates[has_cancellation[row]]
        )
    return scores
