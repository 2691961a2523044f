"""Forward stepwise regression of each target on the candidates that best explain it."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import safe_divide, from_matrix, row_norms
from tricurve.models.pursuit import run_greedy_selection
from tricurve.operators.blocks import map_blocks
from tricurve.operators.ranking import top_per_group

# Skip a candidate as collinear if the selected predictors leave less than this fraction of its variance unexplained.
_MIN_RESIDUAL_VARIANCE = 1e-6


def regress_on_candidates(
    targets: DataFrame,
    candidates: DataFrame,
    steps: int,
    max_predictors: int = 3,
    min_gain: float = 0.002,
) -> DataFrame:
    """Fit each target on the candidates over the first ``steps`` steps and return ``estimates`` for the rest.

    Forward selection adds up to ``max_predictors`` candidates to a linear model with an intercept, as long as each
    improves R-squared by more than ``min_gain``. An estimate uses only the candidates' values at the same step.
    It is clipped to the training range, extended by its width on each side, to limit the effect of spikes.
    """

    def fit_predict(y_train: np.ndarray, picked: np.ndarray) -> dict:
        predictors = _standardise(
            picked.reshape(len(y_train), max_predictors, -1), steps
        )
        mean, low, high = (
            agg_func(y_train, axis=1, keepdims=True)
            for agg_func in (np.mean, np.min, np.max)
        )
        weights = (y_train - mean)[:, None] @ np.linalg.pinv(predictors[..., :steps])
        estimates = mean + (weights @ predictors[..., steps:])[:, 0]
        return {
            "estimates": from_matrix(
                estimates.clip(low - (high - low), high + (high - low))
            )
        }

    states = run_greedy_selection(
        targets,
        candidates,
        partial(_variance_explained, steps),
        max_predictors,
        min_gain,
    )
    final_states = top_per_group(states, ["key"], [F.size("picks").desc()], 1)
    padded_vectors_expr = f"concat(picked, array_repeat(0D, {max_predictors} * size(vec) - size(picked))) AS picked"
    model_inputs = final_states.selectExpr(
        "key", "vec", f"slice(vec, 1, {steps}) AS known", padded_vectors_expr
    )
    return map_blocks(
        model_inputs, ["known", "picked"], fit_predict, "estimates array<double>"
    )


def _variance_explained(
    steps: int, targets: np.ndarray, picked: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each target's R-squared over the first ``steps`` steps with each candidate added to its predictors."""
    targets, picked, candidates = (
        _standardise(curves[..., :steps], steps)
        for curves in (targets, picked, candidates)
    )
    basis = np.linalg.qr(picked.mT).Q.mT
    projections = np.vecdot(basis, targets[:, None])
    residuals = targets - (projections[..., None] * basis).sum(axis=1)
    candidate_residual_var = 1 - sum(
        (direction @ candidates.T) ** 2 for direction in basis.swapaxes(0, 1)
    )
    gain = (residuals @ candidates.T) ** 2 / np.where(
        candidate_residual_var > _MIN_RESIDUAL_VARIANCE, candidate_residual_var, np.nan
    )
    return np.vecdot(projections, projections)[:, None] + np.where(
        gain > 0, gain, np.nan
    )


def _standardise(curves: np.ndarray, steps: int) -> np.ndarray:
    """Standardise each curve to mean 0 and norm 1 over its first ``steps`` steps, or to zeros if constant there."""
    curves = curves - curves[..., :1]
    curves -= curves[..., :steps].mean(axis=-1, keepdims=True)
    return np.nan_to_num(
        safe_divide(curves, row_norms(curves[..., :steps])[..., None]), copy=False
    )
