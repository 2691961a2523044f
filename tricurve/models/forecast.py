"""Forecast daily counts with a global model shared by all series.

Counts are modelled as ln(1 + count). Each series is summarised by its weekly seasonality and its level over several
trailing windows, all computed as medians for robustness to spikes. For each day of the horizon, the feature weights
are fitted by ridge regression over all series and rolling forecast origins.
"""

import numpy as np
from pyspark.sql import DataFrame

from tricurve.functions.matrices import from_matrix
from tricurve.operators.blocks import map_blocks, sum_blocks
from tricurve.runtime import checkpoint

_DAYS_PER_WEEK = 7
_SEASONALITY_WEEKS = 26
_LEVEL_WINDOWS = (1, 3, 28, 91, 182)
_NUM_FEATURES = len(_LEVEL_WINDOWS) + 1

_TRAINING_STRIDE_DAYS = 23
_MAX_LOG_CHANGE = 1.0
_RIDGE_PENALTY = 1.0


def _log_transform(counts: np.ndarray) -> np.ndarray:
    return np.log1p(np.maximum(counts, 0))


def _build_baseline_and_features(
    history: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a baseline forecast (last week's level plus weekly seasonality) and the features used to correct it."""
    weeks = min(_SEASONALITY_WEEKS, history.shape[1] // _DAYS_PER_WEEK)
    by_week = history[:, -weeks * _DAYS_PER_WEEK :].reshape(
        len(history), weeks, _DAYS_PER_WEEK
    )
    seasonality = np.median(by_week - by_week.mean(axis=2, keepdims=True), axis=1)
    deseasonalised = (by_week - seasonality[:, None]).reshape(len(history), -1)
    level = np.median(deseasonalised[:, -_DAYS_PER_WEEK:], axis=1, keepdims=True)
    levels = np.column_stack(
        [np.median(deseasonalised[:, -window:], axis=1) for window in _LEVEL_WINDOWS]
    )
    features = np.column_stack(
        [(levels - level).clip(-_MAX_LOG_CHANGE, _MAX_LOG_CHANGE), level > 0]
    )
    return level + seasonality[:, np.arange(horizon) % _DAYS_PER_WEEK], features


def forecast_counts(vectors: DataFrame, horizon: int) -> DataFrame:
    """Replace ``vec`` (at least a week of daily counts) with a ``forecast`` for the next ``horizon`` days.

    Other columns are passed through without being read.
    """

    def build_normal_equations(block: np.ndarray) -> np.ndarray:
        history = _log_transform(block)
        total = np.zeros((_NUM_FEATURES, _NUM_FEATURES + horizon))
        for origin in range(
            history.shape[1] - horizon, _DAYS_PER_WEEK, -_TRAINING_STRIDE_DAYS
        ):
            baseline, features = _build_baseline_and_features(
                history[:, :origin], horizon
            )
            residuals = (history[:, origin : origin + horizon] - baseline).clip(
                -_MAX_LOG_CHANGE, _MAX_LOG_CHANGE
            )
            total += features.T @ np.column_stack([features, residuals])
        return total

    vectors = checkpoint(vectors)
    sums = sum_blocks(
        vectors, build_normal_equations, (_NUM_FEATURES, _NUM_FEATURES + horizon)
    )
    weights = np.linalg.solve(
        sums[:, :_NUM_FEATURES] + _RIDGE_PENALTY * np.eye(_NUM_FEATURES),
        sums[:, _NUM_FEATURES:],
    )

    def forecast(block: np.ndarray) -> dict:
        baseline, features = _build_baseline_and_features(
            _log_transform(block), horizon
        )
        return {
            "forecast": from_matrix(
                np.expm1(np.maximum(baseline + features @ weights, 0))
            )
        }

    return map_blocks(vectors, ["vec"], forecast, "forecast array<double>")
