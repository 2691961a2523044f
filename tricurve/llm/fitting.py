"""L-BFGS optimiser for training the random-field models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10
_TOLERANCE = 1e-6


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton direction by two-loop recursion over the latest (step, gradient delta) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Return the minimiser of a convex function using L-BFGS. ``loss_fn`` returns the loss and its gradient."""
    x, (loss, gradient), history = x0, loss_fn(x0), deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = _descent_direction(gradient, history)
        new_loss, new_gradient = loss_fn(x + step)
        while not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 2
            if not np.linalg.norm(step) > _MIN_STEP_SIZE:
                return x
            new_loss, new_gradient = loss_fn(x + step)
        if loss - new_loss <= _TOLERANCE * max(abs(loss), 1.0):
            return x + step
        history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the sigmoid function."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
