"""Logistic regression on a bounded set of sparse examples."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS. ``objective`` must return its value and gradient."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = _compute_lbfgs_direction(gradient, history)
        while (expected_decrease := -gradient @ step) > _TOLERANCE * (1 + value):
            new_value, new_gradient = objective(params + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def fit_logistic(
    example: np.ndarray,
    feature: np.ndarray,
    targets: np.ndarray,
    scales: np.ndarray,
    penalty: float,
    importance: np.ndarray | float = 1.0,
    offsets: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return each feature's log-odds contribution and the intercept.

    ``example`` and ``feature`` are the row and column indices of a sparse (COO) matrix with the values
    ``scales[feature]``. ``targets`` are probabilities. ``offsets`` are fixed baseline log odds added to the logits.
    """
    # A small penalty keeps the intercept finite when all targets belong to one class.
    penalties = np.append(np.full(len(scales), penalty), min(penalty, 1e-3))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            offsets
            + params[-1]
            + np.bincount(example, (params[:-1] * scales)[feature], len(targets))
        )
        errors = importance * (sigmoid(logits) - targets)
        loss = (
            np.sum(importance * (np.logaddexp(0, logits) - targets * logits))
            + penalties @ params**2 / 2
        )
        gradient = np.append(
            np.bincount(feature, errors[example], len(scales)) * scales, errors.sum()
        )
        return loss, gradient + penalties * params

    fitted_params = _minimise(objective, np.zeros(len(scales) + 1))
    return fitted_params[:-1] * scales, float(fitted_params[-1])
