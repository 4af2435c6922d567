"""Train a small linear classifier within a single task, so that Spark can train many in parallel."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Maps signed margins to per-example losses and their derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared SVM hinge loss and its derivative. Squaring makes the loss differentiable everywhere."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge


def compute_margins(
    features: SparseMatrix | np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the margin of each example. The last weight is the intercept."""
    return features.dot(weights[:-1]) + weights[-1]


def fit(
    features: SparseMatrix | np.ndarray,
    labels: np.ndarray,
    loss_fn: Loss,
    l2_penalty: float,
) -> np.ndarray:
    """Use L-BFGS to find the weights that minimize the total loss plus ``l2_penalty / 2`` times their squared norm.

    ``labels`` is 1 or -1 for each example, or 0 to exclude it. L2 regularization makes the problem strictly convex,
    so the optimizer always converges. It stops once the relative improvement in the objective is within tolerance.
    """

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses, derivatives = loss_fn(labels * compute_margins(features, weights))
        margin_grads = labels * derivatives
        gradient = (
            np.append(features.transpose().dot(margin_grads), margin_grads.sum())
            + l2_penalty * weights
        )
        return losses @ np.abs(labels) + l2_penalty / 2 * weights @ weights, gradient

    weights = np.zeros(features.shape[1] + 1)
    value, gradient = evaluate_objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := evaluate_objective(weights + step))[
            0
        ] > value + 1e-4 * gradient @ step:
            step /= 2
        if value - trial[0] <= _TOLERANCE * value:
            return weights + step
        history.append((step, trial[1] - gradient))
        weights, (value, gradient) = weights + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal, 1980) over the history of (step, gradient delta) pairs."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
