"""Cumulative-link ordinal regression on sparse rows: ``P(grade > k) = sigmoid(weights . x - thresholds[k])``."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from volgauge.llm.boosting import sigmoid

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format with ``height`` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of columns selected by ``column_mask``."""
        mask = column_mask[self.columns]
        return SparseRows(
            self.rows[mask],
            (column_mask.cumsum() - 1)[self.columns[mask]],
            self.values[mask],
            self.height,
        )


def exceedance_probabilities(margins: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each row and threshold ``k``. Each row sums to its expected grade."""
    return sigmoid(margins[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    scales: np.ndarray,
    penalty: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds that maximise log-likelihood minus ``penalty / 2 * |weights / scales|^2``.

    ``grades`` must contain every value from 0 to its maximum. Threshold gaps are fitted in log space to keep the
    thresholds ordered.
    """
    n_thresholds = grades.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            params[n_thresholds:] * scales,
            np.append(params[0], np.exp(params[1:n_thresholds])).cumsum(),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        margins = features.times(weights)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper_dist = bounds[grades + 1] - margins
        lower_dist = margins - bounds[grades]
        gaps = np.diff(bounds)[grades]
        losses = (
            np.logaddexp(0, -upper_dist)
            + np.logaddexp(0, -lower_dist)
            - np.log(-np.expm1(-gaps))
        )
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        grad_upper = -sigmoid(-upper_dist) - gap_term
        grad_lower = sigmoid(-lower_dist) + gap_term
        grad_bounds = np.bincount(
            grades + 1, grad_upper, n_thresholds + 2
        ) + np.bincount(grades, grad_lower, n_thresholds + 2)
        grad_gaps = grad_bounds[-2:0:-1].cumsum()[::-1] * np.append(
            1, np.exp(params[1:n_thresholds])
        )
        grad_weights = np.bincount(
            features.columns,
            -(grad_upper + grad_lower)[features.rows] * features.values,
            len(scales),
        )
        loss = (
            losses.sum() + penalty / 2 * params[n_thresholds:] @ params[n_thresholds:]
        )
        return loss, np.concatenate(
            [grad_gaps, grad_weights * scales + penalty * params[n_thresholds:]]
        )

    return unpack(
        _minimise_lbfgs(objective, np.zeros(n_thresholds + len(scales)), max_steps)
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 1e-12:
            history.append((step, grad_diff))
        converged = loss - trial[0] <= 1e-7 * max(loss, 1)
        params, (loss, gradient) = params + step, trial
        if converged:
            break
    return params


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
