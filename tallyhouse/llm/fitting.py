"""Utilities for fitting small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.expressions import uniform_hash

_MAX_STEPS = 1000
_LBFGS_HISTORY_SIZE = 8
# Parameters are exponentiated, so a larger trial step could overflow.
_MAX_STEP_SIZE = 2.0


def bounded_sample(df: DataFrame, size: int, *key: Column | str) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``key``, filtering out most rows during the scan."""
    sample_hash = uniform_hash(*key)
    return (
        df.filter(sample_hash * df.count() < 1.5 * size + 20)
        .orderBy(sample_hash)
        .limit(size)
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]
    values: np.ndarray | float = 1.0

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        terms = column_weights[self.columns] * self.values
        return np.bincount(self.rows, terms, self.shape[0]).astype(float)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Multiply a vector by the matrix."""
        terms = row_weights[self.rows] * self.values
        return np.bincount(self.columns, terms, self.shape[1]).astype(float)

    def without_empty_columns(self) -> tuple[np.ndarray, SparseMatrix]:
        """Return the indices of non-empty columns and the matrix restricted to those columns."""
        used_columns, columns = np.unique(self.columns, return_inverse=True)
        return used_columns, SparseMatrix(
            self.rows, columns, (self.shape[0], len(used_columns)), self.values
        )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS, starting at zero. Raise if it does not converge.

    ``objective`` returns the loss and gradient, and ``hessian_diag`` approximates the diagonal of
    the Hessian. Convergence is reached when a step's relative improvement is at most ``tolerance``.
    """
    params = np.zeros(len(hessian_diag))
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(_MAX_STEPS):
        step = -_newton_step(gradient, hessian_diag, history)
        step /= max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            step, gradient
        ):
            step /= 2
        if loss - trial[0] <= tolerance * abs(loss):
            return params + step
        grad_delta = trial[1] - gradient
        history.append((step, grad_delta, _dot(step, grad_delta)))
        params, (loss, gradient) = params + step, trial
    raise RuntimeError(f"the fit didn't converge in {_MAX_STEPS} steps")


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without using BLAS threads, which would compete with Spark's."""
    return float(np.einsum("i,i", a, b))


def _newton_step(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    direction /= hessian_diag
    if history:
        _, grad_delta, curvature = history[-1]
        direction *= curvature / _dot(grad_delta, grad_delta / hessian_diag)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step
    return direction
