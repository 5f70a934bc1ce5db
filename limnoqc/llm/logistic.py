"""Ridge logistic regression on a bounded sample with a few dense and many sparse features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from limnoqc.llm.words import run_offsets


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class DesignMatrix:
    """A feature matrix with `dense` columns followed by `sparse_width` sparse columns.

    `columns` and `values` store the sparse entries in row-major order, and `lengths` holds the
    number of entries per row.
    """

    dense: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    sparse_width: int

    @classmethod
    def of(cls, dense: np.ndarray) -> DesignMatrix:
        """Create a matrix with no sparse columns."""
        return cls(dense, np.zeros(len(dense), int), np.zeros(0, int), np.zeros(0), 0)

    @property
    def dense_width(self) -> int:
        return self.dense.shape[1]

    @property
    def width(self) -> int:
        return self.dense_width + self.sparse_width

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the coefficients."""
        dense_coefs, sparse_coefs = np.split(coefficients, [self.dense_width])
        sums = self.dense @ dense_coefs
        has_entries = self.lengths > 0
        products = self.values * sparse_coefs[self.columns]
        sums[has_entries] += np.add.reduceat(
            products, run_offsets(self.lengths)[has_entries]
        )
        return sums

    def sparse_totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each sparse column, given one weight per row."""
        weighted = self.values * np.repeat(weights, self.lengths)
        return np.bincount(self.columns, weighted, self.sparse_width)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of every column, given one weight per row."""
        return np.r_[weights @ self.dense, self.sparse_totals(weights)]

    def rows(self, row_mask: np.ndarray) -> DesignMatrix:
        """Select the rows where `row_mask` is true."""
        entry_mask = np.repeat(row_mask, self.lengths)
        sparse = (
            self.lengths[row_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
        )
        return DesignMatrix(self.dense[row_mask], *sparse, self.sparse_width)

    def compacted(self) -> tuple[DesignMatrix, np.ndarray]:
        """Return the matrix without empty sparse columns, and each column's original index."""
        is_used = np.bincount(self.columns, minlength=self.sparse_width) > 0
        reindexed = (np.cumsum(is_used) - 1)[self.columns]
        original_indices = np.flatnonzero(
            np.r_[np.ones(self.dense_width, bool), is_used]
        )
        return (
            replace(self, columns=reindexed, sparse_width=int(is_used.sum())),
            original_indices,
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve `matvec(x) = rhs`, stopping once the preconditioned residual norm drops tenfold."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = precondition(rhs)
    error = initial_error = residual @ direction
    while error > initial_error / 100:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        prev_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / prev_error * direction
    return solution


def _newton_step(
    design: DesignMatrix,
    curvature: np.ndarray,
    penalties: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient without forming the full Hessian.

    The dense columns are strongly correlated, so the preconditioner inverts their block exactly.
    Low-curvature rows contribute only to the gradient, which can change the optimization path but
    not the optimum.
    """
    is_active = curvature > curvature.mean() / 20
    design, curvature = design.rows(is_active), curvature[is_active]
    n_dense = design.dense_width
    inverse = np.linalg.inv(
        design.dense.T * curvature @ design.dense + np.diag(penalties[:n_dense])
    )
    squared_design = replace(design, values=design.values**2)
    diagonal = squared_design.sparse_totals(curvature) + penalties[n_dense:]
    return _solve_conjugate_gradient(
        lambda vector: design.totals(curvature * design.margins(vector))
        + penalties * vector,
        lambda vector: np.r_[inverse @ vector[:n_dense], vector[n_dense:] / diagonal],
        gradient,
    )


def fit_logistic(
    design: DesignMatrix,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float | np.ndarray,
    initial_coefs: np.ndarray,
) -> np.ndarray:
    """Fit the coefficients with damped Newton steps until the expected improvement is negligible.

    Args:
        penalty: Positive ridge penalty, either a scalar or one value per column.
    """
    penalties = np.broadcast_to(penalty, design.width)

    def compute_loss(coefficients: np.ndarray, margins: np.ndarray) -> float:
        log_losses = np.logaddexp(0, margins) - targets * margins
        return weights @ log_losses + penalties @ coefficients**2 / 2

    coefs, margins = initial_coefs, design.margins(initial_coefs)
    while True:
        probs = sigmoid(margins)
        gradient = design.totals(weights * (probs - targets)) + penalties * coefs
        step = _newton_step(design, weights * probs * (1 - probs), penalties, gradient)
        if gradient @ step < 1e-4:
            return coefs - step
        loss = compute_loss(coefs, margins)
        margin_step = design.margins(step)
        while (
            compute_loss(coefs - step, margins - margin_step)
            > loss - gradient @ step / 4
        ):
            step, margin_step = step / 2, margin_step / 2
        coefs, margins = coefs - step, margins - margin_step
