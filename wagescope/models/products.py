"""Gram matrix computation for sparse feature rows, and solvers for the resulting linear systems.

A row has a value for each numeric feature, but only one active indicator per categorical feature. The number of
products per row is therefore independent of cardinality, and only co-occurring category pairs need a matrix entry.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wagescope.models.design import FeatureLayout, Scaling, safe_reciprocal
from wagescope.runtime.arrays import scatter_add
from wagescope.runtime.blocks import Block

# Tolerances relative to the norm of the right-hand side: for convergence, and for treating a direction as zero.
_SOLVED, _ABSENT = 1e-13, 1e-9
_MAX_STEPS = 5_000


@dataclass(frozen=True)
class SparseDesign:
    """Sparse design matrix of a linear model: the feature slots, scaled per fit, followed by an intercept column.

    ``pairs`` holds the sorted keys ``slot * width + slot`` of the indicator pairs that co-occur in at least one row.
    """

    layout: FeatureLayout
    scaling: Scaling
    pairs: np.ndarray

    @property
    def columns(self) -> int:
        """The number of columns, including the intercept."""
        return self.layout.width + 1

    @property
    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The row and column indices of the values returned by ``products``. Each pair appears at most once."""
        dense_cols = self._dense_columns
        indicator_cols = np.arange(self.layout.numbers, self.layout.width)
        index_parts = [
            dense_cols[np.array(np.triu_indices(len(dense_cols)))],
            [
                dense_cols.repeat(len(indicator_cols)),
                np.tile(indicator_cols, len(dense_cols)),
            ],
            [indicator_cols, indicator_cols],
            np.divmod(self.pairs, self.layout.width),
        ]
        row_idx, col_idx = np.hstack(index_parts)
        return row_idx, col_idx

    def prepare(self, block: Block) -> Block:
        """Replace ``features`` with numeric values, indicator slots and pair indices, using -1 for missing indices."""
        numeric, codes = np.split(block.pop("features"), [self.layout.numbers], axis=1)
        slots = np.where(
            codes < 0, -1, codes + self.layout.first_slots[self.layout.numbers :]
        ).astype(np.int64)
        left, right = (slots[:, idx] for idx in np.triu_indices(slots.shape[1], 1))
        pairs = np.where(
            np.minimum(left, right) < 0,
            -1,
            np.searchsorted(self.pairs, left * self.layout.width + right),
        )
        return {**block, "numbers": numeric, "slots": slots, "pairs": pairs}

    def rows_by_fit(self, block: Block) -> Iterator[Block]:
        """Yield each fit's training rows from a prepared block, with the z-scores and intercept in ``dense``."""
        for mask, shift, factor in zip(
            block["trains"].T,
            *(part[:, : self.layout.numbers] for part in self.scaling),
        ):
            z_scores = (block["numbers"][mask] - shift) * factor
            dense = np.column_stack([z_scores, np.ones(len(z_scores))])
            yield {
                "dense": dense,
                **{name: block[name][mask] for name in ("label", "slots", "pairs")},
            }

    def combine(self, rows: Block, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, where ``X`` is the design matrix of ``rows``."""
        return rows["dense"] @ weights[self._dense_columns] + np.append(weights, 0.0)[
            rows["slots"]
        ].sum(axis=1)

    def project(self, rows: Block, values: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ values``, where ``X`` is the design matrix of ``rows``."""
        sums = scatter_add(rows["slots"], values, self.columns)
        sums[self._dense_columns] = values @ rows["dense"]
        return sums

    def products(self, rows: Block, weights: np.ndarray) -> np.ndarray:
        """Compute the values of the weighted Gram matrix, in the order of ``entries``."""
        weighted = rows["dense"].T * weights
        cross = [
            scatter_add(rows["slots"], values, self.layout.width)[self.layout.numbers :]
            for values in weighted
        ]
        dense = (weighted @ rows["dense"])[np.triu_indices(len(weighted))]
        return np.concatenate(
            [
                dense,
                *cross,
                cross[-1],
                scatter_add(rows["pairs"], weights, len(self.pairs)),
            ]
        )

    def unscaled(self, weights: np.ndarray) -> np.ndarray:
        """Convert each fit's coefficients and intercept back to the original feature scale."""
        coefficients = weights[:, :-1] * self.scaling.factor
        return np.column_stack(
            [
                coefficients,
                weights[:, -1] - (coefficients * self.scaling.shift).sum(axis=1),
            ]
        )

    @property
    def _dense_columns(self) -> np.ndarray:
        return np.append(np.arange(self.layout.numbers), self.layout.width)


class GramMatrix:
    """A sparse symmetric Gram matrix, built from one entry per column pair and stored scaled to a unit diagonal."""

    def __init__(self, row_idx: np.ndarray, col_idx: np.ndarray, sums: np.ndarray):
        off_diagonal = row_idx != col_idx
        self._scale = safe_reciprocal(
            np.sqrt(np.bincount(row_idx[~off_diagonal], sums[~off_diagonal]))
        )
        rows = np.append(row_idx, col_idx[off_diagonal])
        cols = np.append(col_idx, row_idx[off_diagonal])
        values = (
            np.append(sums, sums[off_diagonal]) * self._scale[rows] * self._scale[cols]
        )
        order = np.argsort(rows)
        self._values = values[order]
        self._columns = cols[order]
        self._row_starts = np.searchsorted(rows[order], range(len(self._scale)))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the system with the conjugate gradient method. All-zero columns get a coefficient of 0."""
        scaled_rhs = rhs * self._scale
        return self._scale * self._solve_scaled(scaled_rhs, np.linalg.norm(scaled_rhs))

    def smallest_solution(
        self, rhs: np.ndarray, norm_weights: np.ndarray
    ) -> np.ndarray:
        """Return the solution with the minimum weighted L2 norm.

        A second conjugate gradient pass minimises the squared norm along the null space of the matrix.
        """
        weights = norm_weights * self._scale**2
        solution = self.solve(rhs) * safe_reciprocal(self._scale)
        directions = np.zeros((0, len(rhs)))
        for _ in range(len(rhs)):
            gradient = weights * solution
            null_component = self._unseen_part(gradient)
            if np.linalg.norm(null_component) <= _ABSENT * np.linalg.norm(gradient):
                break
            null_component = self._unseen_part(
                null_component
                - directions.T @ (directions @ (weights * null_component))
            )
            directions = np.vstack(
                [directions, null_component / np.sqrt(weights @ null_component**2)]
            )
            solution -= directions.T @ (directions @ gradient)
        return self._scale * solution

    def _unseen_part(self, vector: np.ndarray) -> np.ndarray:
        return vector - self._solve_scaled(self._times(vector), np.linalg.norm(vector))

    def _times(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self._values * vector.take(self._columns), self._row_starts
        )

    def _solve_scaled(self, rhs: np.ndarray, reference_norm: float) -> np.ndarray:
        solution = np.zeros(len(rhs))
        residual = rhs
        direction = rhs
        sq_norm = rhs @ rhs
        best_solution, min_sq_norm = solution, sq_norm
        for _ in range(_MAX_STEPS):
            # Once the residual is down to rounding error, further iterations make it grow again.
            if (
                sq_norm <= (_SOLVED * reference_norm) ** 2
                or sq_norm > 1e8 * min_sq_norm
            ):
                break
            matvec = self._times(direction)
            if (curvature := direction @ matvec) <= _SOLVED * (direction @ direction):
                break
            solution = solution + sq_norm / curvature * direction
            residual = residual - sq_norm / curvature * matvec
            direction = residual + (residual @ residual) / sq_norm * direction
            sq_norm = residual @ residual
            if sq_norm < min_sq_norm:
                best_solution, min_sq_norm = solution, sq_norm
        return best_solution
