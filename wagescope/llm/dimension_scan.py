"""Nearest-neighbour scan that prunes most candidates after a few dimensions (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions follows
Beta(d/2, (D - d)/2). After each block of columns, a candidate is pruned if its partial distance rejects the
hypothesis that it is nearer than the query's current k-th neighbour.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from wagescope.llm.vectors import normalize_rows

BLOCK_COLUMNS = 16

# Probability that one test prunes a candidate tied with the k-th neighbour. It is much lower for closer candidates.
SIGNIFICANCE = 1e-3

# One dense matrix product per block is cheaper than gathering candidates until only this fraction remains.
_SPARSE_FRACTION = 0.2
# Allows for float32 rounding error, so that ties are retained for exact scoring.
_TOLERANCE = 1e-5
_FIRST_ROWS, _MOST_ROWS = 64, 1024


@dataclass(frozen=True)
class Rotation:
    """Maps vectors to a sphere where maximum inner product means minimum distance, then applies a random rotation.

    Indexed vectors are divided by the maximum norm and augmented with one component that gives them unit norm.
    """

    matrix: np.ndarray
    blocks: int
    longest: float

    @classmethod
    def draw(cls, dim: int, max_norm: float, seed: int) -> Self:
        """Sample a random rotation whose output splits into equal-width column blocks."""
        num_blocks = max(1, round(dim / BLOCK_COLUMNS))
        padded_dim = -(-(dim + 1) // num_blocks) * num_blocks
        orthogonal, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((padded_dim, padded_dim))
        )
        return cls(orthogonal[: dim + 1], num_blocks, max_norm)

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, augment and rotate indexed vectors."""
        scaled = vectors / self.longest
        extra_component = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return (np.column_stack([scaled, extra_component]) @ self.matrix).astype(
            np.float32
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and rotate query vectors."""
        return (normalize_rows(vectors) @ self.matrix[:-1]).astype(np.float32)

    def in_column_blocks(self, points: np.ndarray) -> np.ndarray:
        """Rearrange points into (block, row, column) order, so that each block is contiguous in memory."""
        return np.ascontiguousarray(
            points.reshape(len(points), self.blocks, -1).swapaxes(0, 1)
        )

    @cached_property
    def critical_shares(self) -> np.ndarray:
        """Per block, the cumulative fraction of squared distance that is exceeded with probability ``SIGNIFICANCE``."""
        dim = self.matrix.shape[1]
        prefix_dims = np.arange(1, self.blocks)[:, None] * dim // self.blocks
        fractions = (np.arange(10_000) + 0.5) / 10_000
        log_density = (prefix_dims / 2 - 1) * np.log(fractions) + (
            (dim - prefix_dims) / 2 - 1
        ) * np.log1p(-fractions)
        mass = np.cumsum(
            np.exp(log_density - log_density.max(axis=1, keepdims=True)), axis=1
        )
        return np.append(
            fractions[np.argmax(mass >= (1 - SIGNIFICANCE) * mass[:, -1:], axis=1)], 1.0
        )


def scan_nearest(
    queries: np.ndarray,
    rows: np.ndarray,
    allowed: np.ndarray,
    bounds: np.ndarray,
    k: int,
    critical_shares: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, row, squared distance) for each query's ``k`` nearest allowed rows within ``bounds``, with ties.

    Both inputs use the column-block layout. Rows are scanned in growing batches, tightening the bounds after each.
    """
    query = np.zeros(0, np.int64)
    row = np.zeros(0, np.int64)
    distance = np.zeros(0, np.float32)
    bounds = bounds.astype(np.float32)
    for batch in _growing_slices(rows.shape[1]):
        limits = np.outer(critical_shares, bounds).astype(np.float32) + _TOLERANCE
        new_query, new_row, new_distance = prune_candidates(
            queries, rows[:, batch], allowed[:, batch], limits
        )
        query = np.append(query, new_query)
        row = np.append(row, new_row + batch.start)
        distance = np.append(distance, new_distance)
        is_kth = rank_within_groups(query, distance) == k - 1
        bounds[query[is_kth]] = distance[is_kth]
        within_bound = distance <= bounds[query] + _TOLERANCE
        query = query[within_bound]
        row = row[within_bound]
        distance = distance[within_bound]
    return query, row, distance


def prune_candidates(
    queries: np.ndarray, rows: np.ndarray, allowed: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs whose partial squared distance stays within the query's limit after every block."""
    is_active = allowed.copy()
    distance = np.zeros(allowed.shape, np.float32)
    dense_blocks = 0
    while (
        dense_blocks < len(rows)
        and np.count_nonzero(is_active) > _SPARSE_FRACTION * is_active.size
    ):
        query_block = queries[dense_blocks]
        row_block = rows[dense_blocks]
        distance += (
            (query_block**2).sum(axis=1)[:, None]
            + (row_block**2).sum(axis=1)
            - 2 * query_block @ row_block.T
        )
        is_active &= distance <= limits[dense_blocks][:, None]
        dense_blocks += 1
    (query, row), distance = np.nonzero(is_active), distance[is_active]
    for block in range(dense_blocks, len(rows)):
        diffs = queries[block][query] - rows[block][row]
        distance += np.einsum("ij,ij->i", diffs, diffs)
        is_active = distance <= limits[block][query]
        query = query[is_active]
        row = row[is_active]
        distance = distance[is_active]
    return query, row, distance


def rank_within_groups(group: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return each item's zero-based rank within its group, ordered by ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), group))
    ranks = np.empty(len(group), np.int64)
    ranks[order] = np.arange(len(group)) - np.searchsorted(group[order], group[order])
    return ranks


def _growing_slices(count: int) -> Iterator[slice]:
    start, size = 0, _FIRST_ROWS
    while start < count:
        yield slice(start, start + size)
        start = start + size
        size = min(4 * size, _MOST_ROWS)
