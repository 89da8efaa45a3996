"""Bootstrap sampling and split selection for random forests.

Every random choice is a hash of the seed, the tree and the row or node, and all sums are integers. Splits are therefore
deterministic regardless of partitioning and aggregation order. Splits reduce the weighted variance of the label,
which for 0/1 labels is equivalent to reducing Gini impurity.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from wagescope.models.bins import Bins
from wagescope.runtime.arrays import hash_keys, take_unchecked

# CDF of Poisson(1), the limiting distribution of bootstrap counts, as thresholds for a 64-bit hash.
_POISSON_THRESHOLDS = (
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])) * 2.0**64
).astype(np.uint64)

# Bootstrap counts indexed by hash prefix, or -1 if a threshold falls within that prefix's range.
_LEADING_BITS = 12
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_THRESHOLDS >> 64 - _LEADING_BITS, np.arange(2**_LEADING_BITS)
)
_POISSON_LOOKUP[_POISSON_THRESHOLDS >> 64 - _LEADING_BITS] = -1

# Relative differences below this tolerance are treated as rounding error.
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class TreeParams:
    """Tree training parameters. ``tried_slots`` is the number of feature slots sampled for each split."""

    bins: Bins
    max_depth: int
    min_leaf: int
    tried_slots: int
    seed: int

    def draws(self, tree: int, row_ids: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in a tree's bootstrap sample."""
        hashes = hash_keys(tree, row_ids, after=self.seed_hash)
        counts = take_unchecked(
            _POISSON_LOOKUP, (hashes >> 64 - _LEADING_BITS).view(np.int64)
        )
        ambiguous_idx = np.flatnonzero(counts < 0)
        counts[ambiguous_idx] = np.searchsorted(
            _POISSON_THRESHOLDS, hashes[ambiguous_idx]
        )
        return counts

    @cached_property
    def seed_hash(self) -> np.ndarray:
        """The hashed seed, used as the initial hash state for all random choices."""
        return hash_keys(self.seed)

    @cached_property
    def feature_of_bin(self) -> np.ndarray:
        """The feature index for each global bin index."""
        return np.repeat(
            np.arange(len(self.bins.sizes), dtype=np.int16), self.bins.sizes
        )

    def slots(self, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Return the feature slot that each split tests."""
        layout = self.bins.layout
        return np.take(layout.first_slots, feature) + np.maximum(cut - 1, 0) * (
            feature >= layout.numbers
        )

    def goes_right(
        self, bins: np.ndarray, feature: np.ndarray | int, cut: np.ndarray | int
    ) -> np.ndarray:
        """Return the right-child mask. Numeric bins go left if ``<= cut``, and categorical bins if ``== cut``."""
        return (bins > cut) | ((bins < cut) & (feature >= self.bins.layout.numbers))

    def tries(self, nodes: "Nodes", cells: "Cells") -> np.ndarray:
        """Return whether each cell's slot is in its node's sample, a prefix of a random affine permutation."""
        (ranks, multipliers), width = self._shuffle, self.bins.layout.width
        hashes = (
            hash_keys(nodes.tree, -nodes.number, after=self.seed_hash) >> np.uint64(1)
        ).astype(np.int64)
        multiplier = multipliers[hashes // width % len(multipliers)]
        offset = hashes % width
        return (
            ranks[cells.bin] * multiplier[cells.node] + offset[cells.node]
        ) % width < self.tried_slots

    def tried_bins(self, nodes: "Nodes") -> np.ndarray:
        """Evaluate ``tries`` for every node and bin."""
        representative_bins, bin_to_slot = self._distinct_slots
        cells = Cells(
            np.arange(len(nodes.tree))[:, None], representative_bins, None, None, None
        )
        return self.tries(nodes, cells).take(bin_to_slot, axis=1)

    def tried_features(self, tree: int, node_id: int) -> set[int]:
        """Return the features with at least one slot sampled for the given node."""
        (is_sampled,) = self.tried_bins(
            Nodes(np.array([tree]), np.array([node_id]), None, None, None)
        )
        return set(self.feature_of_bin[is_sampled].tolist())

    @cached_property
    def _distinct_slots(self) -> tuple[np.ndarray, np.ndarray]:
        """One representative bin per slot, and the index of each bin's representative."""
        return np.unique(self._shuffle[0], return_index=True, return_inverse=True)[1:]

    @cached_property
    def _shuffle(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each bin's slot in a seeded permutation, and the multipliers coprime to the slot count."""
        width = self.bins.layout.width
        feature = self.feature_of_bin
        slots = (
            self.slots(feature, np.arange(len(feature)) - self.bins.starts[feature])
            % width
        )
        ranks = np.random.default_rng(self.seed).permutation(width)
        return ranks[slots], np.flatnonzero(np.gcd(range(width), width) == 1)


class Nodes(NamedTuple):
    """Node statistics: distinct row count (``rows``), bootstrap weight (``draws``) and weighted label sum (``total``).

    Nodes are keyed by ``tree`` and ``number``. The root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
    """

    tree: np.ndarray
    number: np.ndarray
    rows: np.ndarray
    draws: np.ndarray
    total: np.ndarray

    @property
    def values(self) -> np.ndarray:
        """The mean label of each node, rounded to a whole number so that sums across trees are exact."""
        return np.rint(self.total / self.draws)


class Cells(NamedTuple):
    """Sparse histogram cells: the ``Nodes`` statistics, grouped and sorted by ``node`` index and ``bin``."""

    node: np.ndarray
    bin: np.ndarray
    rows: np.ndarray
    draws: np.ndarray
    total: np.ndarray


class SplitCandidates(NamedTuple):
    """Left-child statistics of candidate splits. ``end`` indexes the left child's last bin in an array of bins."""

    node: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    draws: np.ndarray
    total: np.ndarray


class Splits(NamedTuple):
    """Selected splits, in ascending order of ``node`` index. ``end`` indexes the left child's last bin."""

    node: np.ndarray
    gain: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    end: np.ndarray
    left_rows: np.ndarray
    left_draws: np.ndarray
    left_total: np.ndarray


def find_best_splits(nodes: Nodes, cells: Cells, growth: TreeParams) -> Splits:
    """Return the best split for each splittable node, in node order."""
    if growth.tried_slots < growth.bins.layout.width:
        sampled_idx = np.flatnonzero(growth.tries(nodes, cells))
        cells = Cells(*(column[sampled_idx] for column in cells))
    feature = growth.feature_of_bin[cells.bin]
    # The left child covers a single cell of a categorical feature, or a prefix of a numeric feature's cells.
    is_range_start = feature >= growth.bins.layout.numbers
    is_range_start[1:] |= (feature[1:] != feature[:-1]) | (
        cells.node[1:] != cells.node[:-1]
    )
    starts = np.maximum.accumulate(np.arange(len(feature)) * is_range_start)

    left_rows = sum_ranges(cells.rows, starts, slice(None))
    max_left_rows = np.where(
        nodes.number < 2**growth.max_depth, nodes.rows - growth.min_leaf, 0
    )
    ends = np.flatnonzero(
        (left_rows >= growth.min_leaf) & (left_rows <= max_left_rows[cells.node])
    )
    weights, label_sums = (
        sum_ranges(sums, starts[ends], ends) for sums in (cells.draws, cells.total)
    )
    return best_sides(
        nodes,
        SplitCandidates(cells.node[ends], ends, left_rows[ends], weights, label_sums),
        cells.bin,
        growth,
    )


def best_sides(
    nodes: Nodes, sides: SplitCandidates, bins: np.ndarray, growth: TreeParams
) -> Splits:
    """Select the best candidate split for each node. Ties are broken by hash so that no feature is favoured."""
    node_idx = sides.node
    weights = sides.draws.astype(float)
    label_sums = sides.total.astype(float)
    residual = label_sums - weights * take_unchecked(
        nodes.total / nodes.draws, node_idx
    )
    max_score = np.zeros(len(nodes.rows))
    score = (
        residual
        * residual
        / (weights * (take_unchecked(nodes.draws, node_idx) - weights))
    )
    np.maximum.at(max_score, node_idx, score)

    best = np.flatnonzero(
        (score >= take_unchecked(max_score * (1 - _TOLERANCE), node_idx))
        & (np.abs(residual) > _TOLERANCE * label_sums)
    )
    end = take_unchecked(sides.end, best)
    node_idx = take_unchecked(node_idx, best)
    last_bin = take_unchecked(bins, end).astype(np.int64)
    feature = take_unchecked(growth.feature_of_bin, last_bin).astype(np.intp)
    # Place a numeric threshold halfway to the node's next non-empty bin.
    next_bin = take_unchecked(bins, end + (feature < growth.bins.layout.numbers))
    cut = np.maximum(last_bin, (last_bin + next_bin - 1) >> 1) - take_unchecked(
        growth.bins.starts, feature
    )

    node_hash = take_unchecked(
        hash_keys(nodes.tree, nodes.number, after=growth.seed_hash), node_idx
    )
    split_hash = hash_keys(cut * len(growth.bins.sizes) + feature, after=node_hash)
    max_hash = np.zeros(len(max_score), np.uint64)
    np.maximum.at(max_hash, node_idx, split_hash)
    selected = np.flatnonzero(split_hash == take_unchecked(max_hash, node_idx))
    selected_by_node = np.full(len(max_score), -1)
    selected_by_node[node_idx[selected]] = selected
    node_idx = np.flatnonzero(selected_by_node >= 0)
    best = best[selected := selected_by_node[node_idx]]
    return Splits(
        node_idx,
        score[best] * nodes.draws[node_idx],
        feature[selected],
        cut[selected],
        *(column[best] for column in sides[1:]),
    )


def sum_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray | slice
) -> np.ndarray:
    """Sum ``values`` over each inclusive index range given by ``starts`` and ``ends``."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums[1:][ends] - prefix_sums[starts]
