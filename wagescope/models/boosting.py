"""Gradient-boosted trees, trained on histograms that the executors aggregate over all rows.

Features are binned once, and margins are computed once per tree. In each pass, every block of rows sums its gradients
and Hessians by node and bin. The aggregated histograms, whose size is independent of the row count, then determine one
level of splits. Only the smaller child of each split is aggregated; its sibling is derived by histogram subtraction. In
large blocks, low-cardinality features are bundled into joint histograms. The overhead of launching a pass exceeds the
cost of the aggregation, so several boosters can share their passes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wagescope.models.bins import Bins, fit_bins
from wagescope.models.design import safe_reciprocal, sigmoid
from wagescope.models.training import TrainingSet, with_scores
from wagescope.runtime.blocks import BLOCK_ROWS, Block, CachedBlocks, PartialSums

# Keeps the step of an unregularized leaf finite when its rows are all predicted with near certainty.
MIN_HESSIAN = 0.1

# Large blocks amortize the per-block histogram overhead over many rows.
LARGE_BLOCK_ROWS = 2**16

# Maximum number of joint bins in a feature bundle, so that its histogram fits in the CPU cache.
MAX_BUNDLE_BINS = 2**12


class Tree(NamedTuple):
    """One complete binary tree per fit. Node 1 is the root, and the children of node n are 2n and 2n + 1.

    ``splits`` holds a feature, a low bin and a high bin, each indexed by fit and node. A row goes left if its bin for
    that feature is within the inclusive range. A node without a split sends all rows left.
    """

    splits: np.ndarray
    leaves: np.ndarray


@dataclass(frozen=True)
class BoostedModel:
    """A base margin and an additive tree ensemble for each fit."""

    bins: Bins
    start: np.ndarray
    trees: list[Tree]
    classify: bool

    def predict(self, df: DataFrame) -> DataFrame:
        """Score each row with the raw margin for regression, or the probability for classification."""
        bins = self.bins
        base_margin = self.start
        trees = self.trees
        classify = self.classify

        def score(features: np.ndarray, fit: int) -> np.ndarray:
            binned = _bin_features(bins, features, fit)
            margin = base_margin[fit] + sum(
                leaves[fit][_assign_nodes(splits[:, fit], binned)]
                for splits, leaves in trees
            )
            return sigmoid(margin) if classify else margin

        return with_scores(df, score)


@dataclass(frozen=True)
class _BlockCodec:
    """Compact encoding for cached blocks. Every pass reads all cached bytes, which costs more than decoding them.

    If ``fields`` is set, features are bit-packed into words. Each entry is (word index, bit offset, bit width).
    """

    classify: bool
    fields: tuple[tuple[int, int, int], ...] = ()

    def pack(self, block: Block) -> Block:
        binned = (
            list(map(self._to_words, block["binned"]))
            if self.fields
            else block["binned"]
        )
        return {"binned": binned, "label": block["label"], "margin": block["margin"]}

    def unpack(self, cached: Block) -> Block:
        binned = (
            list(map(self._to_bins, cached["binned"]))
            if self.fields
            else cached["binned"]
        )
        return {
            **cached,
            "binned": binned,
            "estimate": _margins_to_predictions(cached["margin"], self.classify),
        }

    def unpack_each(self, cached: Block) -> list[Block]:
        """Unpack a block that holds the margins of several boosters into one block per booster."""
        shared = self.unpack({**cached, "margin": []})
        return [
            {
                **shared,
                "margin": margins,
                "estimate": _margins_to_predictions(margins, self.classify),
            }
            for margins in cached["margin"]
        ]

    def _to_words(self, binned: np.ndarray) -> np.ndarray:
        words = np.zeros((max(self.fields)[0] + 1, binned.shape[1]), binned.dtype)
        for bins, (word, shift, _) in zip(binned, self.fields):
            words[word] |= bins * 2**shift
        return words

    def _to_bins(self, words: np.ndarray) -> np.ndarray:
        binned = np.empty((len(self.fields), words.shape[1]), words.dtype)
        for bins, (word, shift, bits) in zip(binned, self.fields):
            np.bitwise_and(
                words[word] // 2 ** shift if shift else words[word],
                2**bits - 1,
                out=bins,
            )
        return binned


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting with squared error for regression or log loss for classification.

    First-order boosting (Friedman, 2001) chooses splits by the variance of the gradients. ``second_order`` boosting
    (Chen and Guestrin, 2016) chooses splits by the gain in G^2 / (H + 1) and sets leaves to -G / (H + 1), where G and H
    are the gradient and Hessian sums.
    """

    second_order: bool = False
    trees: int = 200
    depth: int = 6
    rate: float = 0.1

    def fit(self, training: TrainingSet) -> BoostedModel:
        """Train all fits in shared passes over the data."""
        return fit_boosters([self], training)[0]

    def _leaves(self, leaf_sums: np.ndarray) -> np.ndarray:
        """Compute the leaf values for each fit from the gradient and Hessian sums."""
        gradient, hessian = leaf_sums[:2].reshape(2, leaf_sums.shape[1], -1)
        return (
            -self.rate * gradient / np.maximum(hessian + self.second_order, MIN_HESSIAN)
        )

    def _split(self, hist: np.ndarray, bins: Bins) -> tuple[np.ndarray, np.ndarray]:
        """Return the best splits for one level, and the child sums indexed by [statistic, fit, node, side]."""
        feature = np.repeat(np.arange(len(bins.sizes)), bins.sizes)
        left = hist.copy()
        total = hist[..., : bins.sizes[0]].sum(axis=-1, keepdims=True)
        for start, size in zip(bins.starts, bins.sizes[: bins.layout.numbers]):
            np.cumsum(
                hist[..., start : start + size],
                axis=-1,
                out=left[..., start : start + size],
            )

        def score_node(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
            return gradient**2 / np.maximum(weight + self.second_order, 1.0)

        split_scores = score_node(left[0], left[-1]) + score_node(
            total[0] - left[0], total[-1] - left[-1]
        )
        best = split_scores.argmax(axis=-1)
        has_gain = (
            split_scores.max(axis=-1)
            > (1 + 1e-9) * score_node(total[0], total[-1])[..., 0] + 1e-12
        )
        high = best - bins.starts[feature[best]]
        low = high * (feature[best] >= bins.layout.numbers)
        splits = np.array(
            [
                feature[best],
                low * has_gain,
                np.where(has_gain, high, bins.sizes.max() - 1),
            ],
            np.int32,
        )
        left = np.where(
            has_gain[..., None],
            np.take_along_axis(left, best[None, ..., None], axis=-1),
            total,
        )
        return splits, np.concatenate([left, total - left], axis=-1)


def fit_boosters(
    boosters: Sequence[Boosting], training: TrainingSet
) -> list[BoostedModel]:
    """Train boosters with equal ``trees`` and ``depth`` in shared passes. Results match training each separately.

    Each block key maps to a list of arrays, one per fit. ``margin`` holds one such list per booster.
    """
    if len({(booster.trees, booster.depth) for booster in boosters}) != 1:
        raise ValueError(
            "Boosters that share their passes need the same number of trees and the same depth."
        )
    bins = fit_bins(training)
    classify = training.classify
    ensembles = [[] for _ in boosters]
    codec = _BlockCodec(
        classify, _allocate_bit_fields(bins.sizes.tolist(), 8 * bins.dtype.itemsize)
    )
    margins = [[0.0] * training.fits] * len(boosters)

    def bin_block(block: Block) -> Block:
        train_masks = block["trains"].T
        binned = [
            _bin_features(bins, block["features"][mask], fit)
            for fit, mask in enumerate(train_masks)
        ]
        labels = block["label"].astype(bool) if classify else block["label"]
        return codec.pack(
            {
                "binned": binned,
                "label": [labels[mask] for mask in train_masks],
                "margin": margins,
            }
        )

    def add_trees(cached: Block, trees: list[Tree]) -> Block:
        updated = (
            _add_tree(block, *tree, classify)
            for block, tree in zip(codec.unpack_each(cached), trees)
        )
        return {**cached, "margin": [block["margin"] for block in updated]}

    with training.blocks(bin_block, LARGE_BLOCK_ROWS) as blocks:
        (sums,) = blocks.sum(
            lambda block: (
                np.array([[len(label), label.sum()] for label in block["label"]]),
            )
        )
        mean = sums[:, 1] * safe_reciprocal(sums[:, 0])
        base_margin = _log_odds(mean) if classify else mean
        latest_trees = [
            Tree(np.zeros((3, training.fits, 1), np.int32), base_margin[:, None])
        ] * len(boosters)
        for _ in range(boosters[0].trees):
            blocks.update(partial(add_trees, trees=latest_trees))
            latest_trees = _grow_trees(boosters, blocks, codec, bins, training.fits)
            for ensemble, tree in zip(ensembles, latest_trees):
                ensemble.append(tree)
    return [
        BoostedModel(bins, base_margin, ensemble, classify) for ensemble in ensembles
    ]


def _grow_trees(
    boosters: Sequence[Boosting],
    blocks: CachedBlocks,
    codec: _BlockCodec,
    bins: Bins,
    num_fits: int,
) -> list[Tree]:
    """Grow a tree per booster and fit, one pass per level. Histograms are indexed by [statistic, fit, node, bin]."""
    # First-order classification needs both row counts (for splits) and Hessians (for leaf values).
    sizes = bins.sizes.tolist()
    count_flags = [codec.classify and not booster.second_order for booster in boosters]

    def aggregate_block(
        cached: Block, splits: np.ndarray, summed: np.ndarray
    ) -> PartialSums:
        booster_args = zip(codec.unpack_each(cached), splits, summed, count_flags)
        return tuple(
            _compute_histograms(*args, sizes, with_counts)[0]
            for *args, with_counts in booster_args
        )

    splits, depth = (
        np.zeros((len(boosters), 3, num_fits, 1), np.int32),
        boosters[0].depth,
    )
    histograms = blocks.sum(
        partial(
            aggregate_block,
            splits=splits,
            summed=np.ones((len(boosters), num_fits, 1), bool),
        )
    )
    for level in range(1, depth + 1):
        level_splits, child_sums = zip(
            *(booster._split(hist, bins) for booster, hist in zip(boosters, histograms))
        )
        splits = np.concatenate([splits, level_splits], axis=3)
        if level < depth:
            left_is_smaller = np.array(
                [sums[-1, ..., 0] <= sums[-1, ..., 1] for sums in child_sums]
            )
            summed = np.stack([left_is_smaller, ~left_is_smaller], axis=-1).reshape(
                len(boosters), num_fits, -1
            )
            smaller_histograms = blocks.sum(
                partial(aggregate_block, splits=splits, summed=summed)
            )
            histograms = list(
                map(_derive_child_histograms, histograms, smaller_histograms, summed)
            )
    return [
        Tree(tree_splits, booster._leaves(sums))
        for booster, tree_splits, sums in zip(boosters, splits, child_sums)
    ]


def _derive_child_histograms(
    parents: np.ndarray, smaller: np.ndarray, summed: np.ndarray
) -> np.ndarray:
    return np.where(
        summed[..., None],
        smaller.repeat(2, axis=2),
        (parents - smaller).repeat(2, axis=2),
    )


def _log_odds(probability: np.ndarray) -> np.ndarray:
    probability = np.clip(probability, 1e-9, 1 - 1e-9)
    return np.log(probability / (1 - probability))


def _bin_features(bins: Bins, features: np.ndarray, fit: int) -> np.ndarray:
    """Return bin indices as a contiguous [feature, row] array."""
    return np.ascontiguousarray(bins.of(features, fit).T)


def _allocate_bit_fields(
    sizes: list[int], word_bits: int
) -> tuple[tuple[int, int, int], ...]:
    """Compute ``_BlockCodec.fields`` by packing features into words with first-fit decreasing."""
    used_bits, fields = [0] * len(sizes), {}
    for feature in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bits = max(1, (sizes[feature] - 1).bit_length())
        word = next(
            word for word, offset in enumerate(used_bits) if offset + bits <= word_bits
        )
        fields[feature] = word, used_bits[word], bits
        used_bits[word] += bits
    return tuple(fields[feature] for feature in range(len(sizes)))


def _assign_nodes(splits: np.ndarray, binned: np.ndarray) -> np.ndarray:
    """Route each row through one fit's splits and return its node index in the last level, counted from the left.

    For shallow trees, a vectorized column comparison per node is faster than a split lookup per row.
    """
    node = np.zeros(binned.shape[1], np.min_scalar_type(splits.shape[1]))
    for level in range(splits.shape[1].bit_length() - 1):
        goes_right = np.zeros(len(node), bool)
        for node_id, (feature, low, high) in enumerate(
            splits[:, 2**level : 2 ** (level + 1)].T.tolist()
        ):
            goes_right |= (node == node_id) & (
                binned[feature] != low if low == high else binned[feature] > high
            )
        node += node
        node += goes_right.view(np.uint8)
    return node


def _add_tree(
    block: Block, splits: np.ndarray, leaves: np.ndarray, classify: bool
) -> Block:
    """Update a block's margins and predictions with a new tree. For squared error, they are the same arrays."""
    deltas = (
        leaves[fit].take(_assign_nodes(splits[:, fit], binned))
        for fit, binned in enumerate(block["binned"])
    )
    margins = list(map(np.add, block["margin"], deltas))
    return {
        **block,
        "margin": margins,
        "estimate": _margins_to_predictions(margins, classify),
    }


def _margins_to_predictions(
    margins: list[np.ndarray], classify: bool
) -> list[np.ndarray]:
    return list(map(sigmoid, margins)) if classify else margins


def _compute_histograms(
    block: Block,
    splits: np.ndarray,
    summed: np.ndarray,
    sizes: list[int],
    with_counts: bool,
) -> PartialSums:
    """Sum gradients, Hessians and optionally row counts by fit, parent and bin for the nodes in the ``summed`` mask."""
    num_parents = max(1, summed.shape[1] // 2)
    hist = np.empty((2 + with_counts, len(summed), num_parents, sum(sizes)))
    for fit, binned in enumerate(block["binned"]):
        node = _assign_nodes(splits[:, fit], binned)
        row_mask = np.zeros(binned.shape[1], bool)
        for node_id in np.flatnonzero(summed[fit]).tolist():
            row_mask |= node == node_id
        rows = np.flatnonzero(row_mask)
        prediction = block["estimate"][fit].take(rows)
        label = block["label"][fit].take(rows)
        # The Hessian of squared error is 1, so its sum is the row count.
        weights = (
            prediction - label,
            prediction * (1 - prediction) if label.dtype == bool else None,
            None,
        )[: len(hist)]
        feature_hists = np.split(hist[:, fit], np.cumsum(sizes)[:-1], axis=-1)
        max_bins = (
            min(MAX_BUNDLE_BINS, len(rows) // num_parents)
            if len(node) > BLOCK_ROWS
            else 0
        )
        for bundle in _bundle_features(sizes, max_bins):
            num_cells = num_parents * math.prod(sizes[feature] for feature in bundle)
            cell_ids = (node >> 1).astype(np.min_scalar_type(num_cells))
            for feature in bundle:
                cell_ids *= sizes[feature]
                cell_ids += binned[feature]
            cell_ids = cell_ids.take(rows).astype(np.intp)
            joint_hist = np.array(
                [np.bincount(cell_ids, values, num_cells) for values in weights], float
            )
            for feature in bundle:
                joint_hist = joint_hist.reshape(
                    len(hist), num_parents, sizes[feature], -1
                )
                feature_hists[feature][:] = joint_hist.sum(axis=3)
                joint_hist = joint_hist.sum(axis=2)
    return (hist,)


def _bundle_features(sizes: list[int], max_bins: int) -> list[list[int]]:
    """Group features into size-sorted bundles of at most ``max_bins`` joint bins. Any others get their own bundle."""
    bundles = []
    for feature in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        candidates = (
            bundle
            for bundle in bundles
            if math.prod(sizes[i] for i in (feature, *bundle)) <= max_bins
        )
        if bundle := next(candidates, None):
            bundle.insert(0, feature)
        else:
            bundles.append([feature])
    return bundles
