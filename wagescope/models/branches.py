"""Grow subtrees locally within a task, finding the same splits as distributed aggregation without a job per level.

Large nodes are split first, using histograms. Most nodes have far fewer rows than bins, so they are deferred and then
split by sorting their rows. Each node's rows are stored contiguously, which avoids a row-to-node lookup.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wagescope.models.splits import (
    Cells,
    TreeParams,
    Nodes,
    SplitCandidates,
    Splits,
    best_sides,
)
from wagescope.models.tallies import TallyCodec
from wagescope.runtime.arrays import take_unchecked, scatter_add

# A subtree is an array of nodes, with the root first and siblings adjacent.
# A leaf routes every row left, and its child pointers refer to itself.
NODE = np.dtype(
    [
        ("value", "<f8"),
        ("gain", "<f4"),
        ("feature", "<i2"),
        ("cut", "<i4"),
        ("children", "<i4", 2),
        ("draws", "<i4"),
        ("total", "<i8"),
    ]
)
NO_CUT = np.iinfo(np.int32).max

# Use a histogram to split a node when its ratio of bins to rows is below this threshold.
_BINS_PER_ROW = 10

# Nodes are split in batches of about this many cells (bins, or rows times features) to fit in the CPU cache.
_CELLS_PER_BATCH = 2**17


class _Group(NamedTuple):
    """Nodes and their row indices (``chosen``). ``table`` holds node indices, root indices and the ``Nodes`` fields."""

    table: np.ndarray
    chosen: np.ndarray

    @property
    def nodes(self) -> Nodes:
        return Nodes(*self.table[2:])

    @property
    def counts(self) -> np.ndarray:
        return self.table[-3]

    def where(self, mask: np.ndarray) -> "_Group":
        return _Group(
            self.table.compress(mask, axis=1), self.chosen[mask.repeat(self.counts)]
        )

    def parts(self, batch_size: int) -> Iterator["_Group"]:
        """Partition into batches of about ``batch_size`` rows, keeping each node's rows together."""
        offsets = _exclusive_cumsum(self.counts)
        boundaries = np.flatnonzero(np.diff(offsets // batch_size)) + 1
        return map(
            _Group,
            np.split(self.table, boundaries, axis=1),
            np.split(self.chosen, offsets[boundaries]),
        )


def grow_subtrees(
    tree_ids: np.ndarray,
    node_ids: np.ndarray,
    samples: Sequence[np.ndarray],
    growth: TreeParams,
) -> list[np.ndarray]:
    """Grow a subtree under each given node from its sampled rows. All subtrees are grown together."""
    rows = _SampledRows(samples, growth)
    root_idx = np.arange(len(samples))
    counts = np.array(list(map(len, samples)))
    sums = (
        scatter_add(root_idx.repeat(counts), values, len(root_idx))
        for values in (rows.draws, rows.total)
    )
    group = _Group(
        np.array([root_idx, root_idx, tree_ids, node_ids, counts, *sums]),
        np.arange(counts.sum()),
    )
    builder = _SubtreeBuilder(group.table)
    group = _concat_groups(_split_large_nodes(group, rows, builder))
    while len(group.chosen):
        batches = group.parts(max(1, _CELLS_PER_BATCH // len(rows.bins)))
        group = _concat_groups(
            _split_small_nodes(batch, rows, builder) for batch in batches
        )
    return builder.by_root()


def predict_at_depths(
    subtree: np.ndarray, bins: np.ndarray, depths: Sequence[int], growth: TreeParams
) -> list[np.ndarray]:
    """Predict every row with the subtree truncated at each of ``depths``, which must be ascending."""
    feature = subtree["feature"].astype(np.intp)
    left_child = subtree["children"][:, 0].astype(np.intp)
    # A row goes left if its bin is at most ``span`` above ``low``. Bins are unsigned, so lower ones wrap around.
    is_internal = subtree["cut"] != NO_CUT
    high = subtree["cut"].astype(bins.dtype)
    low = high * (is_internal & (feature >= growth.bins.layout.numbers))
    span = high - low
    flat_bins = bins.ravel()
    node_by_row = np.zeros(len(bins), np.intp)
    predictions = []
    offsets = np.arange(0, bins.size, bins.shape[1])
    node = node_by_row.copy()
    for steps in np.diff(depths, prepend=0):
        for step in range(1, steps + 1):
            goes_right = take_unchecked(
                flat_bins, offsets + take_unchecked(feature, node)
            ) - take_unchecked(low, node) > take_unchecked(span, node)
            node = take_unchecked(left_child, node)
            node += goes_right.view(np.uint8)
            if step % 4 == 0 and 4 * np.count_nonzero(
                is_active := take_unchecked(is_internal, node)
            ) < 3 * len(node):
                node_by_row[offsets // bins.shape[1]], active_idx = (
                    node,
                    np.flatnonzero(is_active),
                )
                offsets = take_unchecked(offsets, active_idx)
                node = take_unchecked(node, active_idx)
        node_by_row[offsets // bins.shape[1]] = node
        predictions.append(subtree["value"].take(node_by_row))
    return predictions


class _SubtreeBuilder:
    """Accumulate nodes and splits. Roots are stored first, followed by the children of each split in split order."""

    def __init__(self, roots: np.ndarray):
        self.tables = [roots]
        self.splits = []
        self.count = roots.shape[1]

    def divide(self, table: np.ndarray, splits: Splits) -> np.ndarray:
        """Record the splits of the nodes in a group's table, and return the table of their children."""
        children = table.take(splits.node.repeat(2), axis=1)
        self.splits.append(
            (table[0].take(splits.node), splits.gain, splits.feature, splits.cut)
        )
        positions, _, _, node_ids, *stats = children
        positions[:] = np.arange(self.count, self.count + len(positions))
        node_ids *= 2
        node_ids[1::2] += 1
        for child_stat, left_stat in zip(stats, splits[-3:]):
            child_stat[::2] = left_stat
            child_stat[1::2] -= left_stat
        self.tables.append(children)
        self.count += len(positions)
        return children

    def by_root(self) -> list[np.ndarray]:
        """Group the nodes by root and return one array per subtree, each reindexed from 0."""
        root_idx, draws, total = (
            np.concatenate([table[field] for table in self.tables])
            for field in (1, -2, -1)
        )
        order = np.argsort(
            root_idx.astype(np.min_scalar_type(root_idx.max())), kind="stable"
        )
        sizes = np.bincount(root_idx)
        sorted_pos = _build_index_map(order, self.count)
        nodes = np.zeros(self.count, NODE)
        local_idx = sorted_pos - _exclusive_cumsum(sizes).take(root_idx)
        stats = Nodes(None, None, None, draws[order], total[order])
        nodes["value"], nodes["draws"], nodes["total"], nodes["cut"] = (
            stats.values,
            stats.draws,
            stats.total,
            NO_CUT,
        )
        left_child = local_idx.take(order)
        if self.splits:
            parent, *fields = map(np.concatenate, zip(*self.splits))
            parent = sorted_pos.take(parent)
            nodes["gain"][parent], nodes["feature"][parent], nodes["cut"][parent] = (
                fields
            )
            left_child[parent] = local_idx[len(sizes) :: 2]
        nodes["children"][:, 0], nodes["children"][:, 1] = left_child, left_child + (
            nodes["cut"] != NO_CUT
        )
        return np.split(nodes, np.cumsum(sizes)[:-1])


class _SampledRows:
    """The sampled rows of a set of nodes. Features that are constant within every node cannot split and are dropped."""

    def __init__(self, samples: Sequence[np.ndarray], growth: TreeParams):
        bins_by_feature = [np.ascontiguousarray(rows["bins"].T) for rows in samples]
        varying_features = np.flatnonzero(
            np.any(
                [(bins != bins[:, :1]).any(axis=1) for bins in bins_by_feature], axis=0
            )
        )
        bin_offsets = growth.bins.starts[varying_features, None].astype(
            np.min_scalar_type(growth.bins.count)
        )
        self.growth = growth
        self.bins = np.hstack(bins_by_feature)[varying_features] + bin_offsets
        self.line = _build_index_map(varying_features, len(growth.bins.sizes))
        self.number_starts = growth.bins.starts[
            varying_features[varying_features < growth.bins.layout.numbers]
        ]
        self.number_bins = growth.bins.sizes[: growth.bins.layout.numbers].sum()
        self.draws = np.concatenate([rows["draws"] for rows in samples], dtype=np.int64)
        labels = np.concatenate([rows["label"] for rows in samples])
        self.total = self.draws * labels
        self.top_label = labels.max(initial=0)
        used_bits = int(np.bitwise_or.reduce(labels))
        self.spare_bits = max(0, (used_bits & -used_bits).bit_length() - 1)

    def are_open(self, nodes: Nodes) -> np.ndarray:
        """Return a mask of the nodes that are eligible for splitting."""
        may_improve = (
            (nodes.total > 0)
            & (nodes.total < nodes.draws * self.top_label)
            & (len(self.bins) > 0)
        )
        return (
            may_improve
            & (nodes.rows >= 2 * self.growth.min_leaf)
            & (nodes.number < 2**self.growth.max_depth)
        )

    def goes_right(self, group: _Group, splits: Splits) -> np.ndarray:
        """Return a mask of the rows routed right. Every node must have a split. Bins below the split category wrap around."""
        bins, counts = self.growth.bins, group.counts
        span = splits.cut * (splits.feature < bins.layout.numbers)
        low, span = (
            values.astype(self.bins.dtype)
            for values in (bins.starts[splits.feature] + splits.cut - span, span)
        )
        row_bins = take_unchecked(
            self.bins,
            (self.line[splits.feature] * self.bins.shape[1]).repeat(counts)
            + group.chosen,
        )
        return row_bins - low.repeat(counts) > span.repeat(counts)

    def left_sides(
        self, group: _Group, codec: TallyCodec, row_stats: np.ndarray
    ) -> np.ndarray:
        """Sum ``row_stats`` into [word, node, bin] histograms: per bin if categorical, cumulative if numeric."""
        num_bins = self.growth.bins.count
        hist = np.zeros((codec.words, len(group.counts), num_bins), np.int64)
        offsets = np.arange(0, hist[0].size, num_bins).repeat(group.counts)
        words = list(
            zip(
                hist.reshape(codec.words, -1),
                take_unchecked(row_stats, group.chosen, axis=1),
            )
        )
        for bins in take_unchecked(self.bins, group.chosen, axis=1):
            flat_idx = offsets + bins
            for bin_sums, row_values in words:
                np.add.at(bin_sums, flat_idx, row_values)
        # Each numeric feature's bins sum to the node total, so subtracting it lets one cumsum cover all features.
        hist[..., self.number_starts[1:]] -= codec.pack(*group.table[-3:])[..., None]
        np.cumsum(
            hist[..., : self.number_bins], axis=2, out=hist[..., : self.number_bins]
        )
        return hist

    def split_by_sides(
        self, nodes: Nodes, codec: TallyCodec, left_stats: np.ndarray
    ) -> Splits:
        """Find the best split of each node from the histograms returned by ``left_sides``."""
        growth, (num_words, num_nodes, num_bins) = self.growth, left_stats.shape
        bin_mask = (
            growth.tried_bins(nodes)
            if growth.tried_slots < growth.bins.layout.width
            else None
        )
        flat_idx = codec.contenders(
            nodes, np.arange(num_nodes)[:, None], left_stats, bin_mask, growth.min_leaf
        )
        node = flat_idx // num_bins
        packed_stats = take_unchecked(left_stats, flat_idx)
        last_bin = flat_idx - node * num_bins

        # For a numeric feature, empty bins give the same split as the preceding bin.
        feature = take_unchecked(growth.feature_of_bin, last_bin)
        is_run_start = np.ones(len(flat_idx) + 1, bool)
        is_run_start[1:-1] = (
            (node[1:] != node[:-1])
            | (feature[1:] != feature[:-1])
            | (packed_stats[1:] != packed_stats[:-1])
        )
        is_run_start[:-1] |= feature >= growth.bins.layout.numbers
        run_starts = np.flatnonzero(is_run_start)
        flat_idx = flat_idx[run_starts[:-1]]
        node = node[run_starts[:-1]]
        bins = last_bin[run_starts[:-1]].repeat(2)
        bins[1::2] += run_starts[1:] - run_starts[:-1]
        sums = codec.unpack(
            take_unchecked(left_stats.reshape(num_words, -1), flat_idx, axis=1)
        )
        return best_sides(
            nodes,
            SplitCandidates(node, np.arange(0, len(bins), 2), *sums),
            bins,
            growth,
        )

    def split_by_sorting(self, group: _Group) -> tuple[Splits, np.ndarray]:
        """Return a group's best splits, and its row indices reordered so each node's left-child rows come first."""
        growth = self.growth
        num_numeric = len(self.number_starts)
        nodes = group.nodes
        row_idx = group.chosen
        node_offsets = _exclusive_cumsum(nodes.rows)
        node = np.arange(len(nodes.rows)).repeat(nodes.rows)
        offset_by_row = take_unchecked(node_offsets, node)
        counts = take_unchecked(nodes.rows, node)
        rank = np.arange(len(node)) - offset_by_row
        codec = TallyCodec.of(nodes, self.spare_bits)
        bins, sort_idx, is_candidate = _sort_within_nodes(
            take_unchecked(self.bins, row_idx, axis=1), node, rank
        )
        sort_idx += offset_by_row.astype(sort_idx.dtype)

        # The left child gets a prefix of the node's sorted rows (numeric) or the rows of one category (categorical).
        left_stats = take_unchecked(
            codec.pack(
                1,
                take_unchecked(self.draws, row_idx),
                take_unchecked(self.total, row_idx),
            ),
            sort_idx,
            axis=1,
        )
        category_end = np.flatnonzero(is_candidate[num_numeric:])
        for sums, node_totals in zip(left_stats, codec.pack(*nodes[2:])):
            numeric_sums = sums[:num_numeric]
            category_sums = sums[num_numeric:].ravel()
            numeric_sums.cumsum(axis=1, out=numeric_sums)
            numeric_sums -= take_unchecked(_exclusive_cumsum(node_totals), node)
            category_sums[category_end] = _invert_cumsum(
                take_unchecked(category_sums.cumsum(), category_end)
            )
        if growth.tried_slots < growth.bins.layout.width:
            numeric_cells = Cells(
                slice(None), self.number_starts[:, None], None, None, None
            )
            category_node = take_unchecked(node, _column_indices(category_end, bins))
            category_bin = take_unchecked(bins[num_numeric:], category_end)
            is_candidate[:num_numeric] &= take_unchecked(
                growth.tries(nodes, numeric_cells), node, axis=1
            )
            is_candidate[num_numeric:].ravel()[category_end] = growth.tries(
                nodes, Cells(category_node, category_bin, None, None, None)
            )

        candidate_end = codec.contenders(
            nodes, node, left_stats, is_candidate, growth.min_leaf
        )
        sums = codec.unpack(
            take_unchecked(
                left_stats.reshape(len(left_stats), -1), candidate_end, axis=1
            )
        )
        splits = best_sides(
            nodes,
            SplitCandidates(
                take_unchecked(node, _column_indices(candidate_end, bins)),
                candidate_end,
                *sums,
            ),
            bins,
            growth,
        )

        # Keep each node's rows sorted by its split feature, rotated so that the left child's rows come first.
        feature_offsets, left_start = np.zeros((2, len(node_offsets)), np.intp)
        feature_offsets[splits.node] = self.line[splits.feature] * len(node)
        left_start[splits.node] = (
            _column_indices(splits.end, bins)
            + 1
            - splits.left_rows
            - node_offsets[splits.node]
        )
        rank += take_unchecked(left_start, node)
        return splits, take_unchecked(
            row_idx,
            take_unchecked(
                sort_idx,
                take_unchecked(feature_offsets + node_offsets, node)
                + rank
                - counts * (rank >= counts),
            ),
        )


def _split_large_nodes(
    group: _Group, rows: _SampledRows, builder: _SubtreeBuilder
) -> Iterator[_Group]:
    """Split large nodes level by level until none remain, yielding the small nodes that can still be split."""

    def classify_by_size(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_splittable = rows.are_open(Nodes(*table[2:]))
        use_histogram = table[-3] * _BINS_PER_ROW > rows.growth.bins.count
        return is_splittable & ~use_histogram, is_splittable & use_histogram

    is_small, is_large = classify_by_size(group.table)
    yield group.where(is_small)
    group, codec = group.where(is_large), TallyCodec.of(group.nodes, rows.spare_bits)
    row_stats = codec.pack(1, rows.draws, rows.total)
    left_stats = rows.left_sides(group, codec, row_stats)
    while len(group.chosen):
        splits = rows.split_by_sides(group.nodes, codec, left_stats)
        children = builder.divide(group.table, splits)
        if len(splits.node) < len(group.counts):
            group = group.where(_build_index_map(splits.node, len(group.counts)) >= 0)

        # Rearrange the children as [field, child, split], with the smaller child of each split first.
        right_is_smaller = 2 * splits.left_rows > group.counts
        smaller_idx = 2 * np.arange(len(splits.node)) + right_is_smaller
        children = take_unchecked(
            children, np.array([smaller_idx, smaller_idx ^ 1]), axis=1
        )
        in_smaller = rows.goes_right(group, splits) == right_is_smaller.repeat(
            group.counts
        )
        smaller = _Group(
            children[:, 0], take_unchecked(group.chosen, np.flatnonzero(in_smaller))
        )
        larger = _Group(
            children[:, 1], take_unchecked(group.chosen, np.flatnonzero(~in_smaller))
        )
        is_small, is_large = classify_by_size(children)
        yield from map(_Group.where, (smaller, larger), is_small)
        group = _concat_groups(map(_Group.where, (smaller, larger), is_large))

        # Histogram subtraction: aggregate only the smaller child, and subtract it from the parent to get its sibling.
        needs_histogram = is_large[0] | is_large[1]
        smaller_stats = rows.left_sides(
            smaller.where(needs_histogram), codec, row_stats
        )
        parent_stats = left_stats
        keep_idx, subtract_idx = (
            np.flatnonzero(mask[needs_histogram]) for mask in is_large
        )
        left_stats = np.empty(
            (codec.words, len(group.counts), left_stats.shape[2]), np.int64
        )
        for hist, smaller_hist, parent_hist in zip(
            left_stats, smaller_stats, parent_stats
        ):
            smaller_hist.take(keep_idx, axis=0, out=hist[: len(keep_idx)], mode="wrap")
            larger_hist = parent_hist.take(
                splits.node[is_large[1]], axis=0, out=hist[len(keep_idx) :], mode="wrap"
            )
            larger_hist -= (
                smaller_hist
                if len(subtract_idx) == len(smaller_hist)
                else smaller_hist[subtract_idx]
            )


def _split_small_nodes(
    group: _Group, rows: _SampledRows, builder: _SubtreeBuilder
) -> _Group:
    """Split each node once by sorting, and return the children that can be split further."""
    splits, row_idx = rows.split_by_sorting(group)
    has_split = _build_index_map(splits.node, group.table.shape[1]) >= 0
    children = _Group(
        builder.divide(group.table, splits), row_idx[has_split.repeat(group.counts)]
    )
    return children.where(rows.are_open(children.nodes))


def _concat_groups(groups: Iterable[_Group]) -> _Group:
    return _Group(*(np.concatenate(arrays, axis=-1) for arrays in zip(*groups)))


def _sort_within_nodes(
    bins: np.ndarray, node: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort each feature within each node. Return the sorted bins, their rows' ``rank``, and a mask of each bin's last row."""
    rank_bits, bin_bits, node_bits = (
        int(values.max()).bit_length() for values in (rank, bins, node)
    )
    keys = bins.astype(np.int32 if rank_bits + bin_bits + node_bits < 32 else np.int64)
    keys <<= rank_bits
    keys |= (node << bin_bits + rank_bits | rank).astype(keys.dtype)
    keys.sort()
    bin_keys = keys >> rank_bits
    is_last = np.ones(keys.shape, bool)
    np.not_equal(bin_keys[:, 1:], bin_keys[:, :-1], out=is_last[:, :-1])
    bin_keys &= 2**bin_bits - 1
    keys &= 2**rank_bits - 1
    return bin_keys, keys, is_last


def _column_indices(flat_idx: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Convert flat indices to column indices. Uses floor division, which is much faster than modulo in NumPy."""
    return flat_idx - flat_idx // matrix.shape[1] * matrix.shape[1]


def _exclusive_cumsum(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of ``counts``."""
    return counts.cumsum() - counts


def _invert_cumsum(cumulative: np.ndarray) -> np.ndarray:
    """Recover the original values from a cumulative sum."""
    return np.concatenate([cumulative[:1], cumulative[1:] - cumulative[:-1]])


def _build_index_map(indices: np.ndarray, size: int) -> np.ndarray:
    """Return an array mapping each index to its position in ``indices``, or to -1 if absent."""
    index_map = np.full(size, -1)
    index_map[indices] = np.arange(len(indices))
    return index_map
