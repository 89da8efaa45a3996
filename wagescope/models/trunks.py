"""Train the upper levels (the trunk) of every tree by distributed histogram aggregation.

Rows are processed in chunks: the rows of one block at one node of one tree, packed into a single value. Each level
aggregates open (not yet split) nodes by fit, tree, node and bin, selects their splits, and routes chunks through them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import batched, count, groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import from_arrow_schema

from wagescope.models.splits import Cells, TreeParams, Nodes, find_best_splits
from wagescope.operators.joins import join_large_lookup
from wagescope.runtime.arrays import take_unchecked, scatter_add
from wagescope.runtime.bounded import collect_if_small, pin
from wagescope.runtime.storage import Store, checkpoint_and_release_shuffles

NODE_KEYS = ("fit", "tree", "node")

# Grow at least this many levels by aggregation, regardless of data size, so that no task gets all the rows of a tree.
MIN_LEVELS = 2

PARCEL_SCHEMA = pa.schema(
    {
        "fit": pa.int32(),
        "tree": pa.int32(),
        "node": pa.int64(),
        "is_open": pa.bool_(),
        "path": pa.list_(pa.float64()),
        "rows": pa.binary(),
    }
)

# A tally packs one task's distinct row count into its high 32 bits and their bootstrap weight into its low 32 bits.
_CELL_DTYPE = np.dtype([("bin", "<i4"), ("tally", "<i8"), ("total", "<i8")])
_ROW_COUNT_INCREMENT = 2**32

_HISTOGRAM_SCHEMA = "fit bigint, tree bigint, node bigint, cells binary"
_SPLIT_SCHEMA = (
    "fit int, tree int, node bigint, value double, gain double, slot bigint, feature bigint, cut bigint, "
    "left_is_open boolean, right_is_open boolean"
)
_PARCELS_PER_BATCH = 256
_BYTES_PER_BATCH = 2**22
_MAX_HISTOGRAM_CELLS = 2**22
_CELLS_PER_BATCH = 2**18
_SPLIT_CACHE_SIZE = 2**10

# Takes a tree and row indices within a block, and returns the indices and rows included in the bootstrap sample.
BootstrapSampler = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]


class NodeChunk(NamedTuple):
    """A chunk of ``rows`` at a node, whether the node is still open, and the ``path`` of visited node values.

    Rows that reach a leaf of the trunk are assigned the leaf's negated node number.
    """

    fit: int
    tree: int
    node: int
    is_open: bool
    path: list[float]
    rows: np.ndarray

    @property
    def key(self) -> tuple[int, int, int]:
        """The values of ``NODE_KEYS``."""
        return self[:3]


@dataclass(frozen=True)
class NodeChunkSource:
    """A source ``table``, a function that decodes its batches into chunks, and collected splits (``listed``) to apply.

    Chunk rows have the type ``dtype``. If ``draw`` is set, chunks start as whole blocks shared by all trees. It is
    called once per block and returns that block's bootstrap sampler.
    """

    table: DataFrame
    unpack: Callable[[Iterable[pa.RecordBatch]], Iterator[NodeChunk]]
    dtype: np.dtype
    growth: TreeParams
    draw: Callable[[np.ndarray], BootstrapSampler] | None = None
    listed: tuple[pa.Table, ...] = ()

    def packed(self) -> DataFrame:
        """Return a DataFrame with one row per serialised chunk."""
        read_chunks = self.reader(only_open=False)
        return self.table.mapInArrow(
            lambda batches: pack(read_chunks(batches)), from_arrow_schema(PARCEL_SCHEMA)
        )

    def reader(
        self, *, only_open: bool
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[NodeChunk]]:
        """Return a function that routes a task's chunks through the collected splits, optionally only to open nodes."""
        unpack = self.unpack
        params = self.growth
        make_sampler = self.draw
        levels = self.listed

        def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[NodeChunk]:
            splits_by_node = {
                (row["fit"], row["tree"], row["node"]): row
                for level in levels
                for row in level.to_pylist()
            }
            open_ancestors = (
                _find_open_node_ancestors(splits_by_node) if only_open else None
            )
            rows = None
            for chunk in unpack(batches):
                if chunk.rows is not rows:
                    rows = chunk.rows
                    get_right_mask = _make_right_mask_fn(rows, params)
                    sampler = make_sampler(rows) if make_sampler else None
                yield from _route_rows(
                    chunk, splits_by_node, get_right_mask, open_ancestors, sampler
                )

        return read_chunks

    def follow(self, splits: DataFrame, persist: Store) -> Self:
        """Route rows through a level of ``splits``, collecting them if small or else joining to persisted chunks."""
        dtype = self.dtype
        params = self.growth
        collected_splits = collect_if_small(splits)

        def route_joined_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[NodeChunk]:
            for batch in batches:
                for chunk, split in zip(
                    unpack_chunks(batch, dtype), batch["split"].to_pylist()
                ):
                    yield from _route_rows(
                        chunk,
                        {chunk.key: split},
                        _make_right_mask_fn(chunk.rows, params),
                    )

        if collected_splits is not None:
            return replace(self, listed=(*self.listed, collected_splits.toArrow()))
        lookup_df = splits.select(*NODE_KEYS, struct("*").alias("split"))
        joined_df = join_large_lookup(persist(self.packed()), lookup_df, NODE_KEYS)
        return replace(
            self, table=joined_df, unpack=route_joined_chunks, draw=None, listed=()
        )


def pack(chunks: Iterable[NodeChunk]) -> Iterator[pa.RecordBatch]:
    """Serialise chunks into Arrow record batches with ``PARCEL_SCHEMA``."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk._replace(rows=chunk.rows.tobytes()))
        buffered_bytes += chunk.rows.nbytes
        if len(buffer) == _PARCELS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(map(list, zip(*buffer))), PARCEL_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), PARCEL_SCHEMA)


def unpack_chunks(batch: pa.RecordBatch, dtype: np.dtype) -> Iterator[NodeChunk]:
    """Deserialise the chunks in a record batch produced by ``pack``."""
    for *fields, row_bytes in zip(
        *(batch[name].to_pylist() for name in NodeChunk._fields)
    ):
        yield NodeChunk(*fields, np.frombuffer(row_bytes, dtype))


def grow_trunks(
    source: NodeChunkSource, max_task_rows: int, persist: Store
) -> list[DataFrame]:
    """Grow trees until no splittable node has more than ``max_task_rows`` rows. Return the splits of each level."""
    levels = []
    for depth in count(1):
        max_rows = max_task_rows if depth >= MIN_LEVELS else 0
        levels.append(
            pin(
                checkpoint_and_release_shuffles(
                    _choose_splits(
                        _compute_partial_histograms(source), source.growth, max_rows
                    )
                )
            )
        )
        if levels[-1].where("left_is_open OR right_is_open").isEmpty():
            return levels
        source = source.follow(levels[-1], persist)


def _find_open_node_ancestors(splits_by_node: dict[tuple, dict]) -> set[tuple]:
    """Return the keys of all ancestors of the nodes that still need to be split."""
    ancestors = set()
    for (fit, tree, node), split in splits_by_node.items():
        for side, is_open in enumerate((split["left_is_open"], split["right_is_open"])):
            if is_open and (fit, tree, 2 * node + side) not in splits_by_node:
                ancestors.update(
                    (fit, tree, node >> shift) for shift in range(node.bit_length())
                )
    return ancestors


def _make_right_mask_fn(
    rows: np.ndarray, params: TreeParams
) -> Callable[[int, int], np.ndarray]:
    """Return a cached function that maps a feature and cut to a bitmask of the rows routed to the right child."""
    get_column = lru_cache(None)(
        lambda feature: np.ascontiguousarray(rows["bins"][:, feature])
    )

    @lru_cache(_SPLIT_CACHE_SIZE)
    def get_right_mask(feature: int, cut: int) -> np.ndarray:
        return np.packbits(params.goes_right(get_column(feature), feature, cut))

    return get_right_mask


def _iter_terminal_masks(
    chunk: NodeChunk,
    splits_by_node: dict,
    get_right_mask: Callable,
    open_ancestors: set[tuple] | None,
) -> Iterator[NodeChunk]:
    """Yield a chunk per terminal node, with ``rows`` replaced by a bitmask of the rows that reach it."""
    fit, tree, *initial_state, rows = chunk
    stack = [(*initial_state, np.packbits(np.ones(len(rows), bool)))]
    while stack:
        node, is_open, path, mask = stack.pop()
        if (split := splits_by_node.get((fit, tree, node))) is None:
            if is_open or open_ancestors is None:
                yield NodeChunk(fit, tree, node, is_open, path, mask)
        elif open_ancestors is None or (fit, tree, node) in open_ancestors:
            path = [*path, split["value"]]
            if split["feature"] is None:
                yield NodeChunk(fit, tree, -node, False, path, mask)
                continue
            right_mask = mask & get_right_mask(split["feature"], split["cut"])
            stack.append((2 * node, split["left_is_open"], path, mask ^ right_mask))
            stack.append((2 * node + 1, split["right_is_open"], path, right_mask))


def _route_rows(
    chunk: NodeChunk,
    splits_by_node: dict,
    get_right_mask: Callable,
    open_ancestors: set[tuple] | None = None,
    sampler: BootstrapSampler | None = None,
) -> Iterator[NodeChunk]:
    """Route rows to their terminal nodes. If ``open_ancestors`` is set, traverse only those and yield only open nodes.

    Terminal nodes are numbered from 1. Each row's ID is built bit by bit from the masks, so rows are copied only once.
    """
    terminals, bit_planes = [], {}
    for terminal_id, (*terminal, mask) in enumerate(
        _iter_terminal_masks(chunk, splits_by_node, get_right_mask, open_ancestors), 1
    ):
        terminals.append(terminal)
        for bit in range(terminal_id.bit_length()):
            if terminal_id >> bit & 1:
                bit_planes[bit] = bit_planes[bit] | mask if bit in bit_planes else mask
    if not terminals:
        return
    terminal_ids = np.zeros(len(chunk.rows), np.min_scalar_type(len(terminals)))
    for bit in sorted(bit_planes, reverse=True):
        terminal_ids += terminal_ids + np.unpackbits(
            bit_planes[bit], count=len(terminal_ids)
        )
    row_idx = np.flatnonzero(terminal_ids > 0)
    if len(terminals) > 1:
        row_idx = take_unchecked(
            row_idx, np.argsort(take_unchecked(terminal_ids, row_idx), kind="stable")
        )
    row_idx, rows = (
        sampler(chunk.tree, row_idx)
        if sampler
        else (row_idx, take_unchecked(chunk.rows, row_idx))
    )
    offsets = (
        take_unchecked(terminal_ids, row_idx)
        .searchsorted(np.arange(len(terminals) + 1, dtype=terminal_ids.dtype), "right")
        .tolist()
    )
    yield from (
        NodeChunk(*terminal, rows[start:stop])
        for terminal, start, stop in zip(terminals, offsets, offsets[1:])
        if stop > start
    )


def _compute_partial_histograms(source: NodeChunkSource) -> DataFrame:
    """Compute each task's partial histograms of the open nodes, with the non-empty bins packed into ``cells``.

    Only a node's sampled features are aggregated, plus the first feature, which provides the node totals.
    """
    read_chunks = source.reader(only_open=True)
    params = source.growth
    bins = source.growth.bins

    def pack_cells(histogram: np.ndarray) -> bytes:
        nonempty_bins = np.flatnonzero(histogram[0])
        return np.rec.fromarrays(
            [nonempty_bins, *histogram[:, nonempty_bins]], _CELL_DTYPE
        ).tobytes()

    def to_batches(histograms: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for keys in batched(histograms, _PARCELS_PER_BATCH):
            columns = [*zip(*keys), [pack_cells(histograms[key]) for key in keys]]
            yield pa.record_batch(list(map(pa.array, columns)), [*NODE_KEYS, "cells"])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms, features_by_node = {}, {}
        for chunk in read_chunks(batches):
            if chunk.key not in histograms:
                histograms[chunk.key] = np.zeros((2, bins.count), np.int64)
                features_by_node[chunk.key] = {0} | params.tried_features(
                    chunk.tree, chunk.node
                )
            weights, (tallies, label_sums) = (
                chunk.rows["draws"].astype(np.int64),
                histograms[chunk.key],
            )
            row_tallies = weights + _ROW_COUNT_INCREMENT
            weighted_labels = weights * chunk.rows["label"]
            bins_by_feature = chunk.rows["bins"].T
            for feature in features_by_node[chunk.key]:
                bin_idx = bins_by_feature[feature].astype(np.intp)
                offset = bins.starts[feature]
                np.add.at(tallies[offset:], bin_idx, row_tallies)
                np.add.at(label_sums[offset:], bin_idx, weighted_labels)
            if len(histograms) * bins.count >= _MAX_HISTOGRAM_CELLS:
                yield from to_batches(histograms)
                histograms, features_by_node = {}, {}
        yield from to_batches(histograms)

    return source.table.mapInArrow(aggregate_partition, _HISTOGRAM_SCHEMA)


def _merge_histograms(
    batches: Iterable[pa.RecordBatch], bin_count: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Merge partial histograms sorted by node. Yield each node's key and per-bin row counts, weights and label sums."""
    records = (
        record for batch in batches for record in zip(*batch.to_pydict().values())
    )
    for key, group in groupby(records, lambda record: record[:-1]):
        histogram = np.zeros((3, bin_count), np.int64)
        for *_, packed in group:
            cells = np.frombuffer(packed, _CELL_DTYPE)
            histogram[:, cells["bin"]] += (
                *np.divmod(cells["tally"], _ROW_COUNT_INCREMENT),
                cells["total"],
            )
        yield key, histogram


def _choose_splits(
    histogram_df: DataFrame, params: TreeParams, max_rows: int
) -> DataFrame:
    """Return one row per node with its value and best split. The split fields are null for leaves."""

    def build_split_batch(
        histograms: Iterable[tuple[tuple, np.ndarray]],
    ) -> pa.RecordBatch:
        keys, stats = map(np.array, zip(*histograms))
        node_idx, bin_idx = np.nonzero(stats[:, 0])
        cells = Cells(node_idx, bin_idx, *stats[node_idx, :, bin_idx].T)
        (fit, tree, node_id), is_first_feature = (
            keys.T,
            cells.bin < params.bins.sizes[0],
        )
        nodes = Nodes(
            tree,
            node_id,
            *(
                scatter_add(cells.node, sums * is_first_feature, len(fit))
                for sums in cells[2:]
            ),
        )
        splits = find_best_splits(nodes, cells, params)
        split_columns = {
            "gain": splits.gain,
            "slot": params.slots(splits.feature, splits.cut),
            "feature": splits.feature.astype(np.int64),
            "cut": splits.cut,
            "left_is_open": splits.left_rows > max_rows,
            "right_is_open": nodes.rows[splits.node] - splits.left_rows > max_rows,
        }
        has_split = np.isin(np.arange(len(fit)), splits.node)
        split_idx = pa.array(np.cumsum(has_split) - 1, mask=~has_split)
        node_columns = {
            "fit": fit.astype(np.int32),
            "tree": tree.astype(np.int32),
            "node": node_id,
            "value": nodes.values,
        }
        return pa.record_batch(
            node_columns
            | {
                name: pa.array(values).take(split_idx)
                for name, values in split_columns.items()
            }
        )

    def choose_partition_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bin_count = params.bins.count
        return map(
            build_split_batch,
            batched(
                _merge_histograms(batches, bin_count),
                max(1, _CELLS_PER_BATCH // bin_count),
            ),
        )

    return (
        histogram_df.repartition(*NODE_KEYS)
        .sortWithinPartitions(*NODE_KEYS)
        .mapInArrow(choose_partition_splits, _SPLIT_SCHEMA)
    )
