"""Cache a DataFrame on the executors as blocks of NumPy arrays, for algorithms that scan it hundreds of times.

This is the only module that computes with the RDD API: a pass over cached blocks avoids query planning and conversion,
and its partial results can be tree-reduced. Only aggregates whose size depends on the model are collected to the
driver. A lost block is recomputed from the source DataFrame or the latest checkpoint.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from wagescope.runtime.arrays import rebatch, iter_sorted_groups, to_numpy
from wagescope.runtime.storage import RollingCheckpoint, ensure_checkpoint_dir

Block = dict[str, np.ndarray]
PartialSums = tuple[np.ndarray, ...]

BLOCK_ROWS = 10_000

# Maximum number of partial results merged by a single task or by the driver.
MAX_FAN_IN = 16
# Partial results whose total size exceeds this are fully reduced on the executors before being collected.
MAX_FETCHED_BYTES = 128 * 2**20
UPDATES_PER_CHECKPOINT = 8

# Blocks are already pickled. A serialized storage level would decompress and copy them on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# More GC-tracked objects than this at the start of a task indicates newly imported libraries.
_GC_FREEZE_THRESHOLD = 20_000


class CachedBlocks:
    """A DataFrame cached as blocks, each a dict of column arrays. Use as a context manager to release the cache.

    With ``by``, each value of that column forms one block; partitions must be sorted by it. With ``block_rows``,
    batches are combined into blocks of that many rows.
    """

    def __init__(
        self,
        df: DataFrame,
        prepare: Callable[[Block], Block] = dict,
        by: str | None = None,
        block_rows: int = 0,
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(start, BLOCK_ROWS)
                for batch in batches
                for start in range(0, len(batch), BLOCK_ROWS)
            )
            chunks = rebatch(batches, block_rows) if block_rows else chunks
            for chunk in iter_sorted_groups(batches, [by]) if by else chunks:
                block = prepare(
                    {name: to_numpy(chunk[name]) for name in chunk.schema.names}
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        ensure_checkpoint_dir(df.sparkSession)
        serialized_rdd = df.mapInArrow(serialize_blocks, "block binary").rdd
        self._blocks = serialized_rdd.map(lambda row: pickle.loads(row.block)).persist(
            _STORAGE_LEVEL
        )
        self._partitions = serialized_rdd.getNumPartitions()
        self._sums_are_large = False
        self._superseded = []
        self._updates = 0
        self._checkpoints = RollingCheckpoint(df.sparkSession)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._superseded.append(self._blocks)
        self._release_superseded()
        self._checkpoints.clear()

    def sum(self, aggregate: Callable[[Block], PartialSums]) -> PartialSums:
        """Apply ``aggregate`` to every block in one pass and sum the resulting arrays element-wise.

        If the partial results are too large to collect, this pass is rerun with a full reduce on the executors, which
        all later passes use directly.
        """

        def sum_partition(blocks: Iterator[Block]) -> list[PartialSums]:
            _freeze_gc()
            first = next(blocks, None)
            return (
                []
                if first is None
                else [
                    reduce(_add_partial_sums, map(aggregate, blocks), aggregate(first))
                ]
            )

        partials = self._blocks.mapPartitions(sum_partition)
        collected = (
            None
            if self._sums_are_large
            else _reduce_and_collect(partials, self._partitions, MAX_FAN_IN)
        )
        if collected is None:
            self._sums_are_large, collected = True, _reduce_and_collect(
                partials, self._partitions, 1
            )
        self._release_superseded()
        self._checkpoints.prune()
        return reduce(_add_partial_sums, collected)

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Lazily apply ``transform`` to every block. It runs as part of the next pass."""
        self._superseded.append(self._blocks)
        self._blocks = self._blocks.map(transform).persist(_STORAGE_LEVEL)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._checkpoints.mark(self._blocks)

    def _release_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


def _reduce_and_collect(
    partials: RDD, num_partitions: int, max_partitions: int
) -> list[PartialSums] | None:
    """Tree-reduce partial results to at most ``max_partitions`` partitions and collect them.

    Return None if several partitions remain and any result exceeds its share of ``MAX_FETCHED_BYTES``.
    """
    while num_partitions > max_partitions:
        num_partitions = math.ceil(num_partitions / MAX_FAN_IN)
        keyed = partials.mapPartitionsWithIndex(
            lambda index, items: ((index // MAX_FAN_IN, sums) for sums in items)
        )
        partials = keyed.reduceByKey(
            _add_partial_sums, num_partitions, partitionFunc=int
        ).values()
    max_bytes = MAX_FETCHED_BYTES / num_partitions if num_partitions > 1 else math.inf
    collected = partials.map(
        lambda sums: sums if _size_in_bytes(sums) <= max_bytes else None
    ).collect()
    return None if any(sums is None for sums in collected) else collected


def _size_in_bytes(sums: PartialSums) -> int:
    return sum(np.asarray(part).nbytes for part in sums)


def _freeze_gc() -> None:
    """Exclude library objects from the worker's GC after each task, as scanning them takes longer than a pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _add_partial_sums(left: PartialSums, right: PartialSums) -> PartialSums:
    return tuple(np.add(a, b, dtype=np.float64) for a, b in zip(left, right))
