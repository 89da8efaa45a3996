"""Aggregation of tree predictions per row. Partial sums are shuffled as one packed binary value per bucket of rows.

Each row is identified by its ``place``, which encodes its bucket number and its offset in that bucket. Votes can
therefore be summed without sorting, and matched to the bucket's passthrough columns without a join.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from wagescope.models.trunks import NodeChunk

BUCKET_ROWS = 2**17

VOTE_SCHEMA = "bucket bigint, votes binary, carried binary"

_VOTES_PER_BATCH = 2**20


@dataclass(frozen=True)
class VoteAccumulator:
    """Sums votes at each of ``depths``, keyed by row and the smallest forest in ``sizes`` that includes the tree."""

    sizes: list[int]
    depths: list[int]
    bucket_rows: int

    def cast(
        self, scored_chunks: Iterable[tuple[NodeChunk, list]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack the predictions for each chunk of rows into ``VOTE_SCHEMA`` record batches."""
        buffers, vote_count = defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            while buffers:
                bucket, parts = buffers.popitem()
                votes = np.frombuffer(b"".join(parts), self._vote)
                has_duplicates = (
                    len(votes) > votes["entry"].max() // len(self.sizes) + 1
                )
                yield _to_vote_batch(
                    bucket, self._by_entry([votes]) if has_duplicates else votes
                )

        for chunk, predictions in scored_chunks:
            if (size_index := np.searchsorted(self.sizes, chunk.tree, "right")) < len(
                self.sizes
            ):
                votes, buckets = (
                    np.empty(len(chunk.rows), self._vote),
                    chunk.rows["place"] // self.bucket_rows,
                )
                votes["entry"] = (
                    chunk.rows["place"] - buckets * self.bucket_rows
                ) * len(self.sizes) + size_index
                votes["trees"], votes["sums"] = 1, np.transpose(predictions)
                for start, stop in pairwise(
                    [0, *np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(votes)]
                ):
                    buffers[buckets[start]].append(votes[start:stop].tobytes())
                vote_count += len(votes)
            if vote_count >= _VOTES_PER_BATCH:
                yield from flush()
                vote_count = 0
        yield from flush()

    def add_up(self, votes_df: DataFrame, num_partitions: int) -> DataFrame:
        """Merge ``VOTE_SCHEMA`` rows into one row per bucket."""

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, vote_rows in groupby(
                _iter_vote_rows(batches), lambda row: row[0]
            ):
                buffer, vote_count, passthrough = [], 0, None
                for _, votes, row_passthrough in vote_rows:
                    if vote_count >= _VOTES_PER_BATCH:
                        buffer, vote_count = [self._by_entry(buffer)], 0
                    buffer.append(np.frombuffer(votes or b"", self._vote))
                    vote_count = vote_count + len(buffer[-1])
                    passthrough = passthrough or row_passthrough
                yield _to_vote_batch(bucket, self._by_entry(buffer), passthrough)

        partitioned = votes_df.repartitionById(
            num_partitions, pmod("bucket", num_partitions).cast("int")
        )
        return partitioned.sortWithinPartitions("bucket").mapInArrow(merge, VOTE_SCHEMA)

    def means(self, merged: DataFrame, passthrough_schema: StructType) -> DataFrame:
        """Return each row's passthrough columns and mean vote (``score``) for every ``trees`` and ``depth`` pair."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, votes, passthrough in _iter_vote_rows(batches):
                rows = pa.ipc.open_stream(passthrough).read_next_batch()
                sums = self._sums(
                    [np.frombuffer(votes, self._vote)], len(rows) * len(self.sizes)
                )
                for size, (tree_counts, *totals) in zip(
                    self.sizes, _cumsum_by_forest_size(sums, len(self.sizes))
                ):
                    for depth, total in zip(self.depths, totals):
                        param_arrays = (
                            pa.array(np.full(len(rows), value, np.int32))
                            for value in (size, depth)
                        )
                        score = pa.array(
                            total / np.maximum(tree_counts, 1), mask=tree_counts == 0
                        )
                        yield pa.record_batch(
                            [*rows.columns, *param_arrays, score], schema.names
                        )

        schema = StructType(
            [
                *passthrough_schema,
                *StructType.fromDDL("trees int, depth int, score double"),
            ]
        )
        return merged.mapInArrow(unpack, schema)

    @property
    def _vote(self) -> np.dtype:
        """The dtype of a vote record. ``entry`` encodes the row's offset in its bucket and the forest size index."""
        return np.dtype(
            [("entry", "<i4"), ("trees", "<i4"), ("sums", "<f8", (len(self.depths),))]
        )

    def _sums(self, parts: list[np.ndarray], min_entries: int = 0) -> np.ndarray:
        """Return tree counts, then vote sums, by entry. Values are whole numbers, so sums are order-independent."""
        votes = np.concatenate([part.view(np.uint8) for part in parts]).view(self._vote)
        entry = votes["entry"].astype(np.intp)
        return np.array(
            [
                np.bincount(entry, weights, min_entries)
                for weights in (votes["trees"], *votes["sums"].T)
            ]
        )

    def _by_entry(self, parts: list[np.ndarray]) -> np.ndarray:
        sums = self._sums(parts)
        entries = np.flatnonzero(sums[0] > 0)
        votes = np.empty(len(entries), self._vote)
        votes["entry"], votes["trees"], votes["sums"] = (
            entries,
            sums[0].take(entries),
            sums[1:].take(entries, axis=1).T,
        )
        return votes


def serialize_passthrough_columns(batch: pa.RecordBatch) -> bytes:
    """Serialize a bucket's passthrough columns as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _cumsum_by_forest_size(sums: np.ndarray, num_sizes: int) -> np.ndarray:
    """Return cumulative sums over forest sizes, indexed as [size, sum, row]."""
    return sums.reshape(len(sums), -1, num_sizes).transpose(2, 0, 1).cumsum(axis=0)


def _to_vote_batch(
    bucket: int, votes: np.ndarray, passthrough: bytes | None = None
) -> pa.RecordBatch:
    values = {
        "votes": [votes.tobytes()],
        "carried": pa.array([passthrough], pa.binary()),
    }
    return pa.record_batch({"bucket": [bucket], **values})


def _iter_vote_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in zip(batch["bucket"], batch["votes"], batch["carried"]):
            yield [value.as_py() for value in row]
