"""Sequence packing that uses deficit round-robin to mix sources in their target proportions in every window.

Each source is a queue of tokens. In every round, each queue's deficit grows by its share of one window, and the queue
emits as many whole tokens as its deficit covers. The remainder carries over to the next round. The tokens form a single
stream that is split into windows, so only the last window can need padding.

After ``r`` rounds a queue has emitted ``floor(r * quantum)`` tokens. Each task can therefore compute the deficits left
by all earlier windows, wherever they are packed, without waiting for other tasks.

Only document lengths are shuffled to assign offsets. Token ids stay in shared storage until documents are split.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wagescope.llm.bpe import Codec
from wagescope.llm.tasks import (
    WorkerBroadcast,
    as_binaries,
    as_lists,
    create_file,
    lengths_to_offsets,
    open_file,
    concat_ranges,
    text_slices,
)
from wagescope.operators.ranking import running_totals
from wagescope.runtime.arrays import iter_sorted_groups
from wagescope.runtime.storage import qualify_path, new_run_path, store

WINDOW = 2048

# With more queues, each would get only a few tokens per window. The remaining, smallest sources share an extra queue.
SOURCE_QUEUES = 64

# Queues are split into buckets of about this many tokens, so that a large source is spread across many tasks.
STRETCH_TOKENS = 2**16

PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "ids array<int>"
)

# Approximate number of tokens per section of a token id file, and per task.
_SECTION_TOKENS = 2**20
_TASK_TOKENS = 2**24


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A deficit round-robin schedule over queues of ``totals`` tokens, credited with ``quanta`` tokens per round."""

    totals: np.ndarray
    quanta: np.ndarray

    def served(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens a queue has emitted after the given number of rounds."""
        return np.minimum(
            np.floor(rounds * self.quanta[queue]), self.totals[queue]
        ).astype(np.int64)

    def round_of(self, queue: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at ``offset``."""
        # The division can be off by one in either direction, so start low and increment.
        rounds = np.maximum(
            np.ceil((offset + 1) / self.quanta[queue]).astype(np.int64) - 2, 0
        )
        for _ in range(2):
            rounds += self.served(queue, rounds + 1) <= offset
        return rounds

    def position(self, queue: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return a token's stream position: its queue offset plus the tokens already emitted by other queues."""
        rounds = self.round_of(queue, offset)
        others = (
            self.served(other, rounds + (other < queue)) * (other != queue)
            for other in range(len(self.totals))
        )
        return offset + sum(others)

    def turns(
        self, queue: np.ndarray, start: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split runs of tokens at round boundaries. Return each segment's run index and starting queue offset."""
        first_round = self.round_of(queue, start)
        # A queue with a quantum below 1 emits one token at a time and skips the rounds in between.
        is_sparse = self.quanta[queue] < 1
        num_segments = np.where(
            is_sparse, count, self.round_of(queue, start + count - 1) - first_round + 1
        )
        run_idx = np.repeat(np.arange(len(start)), num_segments)
        round_starts = np.maximum(
            self.served(queue[run_idx], concat_ranges(first_round, num_segments)),
            start[run_idx],
        )
        return run_idx, np.where(
            is_sparse[run_idx], concat_ranges(start, num_segments), round_starts
        )


def pack_mixture(
    docs: DataFrame,
    codec: Codec,
    *,
    end_id: int,
    window: int = WINDOW,
    weights: Mapping[str, float] | None = None,
    ids_as_bytes: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and pack it into windows. Return one row per document piece, with schema ``PIECE_SCHEMA``.

    ``weights`` maps sources to their share of each window. Weights must be positive and sum to at most 1. Unlisted
    sources split the remainder in proportion to their size, so by default every window matches the corpus distribution.
    When a queue is exhausted, the others fill the windows proportionally: no token is dropped or repeated. Documents
    in a queue are ordered by hash, so the result does not depend on input partitioning or row order.

    Every document ends with ``end_id``, which is the only token for null or empty text. A null source is treated as its
    own source, a null ``doc_id`` is preserved, duplicate rows are packed once per occurrence, other columns are
    ignored, and empty input produces no rows.

    With ``ids_as_bytes``, ``ids`` holds little-endian uint32 bytes, which Spark transfers faster than arrays.
    """
    tokens = store(_tokenize_to_files(docs, codec, end_id))
    sources, schedule = _plan_schedule(tokens, window, weights or {})
    id_type = codec.id_type

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for section in iter_sorted_groups(batches, ["file", "section"]):
            yield _split_into_pieces(
                section, _read_ids(section, id_type), schedule, window, ids_as_bytes
            )

    queued = _assign_queue_offsets(tokens, _queue_index(sources), schedule.totals)
    num_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        int(schedule.totals.sum()) // _TASK_TOKENS,
    )
    partitioned = queued.withColumn(
        "section", expr(f"place div {_SECTION_TOKENS}")
    ).repartition(num_tasks, "file", "section")
    schema = (
        PIECE_SCHEMA.replace("array<int>", "binary") if ids_as_bytes else PIECE_SCHEMA
    )
    return partitioned.sortWithinPartitions("file", "place").mapInArrow(
        split_documents, schema
    )


def assemble_windows(pieces: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Assemble pieces into one row per window: ``sequence_id``, padded ``input_ids`` and piece start ``offsets``."""
    parts = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    flattened = parts.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )
    padded = concat("ids", array_repeat(lit(pad_id), window - size("ids")))
    return flattened.select("sequence_id", padded.alias("input_ids"), "offsets")


def _tokenize_to_files(docs: DataFrame, codec: Codec, end_id: int) -> DataFrame:
    """Write token ids to one file per task. Return each document's length, ``file`` and token offset (``place``)."""
    spark = docs.sparkSession
    broadcast_codec = WorkerBroadcast(spark, codec)
    output_dir = qualify_path(spark, new_run_path(spark, "token-ids"))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task attempt writes its own file, which only that attempt's rows reference.
        path = f"{output_dir}/{uuid.uuid4().hex}"
        tokens_written = 0
        with create_file(path) as file:
            for batch, texts in text_slices(batches, "text"):
                offsets, ids = broadcast_codec.get().encode_documents(texts, end_id)
                file.write(pa.py_buffer(ids))
                encoded = {
                    "doc_tokens": np.diff(offsets),
                    "ids": as_binaries(offsets, ids),
                }
                locations = {
                    "file": pa.repeat(path, len(batch)),
                    "place": tokens_written + offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "source": batch["source"],
                        **encoded,
                        **locations,
                    }
                )
                tokens_written += len(ids)

    input_df = docs.select(
        col("doc_id").cast("bigint"), col("source").cast("string"), "text"
    )
    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary, file string, place bigint"
    return (
        input_df.mapInArrow(encode_partition, schema)
        .withColumn("draw", xxhash64("doc_id", "ids"))
        .drop("ids")
    )


def _read_ids(docs: pa.RecordBatch, id_type: np.dtype) -> np.ndarray:
    """Read the token ids of documents stored contiguously in one file."""
    start = docs["place"][0].as_py()
    count = int(docs["doc_tokens"].to_numpy().sum())
    with open_file(docs["file"][0].as_py()) as file:
        return np.frombuffer(
            file.read_at(count * id_type.itemsize, start * id_type.itemsize), id_type
        )


def _plan_schedule(
    tokens: DataFrame, window: int, weights: Mapping[str, float]
) -> tuple[list[str | None], DeficitRoundRobin]:
    """Return the sources with a dedicated queue, and the schedule over those queues plus a final shared queue."""
    if (
        any(weight <= 0 for weight in weights.values())
        or sum(weights.values()) > 1 + 1e-9
    ):
        raise ValueError("Weights must be above 0, and add up to 1 at most.")
    sizes = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    weighted_first = coalesce(col("source").isin(list(weights)), lit(False)).desc()
    top_rows = (
        sizes.orderBy(weighted_first, desc("tokens"), "source")
        .limit(len(weights) + SOURCE_QUEUES)
        .collect()
    )
    corpus_tokens = tokens.agg(F.sum("doc_tokens")).first()[0] or 0

    totals = np.array(
        [
            *(row.tokens for row in top_rows),
            corpus_tokens - sum(row.tokens for row in top_rows),
        ]
    )
    shares = np.array([*(weights.get(row.source, 0.0) for row in top_rows), 0.0])
    unweighted_totals = np.where(shares == 0, totals, 0)
    if unweighted_totals.any():
        if math.isclose(shares.sum(), 1):
            raise ValueError(
                "The weights leave no share for the sources that they do not name."
            )
        shares += (1 - shares.sum()) * unweighted_totals / unweighted_totals.sum()
    return [row.source for row in top_rows], DeficitRoundRobin(
        totals, window * shares / (shares.sum() or 1)
    )


def _queue_index(sources: list[str | None]) -> Column:
    dedicated_queues = (
        when(col("source").eqNullSafe(source), index)
        for index, source in enumerate(sources)
    )
    return coalesce(*dedicated_queues, lit(len(sources)))


def _assign_queue_offsets(
    tokens: DataFrame, queue: Column, totals: np.ndarray
) -> DataFrame:
    """Add each document's ``queue`` and its starting token offset in that queue (``first``)."""
    num_buckets = lit([total // STRETCH_TOKENS + 1 for total in totals.tolist()])[
        col("queue")
    ]
    bucketed = tokens.withColumn("queue", queue).withColumn(
        "stretch", pmod("draw", num_buckets)
    )
    bucket_sizes = bucketed.groupBy("queue", "stretch").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    bucket_offsets = running_totals(bucket_sizes, ["stretch"], ["tokens"], by=["queue"])
    bucket_offsets = bucket_offsets.selectExpr(
        "queue", "stretch", "running_tokens - tokens AS earlier"
    )

    window_spec = Window.partitionBy("queue", "stretch").orderBy(
        "draw", "doc_id", "source"
    )
    running_total = F.sum("doc_tokens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = bucketed.join(bucket_offsets, ["queue", "stretch"])
    queue_offset = col("earlier") + running_total - col("doc_tokens")
    return joined.select(
        "doc_id",
        "source",
        "doc_tokens",
        "file",
        "place",
        "queue",
        queue_offset.alias("first"),
    )


def _split_into_pieces(
    docs: pa.RecordBatch,
    ids: np.ndarray,
    schedule: DeficitRoundRobin,
    window: int,
    as_bytes: bool,
) -> pa.RecordBatch:
    """Split documents at window boundaries and wherever another queue's tokens are interleaved."""
    queue, queue_offsets, doc_lengths = (
        docs[name].to_numpy() for name in ("queue", "first", "doc_tokens")
    )
    doc_offsets = lengths_to_offsets(doc_lengths)

    doc_idx, segment_offsets = schedule.turns(queue, queue_offsets, doc_lengths)
    starts = doc_offsets[doc_idx] + segment_offsets - queue_offsets[doc_idx]
    shift = schedule.position(queue[doc_idx], segment_offsets) - starts
    is_run_start = (segment_offsets == queue_offsets[doc_idx]) | (
        shift != np.roll(shift, 1)
    )
    doc_idx, starts, shift = (
        doc_idx[is_run_start],
        starts[is_run_start],
        shift[is_run_start],
    )

    first_window = (starts + shift) // window
    num_windows = (
        (np.append(starts[1:], len(ids)) - 1 + shift) // window - first_window + 1
    )
    sequence_ids = concat_ranges(first_window, num_windows)
    doc_idx, starts, shift = (
        np.repeat(values, num_windows) for values in (doc_idx, starts, shift)
    )
    bounds = np.append(np.maximum(starts, sequence_ids * window - shift), len(ids))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": bounds[:-1] - doc_offsets[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": sequence_ids,
            "offset": bounds[:-1] + shift - sequence_ids * window,
            "ids": (
                as_binaries(bounds, ids.astype("<u4"))
                if as_bytes
                else as_lists(bounds, ids.astype(np.int32))
            ),
        }
    )
