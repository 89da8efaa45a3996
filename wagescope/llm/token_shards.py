"""Memory-mappable binary shards of token ids for training, packed so that documents are split only when necessary.

A shard is a pair of NumPy files:

``<shard>.ids.npy``
    The token id matrix, one padded sequence per row.
``<shard>.index.npz``
    ``position_ids`` is a matrix of the same shape that restarts at 0 in every segment and is 0 in the padding.
    ``cu_seqlens`` holds each row's cumulative segment lengths, starting from 0, with row ``r`` at
    ``row_offsets[r]:row_offsets[r + 1]``. ``doc_ids``, ``has_doc_id`` and ``doc_starts`` (the token offset within the
    document) have one entry per segment, in the same order.

The Parquet table ``manifest`` lists the shards. Every task attempt writes to unique file names, and Spark commits the
rows of only one attempt, so orphaned files from a lost executor are never read.
"""

import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wagescope.llm.best_fit import best_fit_decreasing
from wagescope.llm.bpe import Codec
from wagescope.llm.tasks import (
    WorkerBroadcast,
    as_lists,
    create_file,
    from_lists,
    lengths_to_offsets,
    open_file,
    concat_ranges,
    slice_by_size,
    text_slices,
)
from wagescope.runtime.arrays import to_list_array
from wagescope.runtime.storage import qualify_path, materialize_parquet

SEQUENCE_LENGTH = 2048
SHARD_TOKENS = 8 * 2**20

MANIFEST_SCHEMA = "shard string, sequences bigint, segments bigint, tokens bigint"
SEQUENCE_SCHEMA = (
    "shard string, row bigint, input_ids array<int>, position_ids array<int>, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_starts array<bigint>"
)

_TOKENS_PER_BATCH = 2**19


def write_token_shards(
    docs: DataFrame,
    codec: Codec,
    shard_dir: str,
    *,
    end_id: int,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize ``text``, write best-fit packed shards to the new directory ``shard_dir``, and return the manifest.

    No shuffle is needed: each task packs its documents in pools of about ``shard_tokens`` tokens, one shard per pool.
    Every document ends with ``end_id``, which is the only token of a null or empty text. Only documents longer than
    ``sequence_length`` are split, into full sequences and a remainder. Duplicate rows are preserved, a null ``doc_id``
    stays null, other columns are ignored, and empty input produces an empty manifest.
    """
    broadcast_codec = WorkerBroadcast(docs.sparkSession, codec)
    uri = qualify_path(docs.sparkSession, shard_dir)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            offsets, ids = broadcast_codec.get().encode_documents(texts, end_id)
            batch = pa.record_batch(
                {"doc_id": rows["doc_id"], "ids": as_lists(offsets, ids)}
            )
            yield from (
                batch[row_slice]
                for row_slice in slice_by_size(np.diff(offsets), shard_tokens)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_document_pools(tokenize_batches(batches), shard_tokens):
            matrix, index = _pack_documents(pool, sequence_length, pad_id)
            shard = f"shard-{uuid.uuid4().hex}"
            _save_shard(f"{uri}/{shard}", matrix, index)
            stats = {
                "sequences": len(matrix),
                "segments": len(index["doc_ids"]),
                "tokens": len(pool["ids"].flatten()),
            }
            yield pa.RecordBatch.from_pylist([{"shard": shard, **stats}])

    manifest = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    return materialize_parquet(manifest, f"{shard_dir}/manifest")


def read_token_shards(manifest: DataFrame, shard_dir: str) -> DataFrame:
    """Read the shards listed in ``manifest``, returning one row per sequence with schema ``SEQUENCE_SCHEMA``."""
    uri = qualify_path(manifest.sparkSession, shard_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].to_pylist():
                yield from _iter_sequence_batches(shard, *_load_shard(f"{uri}/{shard}"))

    # Repartition because the manifest is so small that a single task would otherwise read every shard.
    return (
        manifest.select("shard")
        .repartition(max(1, manifest.count()))
        .mapInArrow(read_partition, SEQUENCE_SCHEMA)
    )


def _iter_document_pools(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_tokens = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_tokens += len(batch["ids"].flatten())
        if buffered_tokens >= target_tokens:
            pool = pa.concat_batches(buffer)
            buffer = []
            buffered_tokens = 0
            yield pool
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_documents(
    pool: pa.RecordBatch, seq_len: int, pad_id: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Pack a pool of documents into sequences and return the token id matrix and its index."""
    doc_offsets, ids = from_lists(pool["ids"])
    doc_sizes = np.diff(doc_offsets)
    segment_counts = -(-doc_sizes // seq_len)
    doc_idx = np.repeat(np.arange(len(pool)), segment_counts)
    start = concat_ranges(np.zeros_like(segment_counts), segment_counts) * seq_len
    size = np.minimum(doc_sizes[doc_idx] - start, seq_len)
    row, offset = best_fit_decreasing(size, seq_len)
    order = np.lexsort((offset, row))
    doc_idx, start, size, row, offset = (
        values[order] for values in (doc_idx, start, size, row, offset)
    )

    matrix = np.full((row[-1] + 1, seq_len), pad_id, ids.dtype)
    position_range = np.arange(seq_len, dtype=np.min_scalar_type(seq_len))
    position_ids = np.zeros(matrix.shape, position_range.dtype)
    for src, count, row_idx, dst in np.column_stack(
        [doc_offsets[doc_idx] + start, size, row, offset]
    ).tolist():
        matrix[row_idx, dst : dst + count] = ids[src : src + count]
        position_ids[row_idx, dst : dst + count] = position_range[:count]

    doc_ids = pool["doc_id"].take(doc_idx)
    return matrix, {
        "position_ids": position_ids,
        "cu_seqlens": np.insert(offset + size, np.flatnonzero(offset == 0), 0).astype(
            np.int32
        ),
        "row_offsets": lengths_to_offsets(np.bincount(row) + 1),
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "has_doc_id": doc_ids.is_valid().to_numpy(zero_copy_only=False),
        "doc_starts": start,
    }


def _save_shard(
    path_prefix: str, matrix: np.ndarray, index: dict[str, np.ndarray]
) -> None:
    with create_file(f"{path_prefix}.ids.npy") as file:
        np.save(file, matrix)
    # Build the archive in memory because writing it requires seeks, which object stores do not support.
    archive = io.BytesIO()
    np.savez_compressed(archive, **index)
    with create_file(f"{path_prefix}.index.npz") as file:
        file.write(archive.getbuffer())


def _load_shard(path_prefix: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    with open_file(f"{path_prefix}.ids.npy") as ids_file, open_file(
        f"{path_prefix}.index.npz"
    ) as index_file:
        return np.load(ids_file), dict(np.load(io.BytesIO(index_file.read())))


def _iter_sequence_batches(
    shard: str, matrix: np.ndarray, index: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    segment_offsets = index["row_offsets"] - np.arange(len(matrix) + 1)
    segment_columns = {
        "cu_seqlens": as_lists(index["row_offsets"], index["cu_seqlens"]),
        "doc_ids": as_lists(
            segment_offsets, pa.array(index["doc_ids"], mask=~index["has_doc_id"])
        ),
        "doc_starts": as_lists(segment_offsets, index["doc_starts"]),
    }
    for rows in slice_by_size(np.full(len(matrix), matrix.shape[1]), _TOKENS_PER_BATCH):
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard, rows.stop - rows.start),
                "row": np.arange(rows.start, rows.stop),
                "input_ids": to_list_array(matrix[rows].astype(np.int32)),
                "position_ids": to_list_array(
                    index["position_ids"][rows].astype(np.int32)
                ),
                **{name: column[rows] for name, column in segment_columns.items()},
            }
        )
