"""Helpers for Python workers: batch sizing, Arrow/NumPy list conversions, model broadcasts and file I/O."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of about this size, since the intermediate arrays are many times larger.
SLICE_BYTES = 4 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_OUTPUT_BATCH_ROWS = 2**15


class WorkerBroadcast[T]:
    """A bounded-size model that is broadcast once to each Python worker, so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, model: T):
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get(self) -> T:
        """Return this worker's copy of the model, deserializing it on first use."""
        cache = self._slot.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["pickled"])
        return cache["model"]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already sets a limit. Results are unaffected."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def map_texts(
    function: Callable[[pa.StringArray], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply ``function`` to slices of a text column as an Arrow UDF, treating nulls as empty strings."""

    def process_batch(batch: pa.Array) -> pa.Array:
        batch = fill_null_texts(batch)
        return pa.concat_arrays(
            [
                function(batch[rows])
                for rows in slice_by_size(byte_lengths(batch), SLICE_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()(texts)


def text_slices(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield size-bounded batch slices along with their texts, replacing null texts with empty strings."""
    for batch in batches:
        texts = fill_null_texts(batch[text_col])
        for rows in slice_by_size(byte_lengths(texts), SLICE_BYTES):
            yield batch[rows], texts[rows]


def fill_null_texts(texts: pa.Array) -> pa.StringArray:
    """Cast to string and replace nulls with empty strings."""
    return texts.cast(pa.string()).fill_null("")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into one or more contiguous slices. A slice exceeds ``limit`` by at most the size of its last row."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def coalesce_batches(
    chunks: Iterable[dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Combine small chunks, each a dictionary of columns, into larger record batches to reduce transfer overhead."""
    buffer, buffered_rows = [], 0
    for chunk in chain(chunks, [None]):
        if chunk is not None:
            buffer.append(chunk)
            buffered_rows += 1 + len(next(iter(chunk.values())))
        if buffer and (chunk is None or buffered_rows >= _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                {
                    name: np.concatenate([columns[name] for columns in buffer])
                    for name in buffer[0]
                }
            )
            buffer, buffered_rows = [], 0


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binaries(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array of each list's raw bytes from offsets and flat values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], lists.flatten().to_numpy()


def from_binaries(
    binaries: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a string or binary array without nulls."""
    binaries = (
        binaries
        if binaries.type in (pa.binary(), pa.string())
        else binaries.cast(pa.binary())
    )
    _, offsets_buffer, data_buffer = binaries.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binaries) + 1, 4 * binaries.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return (offsets - offsets[0]) // values.itemsize, values


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing by path or URI, creating its parent directory if needed."""
    filesystem, path = _resolve_file_system(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads by path or URI."""
    filesystem, path = _resolve_file_system(location)
    return filesystem.open_input_file(path)


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while PyArrow expects s3.
    if urlparse(location).scheme == "s3a":
        location = location.replace("s3a", "s3", 1)
    return fs.FileSystem.from_uri(location)
