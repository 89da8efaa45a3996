"""Arrow columns and NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the multipliers of SplitMix64.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A null-free column as an array; a column of equally long lists as a matrix with one row per list."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_list(values.type):
        return to_numpy(values.flatten()).reshape(len(values), -1 if len(values) else 0)
    return values.to_numpy(zero_copy_only=False)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size``, and a last one with the rest."""
    held, room = [], size
    for batch in batches:
        while len(batch) >= room:
            yield pa.concat_batches([*held, batch.slice(0, room)])
            batch, held, room = batch.slice(room), [], size
        held.append(batch)
        room -= len(batch)
    if room < size:
        yield pa.concat_batches(held)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The runs of rows that agree in the null-free ``keys``, one run at a time."""
    held, held_key = [], None
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        cuts = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        )
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            key = [column[start] for column in columns]
            if held and key != held_key:
                yield held[0] if len(held) == 1 else pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            held_key = key
    if held:
        yield pa.concat_batches(held)


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """``take`` for places that are known to exist. NumPy is up to twice as fast when it need not reject others."""
    return values.take(places, axis, mode="wrap")


def scatter_add(places: np.ndarray, amounts: np.ndarray, size: int) -> np.ndarray:
    """Add each amount to its place, or to each place in its row of a matrix. The place -1 is ignored."""
    sums = np.zeros(size + 1, amounts.dtype)
    np.add.at(
        sums,
        places.ravel(),
        amounts.repeat(places.shape[1]) if places.ndim > 1 else amounts,
    )
    return sums[:-1]


def hash_keys(*keys: np.ndarray | int, after: np.ndarray | None = None) -> np.ndarray:
    """A well-mixed 64-bit hash of each combination of integers. ``after`` is the hash of keys that come before them."""
    state = np.zeros(1, np.uint64) if after is None else after
    for key in keys:
        state = state + _GOLDEN + np.asarray(key).astype(np.uint64, copy=False)
        for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
            state ^= state >> np.uint64(shift)
            state *= multiplier
        state ^= state >> np.uint64(31)
    return state
