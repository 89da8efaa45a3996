"""Subtree serialization. Only splits and leaf sums are stored; node values and gains are recomputed on load."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from wagescope.models.branches import NO_CUT, NODE

_SPLIT_FIELDS = ("feature", "cut")
_LEAF_FIELDS = ("draws", "total")
_HEADER_BYTES = 8


def serialize_subtree(subtree: np.ndarray) -> np.ndarray:
    """Serialize a subtree to a few bytes per node. Nodes are stored breadth-first, so they need no child pointers."""
    levels = [np.zeros(1, np.intp)]
    has_split = subtree["cut"] != NO_CUT
    while len(levels[-1]):
        levels.append(subtree["children"][levels[-1][has_split[levels[-1]]]].ravel())
    order = np.concatenate(levels)
    is_internal = has_split[order]
    columns = [
        is_internal,
        *(subtree[name][order[mask]] for name, mask in _serialized_fields(is_internal)),
    ]
    # Group bytes by significance to improve compression, since the high-order bytes are nearly constant.
    raw = b"".join(
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in columns
    )
    header = np.array([len(order), len(raw)], "<u4").tobytes()
    return np.frombuffer(header + pa.compress(raw, "zstd", asbytes=True), np.uint8)


def deserialize_subtree(serialized: np.ndarray) -> np.ndarray:
    """Rebuild a subtree from the output of ``serialize_subtree``, with its nodes in breadth-first order."""
    num_nodes, raw_size = serialized[:_HEADER_BYTES].view("<u4").tolist()
    raw = np.frombuffer(
        pa.decompress(serialized[_HEADER_BYTES:].tobytes(), raw_size, "zstd"), np.uint8
    )
    subtree = np.zeros(num_nodes, NODE)
    is_internal = raw[:num_nodes].view(bool)
    remaining = raw[num_nodes:]
    subtree["cut"], subtree["children"] = NO_CUT, np.arange(num_nodes)[:, None]
    for name, mask in _serialized_fields(is_internal):
        byte_planes, remaining = np.split(
            remaining, [np.count_nonzero(mask) * NODE[name].itemsize]
        )
        subtree[name][mask] = np.frombuffer(
            byte_planes.reshape(NODE[name].itemsize, -1).T.tobytes(), NODE[name]
        )

    parents = np.flatnonzero(is_internal)
    children = np.arange(1, num_nodes).reshape(-1, 2)
    sample_counts = subtree["draws"]
    label_sums = subtree["total"]
    level_starts = [0]
    while level_starts[-1] < len(parents):
        level_starts.append(np.searchsorted(parents, 2 * level_starts[-1] + 1))
    for stop, start in pairwise(reversed(level_starts)):
        for sums in (sample_counts, label_sums):
            sums[parents[start:stop]] = (
                sums[children[start:stop, 0]] + sums[children[start:stop, 1]]
            )

    mean = label_sums / sample_counts
    left_counts = sample_counts[1::2].astype(float)
    residual = label_sums[1::2] - left_counts * mean[parents]
    subtree["gain"][parents] = (
        residual
        * residual
        / (left_counts * sample_counts[2::2])
        * sample_counts[parents]
    )
    subtree["value"], subtree["children"][parents] = np.rint(mean), children
    return subtree


def _serialized_fields(is_internal: np.ndarray) -> list[tuple[str, np.ndarray]]:
    """Return each serialized field name with a mask of the nodes that store it."""
    return [
        *((name, is_internal) for name in _SPLIT_FIELDS),
        *((name, ~is_internal) for name in _LEAF_FIELDS),
    ]
