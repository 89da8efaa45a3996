"""Best-fit-decreasing bin packing, with a segment tree over the remaining capacities (Ding et al., 2024)."""

import numpy as np


class CapacityTree:
    """Max segment tree of open bins by remaining capacity. A leaf stores its capacity if any bin has it, else 0."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and remaining capacity, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        largest = remaining if self._bins[remaining] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset within that bin. Sizes must be between 1 and ``capacity``.

    Items of equal size are placed in input order. Ties on remaining capacity go to the most recently used bin.
    """
    tree, num_bins = CapacityTree(capacity), 0
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = tree.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - remaining
        if remaining > size:
            tree.add(bin_id, remaining - size)
    return bins, offsets
