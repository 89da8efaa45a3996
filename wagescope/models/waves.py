"""Batching of a forest's trees into waves, to limit how many copies of the rows are on disk at once."""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col


class Wave(NamedTuple):
    """A batch of trees: either a range of ``trees`` from one fit, or all trees from several ``fits``."""

    fits: range
    trees: range

    @property
    def has_fit(self) -> Column:
        """Whether a row's ``fit`` belongs to the wave."""
        return col("fit").between(self.fits[0], self.fits[-1])

    @property
    def has_tree(self) -> Column:
        """Whether a row's ``fit`` and ``tree`` belong to the wave."""
        return self.has_fit & col("tree").between(self.trees[0], self.trees[-1])

    def rows(self, rows_per_tree: Sequence[float]) -> float:
        """Return the total row count across the wave's trees, given each fit's row count per tree."""
        return sum(rows_per_tree[fit] for fit in self.fits) * len(self.trees)


def plan_waves(
    rows_per_tree: Sequence[float], num_trees: int, max_rows: int
) -> list[Wave]:
    """Batch the trees of all fits, in order, into waves of at most ``max_rows`` rows. A single tree may exceed it."""
    waves, all_trees = [], range(num_trees)
    for fit, row_count in enumerate(rows_per_tree):
        if (
            waves
            and (merged := Wave(range(waves[-1].fits[0], fit + 1), all_trees)).rows(
                rows_per_tree
            )
            <= max_rows
        ):
            waves[-1] = merged
        else:
            num_waves = math.ceil(num_trees / max(1, max_rows // max(row_count, 1)))
            boundaries = (num_trees * i // num_waves for i in range(num_waves + 1))
            waves += (
                Wave(range(fit, fit + 1), range(*bounds))
                for bounds in pairwise(boundaries)
            )
    return waves
