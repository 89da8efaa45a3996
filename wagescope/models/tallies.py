"""Compact bit packing of split statistics, and a fast prefilter for candidate splits."""

from typing import NamedTuple, Self

import numpy as np

from wagescope.models.splits import Nodes
from wagescope.runtime.arrays import take_unchecked

# Upper bound on the float32 error in a candidate's label sum, relative to its node's label sum.
_ROUNDING = 2.0**-20


class TallyCodec(NamedTuple):
    """Bit layout of a tally: a row count above a ``draw_bits``-wide bootstrap weight, in a word's low ``tally_bits``.

    The label sum, shifted left by ``lift`` bits, shares that word if it fits. Otherwise it uses a second word.
    """

    draw_bits: int
    tally_bits: int
    lift: int
    words: int

    @classmethod
    def of(cls, nodes: Nodes, spare_bits: int) -> Self:
        """Create a codec for statistics within ``nodes``, whose labels all have ``spare_bits`` trailing zero bits."""
        row_bits, draw_bits, label_sum_bits = (
            int(sums.max(initial=0)).bit_length() for sums in nodes[2:]
        )
        shift = max(0, row_bits + draw_bits - spare_bits)
        return cls(
            draw_bits,
            row_bits + draw_bits,
            *((shift, 1) if label_sum_bits + shift < 64 else (0, 2))
        )

    def pack(
        self, row_counts: np.ndarray | int, weights: np.ndarray, label_sums: np.ndarray
    ) -> np.ndarray:
        """Pack the statistics into words, stacked along a new first axis."""
        tally = weights + (row_counts << self.draw_bits)
        return (
            (tally + (label_sums << self.lift))[None]
            if self.words == 1
            else np.array([tally, label_sums])
        )

    def unpack(self, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """Decode the row counts, bootstrap weights and label sums encoded by ``pack``."""
        tally = words[0] & 2**self.tally_bits - 1
        return (
            tally >> self.draw_bits,
            tally & 2**self.draw_bits - 1,
            self._lifted_total(words) >> self.lift,
        )

    def contenders(
        self,
        nodes: Nodes,
        node_idx: np.ndarray,
        left_stats: np.ndarray,
        allowed: np.ndarray | None,
        min_leaf: int,
    ) -> np.ndarray:
        """Return flat indices of the ``allowed`` candidates in packed ``left_stats`` that may be their node's best.

        ``node_idx`` gives the node of each matrix column or, as a column vector, of each row. Scores are compared in
        float32. All candidates within rounding error of the maximum are kept, so exact selection misses no best split.
        """
        tally = left_stats[0].astype(np.int32 if self.tally_bits < 32 else np.int64)
        tally &= 2**self.tally_bits - 1
        tally_limit, node_weights = (
            take_unchecked(sums.astype(tally.dtype), node_idx)
            for sums in (nodes.rows - min_leaf + 1 << self.draw_bits, nodes.draws)
        )
        is_candidate = (tally >= min_leaf << self.draw_bits) & (tally < tally_limit)
        if allowed is not None:
            is_candidate &= allowed

        tally &= 2**self.draw_bits - 1
        weights = tally.astype(np.float32)
        node_label_sums = nodes.total * 2.0**self.lift
        score = self._lifted_total(left_stats).astype(np.float32)
        score -= weights * take_unchecked(
            (node_label_sums / nodes.draws).astype(np.float32), node_idx
        )
        score *= score
        score *= is_candidate.view(np.uint8)
        weights *= np.subtract(node_weights, tally, out=tally).astype(np.float32)
        with np.errstate(invalid="ignore"):
            score /= weights

        max_score = np.zeros(len(node_label_sums), np.float32)
        np.fmax.at(
            max_score, node_idx.ravel(), np.fmax.reduce(score, axis=node_idx.ndim - 1)
        )
        threshold = (
            np.maximum(
                np.sqrt(max_score)
                - 2 * _ROUNDING * node_label_sums / np.sqrt(nodes.draws),
                0,
            )
            ** 2
        )
        is_candidate &= score >= take_unchecked(threshold.astype(np.float32), node_idx)
        return np.flatnonzero(is_candidate)

    def _lifted_total(self, words: np.ndarray) -> np.ndarray:
        return words[0] & -(2**self.tally_bits) if self.words == 1 else words[1]
