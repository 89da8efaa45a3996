"""The numeric form of the features, as tasks use it."""

from typing import NamedTuple

import numpy as np


class FeatureLayout(NamedTuple):
    """How a feature array (numbers, then category codes) expands into slots (numbers, then indicators)."""

    numbers: int
    category_sizes: tuple[int, ...]

    @property
    def width(self) -> int:
        """The number of slots."""
        return self.numbers + sum(self.category_sizes)

    @property
    def first_slots(self) -> list[int]:
        """For each feature its slot, or the slot of its first indicator."""
        return np.cumsum([0] + [1] * self.numbers + list(self.category_sizes))[
            :-1
        ].tolist()

    def expand(self, features: np.ndarray) -> np.ndarray:
        """The slots of each row. A code of -1, an unknown category, sets no indicator."""
        slots = np.zeros((len(features), self.width))
        slots[:, : self.numbers] = features[:, : self.numbers]
        for codes, first_slot in zip(
            features.T[self.numbers :], self.first_slots[self.numbers :]
        ):
            known = np.flatnonzero(codes >= 0)
            slots[known, first_slot + codes[known].astype(int)] = 1.0
        return slots


class Scaling(NamedTuple):
    """Per fit and slot, the ``shift`` and ``factor`` of z-scores. Indicators that the fit has seen stay as they are."""

    shift: np.ndarray
    factor: np.ndarray

    def apply(self, slots: np.ndarray, fit: int) -> np.ndarray:
        """The slots as one fit sees them."""
        return (slots - self.shift[fit]) * self.factor[fit]


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """One over each value, and 0 for 0."""
    return np.divide(1.0, values, out=np.zeros(np.shape(values)), where=values != 0)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Log odds as a probability, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def log_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The log loss of each row, from its log odds."""
    return np.logaddexp(0.0, margin) - label * margin
