"""Probability calibration of raw scores using Platt scaling."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Calibration:
    """Models the log-odds of a label as a linear function of the score."""

    intercept: float
    slope: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each score."""
        return sigmoid(self.intercept + self.slope * scores)

    def fitted(self, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Return the MAP fit under a unit-variance normal prior centred on this model. Empty data gives the prior."""
        design = np.column_stack([np.ones(len(scores)), scores])
        prior = np.array([self.intercept, self.slope])
        coefficients = prior.copy()
        for _ in range(_MAX_ITERATIONS):
            predicted = sigmoid(design @ coefficients)
            hessian = (design.T * predicted * (1 - predicted)) @ design + np.eye(2)
            step = np.linalg.solve(
                hessian, design.T @ (predicted - labels) + coefficients - prior
            )
            # Cap the step size, since Newton steps overshoot when predictions are close to 0 or 1.
            coefficients -= step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        return type(self)(*coefficients.tolist())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
