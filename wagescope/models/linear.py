"""Least squares and logistic regression, solved from sparse sums of products that the executors add up."""

from dataclasses import asdict, dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, get, when

from wagescope.functions.numeric import double_array_literal
from wagescope.models.design import FeatureLayout, log_loss, sigmoid
from wagescope.models.moments import Moments
from wagescope.models.products import GramMatrix, SparseDesign
from wagescope.models.training import TrainingSet
from wagescope.runtime.arrays import to_numpy
from wagescope.runtime.blocks import Block, PartialSums
from wagescope.runtime.concurrency import run_concurrently
from wagescope.sources.results import ResultFolder


@dataclass(frozen=True)
class LinearModel:
    """Per fit, one weight for every unscaled slot and then the intercept. ``log_odds`` models give probabilities."""

    layout: FeatureLayout
    weights: list[list[float]]
    log_odds: bool = False

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score with a native expression, which also runs on streams."""
        weights = double_array_literal(np.ravel(self.weights))
        start = col("fit") * (self.layout.width + 1)
        score = get(weights, start + self.layout.width)
        for feature, slot in enumerate(self.layout.first_slots):
            value = get("features", feature)
            if feature < self.layout.numbers:
                score += value * get(weights, start + slot)
            else:
                score += when(
                    value >= 0, get(weights, start + slot + value.cast("int"))
                ).otherwise(0.0)
        return rows.withColumn(
            "score", 1 / (1 + exp(-score)) if self.log_odds else score
        ).drop("features")

    def save(self, folder: ResultFolder) -> None:
        """Write the model."""
        folder.write_json("weights", asdict(self))

    @classmethod
    def load(cls, folder: ResultFolder) -> "LinearModel":
        """Read what ``save`` wrote."""
        saved = folder.read_json("weights")
        numbers, category_sizes = saved.pop("layout")
        return cls(FeatureLayout(numbers, tuple(category_sizes)), **saved)


@dataclass(frozen=True)
class LeastSquares:
    """Unpenalized linear regression with an intercept.

    With an indicator for every category many fits are equally good. This one has the smallest sum of squared
    coefficients, which MLlib's solvers do not promise, so rows with unseen categories get well-defined predictions.
    """

    def fit(self, training: TrainingSet) -> LinearModel:
        """Train every fit from one pass."""
        design, label_means = _build_design(training)
        with training.blocks(design.prepare) as blocks:
            sums = blocks.sum(
                partial(_normal_equations, design=design, label_means=label_means)
            )

        solutions = np.zeros((training.fits, design.columns))
        for fit, (target, products) in enumerate(zip(*sums)):
            # The size of a coefficient is that for the unscaled slot, and the intercept has none.
            size_weights = np.append(design.scaling.factor[fit] ** 2, 0.0)
            solutions[fit] = GramMatrix(*design.entries, products).smallest_solution(
                target, size_weights
            )
        solutions[:, -1] += label_means
        return LinearModel(training.layout, design.unscaled(solutions).tolist())


@dataclass(frozen=True)
class LogisticRegression:
    """Minimizes the summed log loss plus half the squared coefficients, on z-scores; the intercept is free.

    Newton's method needs about ten passes over the data, where a first-order solver needs hundreds.
    """

    max_passes: int = 100
    tolerance: float = 1e-7

    def fit(self, training: TrainingSet) -> LinearModel:
        """Train every fit; each pass takes one Newton step for all of them."""
        design, _ = _build_design(training)
        penalty = np.append(np.ones(training.layout.width), 0.0)
        accepted, step = np.zeros((2, training.fits, design.columns))
        lowest_loss, (first, second) = np.full(training.fits, np.inf), design.entries

        with training.blocks(design.prepare) as blocks:
            for _ in range(self.max_passes):
                trial = accepted - step
                loss, gradient, hessian = blocks.sum(
                    partial(_log_loss_derivatives, design=design, weights=trial)
                )
                loss = loss + 0.5 * trial**2 @ penalty
                improved = loss <= lowest_loss * (1 + 1e-12)
                for fit in np.flatnonzero(improved):
                    accepted[fit], lowest_loss[fit] = trial[fit], loss[fit]
                    curvature = GramMatrix(
                        first,
                        second,
                        hessian[fit] + (first == second) * (penalty[first] + 1e-9),
                    )
                    step[fit] = curvature.solve(gradient[fit] + penalty * trial[fit])
                step[~improved] /= 2
                if np.abs(step).max() < self.tolerance:
                    break
        return LinearModel(
            training.layout, design.unscaled(accepted).tolist(), log_odds=True
        )


def _build_design(training: TrainingSet) -> tuple[SparseDesign, np.ndarray]:
    """The design of the fits, with the pairs of categories that occur together, and each fit's mean label."""
    layout = training.layout
    categories = list(enumerate(layout.first_slots))[layout.numbers :]
    slots = [
        f"({first} + nullif(bigint(features[{at}]), -1))" for at, first in categories
    ]
    keys = ", ".join(
        f"{one} * {layout.width} + {other}" for one, other in combinations(slots, 2)
    )
    pairs = (
        training.rows.selectExpr(
            f"explode(CAST(array({keys}) AS array<bigint>)) AS pair"
        )
        .dropna()
        .distinct()
    )
    moments, found = run_concurrently(
        training.rows.sparkSession, partial(Moments.of, training), pairs.toArrow
    )
    return (
        SparseDesign(layout, moments.scaling(layout), np.sort(to_numpy(found["pair"]))),
        moments.mean[:, -1],
    )


def _normal_equations(
    block: Block, design: SparseDesign, label_means: np.ndarray
) -> PartialSums:
    """For every fit, the products of a block's columns with the centred label and with each other."""
    results = [
        (
            design.project(rows, rows["label"] - mean),
            design.products(rows, np.ones(len(rows["label"]))),
        )
        for rows, mean in zip(design.rows_by_fit(block), label_means)
    ]
    return tuple(np.array(part) for part in zip(*results))


def _log_loss_derivatives(
    block: Block, design: SparseDesign, weights: np.ndarray
) -> PartialSums:
    """The log loss of a block, its gradient and its Hessian, for every fit."""
    results = []
    for rows, own_weights in zip(design.rows_by_fit(block), weights):
        margin = design.combine(rows, own_weights)
        chance = sigmoid(margin)
        gradient = design.project(rows, chance - rows["label"])
        hessian = design.products(rows, chance * (1 - chance))
        results.append((log_loss(margin, rows["label"]).sum(), gradient, hessian))
    return tuple(np.array(part) for part in zip(*results))
