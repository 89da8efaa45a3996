"""Means and standard deviations of each fit's training rows, and the z-score scaling derived from them."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    expr,
    get,
    lit,
    posexplode,
    stddev_pop,
)

from wagescope.models.design import FeatureLayout, Scaling, safe_reciprocal
from wagescope.models.training import TrainingSet


class Moments(NamedTuple):
    """Per-fit row ``count``, with the ``mean`` and population standard ``deviation`` of each slot, then the label."""

    count: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, training: TrainingSet) -> "Moments":
        """Compute the moments of all fits in a single aggregation."""
        return cls.by_class(training).pooled()

    @classmethod
    def by_class(cls, training: TrainingSet) -> "Moments":
        """Compute per-fit moments with a second axis for the class. Regression labels form a single class."""
        layout = training.layout
        num_classes = 2 if training.classify else 1
        values = posexplode(array_append("features", col("label"))).alias(
            "feature", "x"
        )
        category_code = expr(
            f"if(feature BETWEEN {layout.numbers} AND {len(layout.first_slots) - 1}, int(x), 0)"
        )
        slot = get(lit([*layout.first_slots, layout.width]), "feature") + category_code
        stats_df = (
            training.rows_per_fit(col("trains"))
            .select(
                "fit",
                (col("label").cast("int") if training.classify else lit(0)).alias(
                    "class"
                ),
                values,
            )
            .where(category_code >= 0)
            .groupBy("fit", "class", slot)
            .agg(F.count("*"), avg("x"), stddev_pop("x"))
        )
        stats = slot_counts, mean, stddev = np.zeros(
            (3, training.fits, num_classes, layout.width + 1)
        )
        for row in stats_df.take(slot_counts.size):
            stats[:, *row[:3]] = row[3:]

        # Derive each one-hot indicator's moments from the relative frequency of its category.
        count = slot_counts[..., -1]
        indicators = np.s_[..., layout.numbers : -1]
        mean[indicators] = frequency = (
            slot_counts[indicators] / np.maximum(count, 1)[..., None]
        )
        stddev[indicators] = np.sqrt(frequency * (1 - frequency))
        return cls(count, mean, stddev)

    def pooled(self) -> "Moments":
        """Combine per-class moments into overall moments for each fit."""
        count = self.count.sum(axis=1)
        class_weights = (self.count / np.maximum(count, 1)[:, None])[..., None]
        mean = (class_weights * self.mean).sum(axis=1)
        # Ignore floating-point summation error, which makes the class means of a constant differ slightly.
        mean_diff = np.where(
            np.isclose(self.mean, mean[:, None], rtol=1e-10, atol=0),
            0.0,
            self.mean - mean[:, None],
        )
        return Moments(
            count,
            mean,
            np.sqrt((class_weights * (self.deviation**2 + mean_diff**2)).sum(axis=1)),
        )

    def scaling(self, layout: FeatureLayout) -> Scaling:
        """Return each fit's z-score scaling. Constant numeric features and indicators of unseen categories map to 0."""
        is_numeric = np.arange(layout.width) < layout.numbers
        mean = self.mean[:, :-1]
        return Scaling(
            mean * is_numeric,
            np.where(is_numeric, safe_reciprocal(self.deviation[:, :-1]), mean > 0),
        )
