"""Feature binning for forests and boosted trees. Each fit computes numeric bin edges from its own training rows."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lead, posexplode, when

from wagescope.functions.numeric import magnitude_bucket
from wagescope.models.design import FeatureLayout
from wagescope.models.training import TrainingSet
from wagescope.operators.quantiles import BUCKETS_PER_DOUBLING

MAX_BINS = 256


@dataclass(frozen=True)
class Bins:
    """Ascending bin ``edges`` per fit and numeric feature. A category's bin is its code plus 1; 0 means unknown."""

    layout: FeatureLayout
    edges: list[list[np.ndarray]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The maximum number of bins for each feature across all fits."""
        return (
            np.array(
                [
                    *(max(map(len, edges)) for edges in zip(*self.edges)),
                    *self.layout.category_sizes,
                ]
            )
            + 1
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each feature's first bin when the bins of all features are concatenated."""
        return np.cumsum(self.sizes) - self.sizes

    @property
    def count(self) -> int:
        """The total number of bins across all features."""
        return int(self.sizes.sum())

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold any feature's bin index."""
        return np.min_scalar_type(self.sizes.max() - 1)

    def of(self, features: np.ndarray, fit: int) -> np.ndarray:
        """Return the bin index for every row and feature."""
        numeric_bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges[fit], features.T)
        ]
        return np.column_stack(
            [*numeric_bins, features[:, len(numeric_bins) :] + 1]
        ).astype(self.dtype)


def fit_bins(training: TrainingSet) -> Bins:
    """Fit quantile bins on values bucketed to about three significant digits. With few buckets, each gets a bin."""
    num_numeric = training.layout.numbers
    values = posexplode(F.slice("features", 1, num_numeric)).alias("number", "x")
    buckets = (
        training.rows_per_fit(col("trains"))
        .select("fit", values)
        .groupBy("fit", "number", magnitude_bucket(col("x"), BUCKETS_PER_DOUBLING))
        .agg(
            F.count("*").alias("rows"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
        )
    )
    window = Window.partitionBy("fit", "number").orderBy("low")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_rows = F.sum("rows").over(window)
    rows_per_bin = F.sum("rows").over(full_window) / MAX_BINS
    is_boundary = floor(cumulative_rows / rows_per_bin) > floor(
        (cumulative_rows - col("rows")) / rows_per_bin
    )
    midpoint = col("high") / 2 + lead("low").over(window) / 2
    edge = when(
        is_boundary | (F.count("*").over(full_window) <= MAX_BINS), midpoint
    ).alias("edge")
    edge_rows = (
        buckets.select("fit", "number", edge)
        .groupBy("fit", "number")
        .agg(collect_list("edge"))
        .collect()
    )
    edges = {(fit, feature): feature_edges for fit, feature, feature_edges in edge_rows}
    edges_by_fit = [
        [np.sort(edges.get((fit, i), [])) for i in range(num_numeric)]
        for fit in range(training.fits)
    ]
    return Bins(training.layout, edges_by_fit)
