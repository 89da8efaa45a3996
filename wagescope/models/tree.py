"""A single decision tree, trained by MLlib."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from wagescope.models.design import FeatureLayout
from wagescope.models.features import with_slot_vector
from wagescope.models.training import TrainingSet
from wagescope.operators.columns import union_by_name
from wagescope.operators.sampling import SEED
from wagescope.runtime.concurrency import run_concurrently


@dataclass(frozen=True)
class DecisionTreeModel:
    """One MLlib tree per fit."""

    layout: FeatureLayout
    trees: list[Transformer]

    def predict(self, df: DataFrame) -> DataFrame:
        """Score each row with the mean training label of its leaf."""
        vector_df = with_slot_vector(df, self.layout, "vector")
        scored_dfs = (
            tree.transform(vector_df.where(col("fit") == fit))
            for fit, tree in enumerate(self.trees)
        )
        return union_by_name(scored_dfs).drop("vector")


@dataclass(frozen=True)
class DecisionTree:
    """A decision tree learner that splits by variance reduction, at up to ``max_bins`` quantiles per numeric feature.

    The Gini impurity of 0/1 labels is twice their variance, so a regression tree also handles classification. MLlib's
    classification tree would merge leaves that predict the same class, losing their probabilities.
    """

    max_depth: int
    max_bins: int = 128
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> DecisionTreeModel:
        """Train one tree per fit concurrently."""
        vector_df = with_slot_vector(training_set.rows, training_set.layout, "vector")
        params = {
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }
        params |= {"featuresCol": "vector", "predictionCol": "score"}
        fit_tasks = (
            partial(
                DecisionTreeRegressor(**params).fit, vector_df.where(get("trains", fit))
            )
            for fit in range(training_set.fits)
        )
        return DecisionTreeModel(
            training_set.layout, run_concurrently(vector_df.sparkSession, *fit_tasks)
        )
