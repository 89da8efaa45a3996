"""Test helpers for training and evaluating learners on NumPy arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import array_repeat, expr, lit

from wagescope.models.design import FeatureLayout
from wagescope.models.training import Examples, Learner, Model, TrainingSet
from wagescope.runtime.arrays import to_list_array

# Three numeric features (the last is constant) and two categorical features.
LAYOUT = FeatureLayout(3, (4, 2))


def make_nonlinear_data(
    num_rows: int, *, classify: bool = False, noise: float = 0.2
) -> tuple[np.ndarray, np.ndarray]:
    """Generate features, and labels that depend nonlinearly on the first numeric and first categorical feature."""
    rng = np.random.default_rng(3)
    numeric_features = [
        rng.uniform(-2, 2, num_rows),
        rng.integers(5, size=num_rows),
        np.full(num_rows, 0.1),
    ]
    features = np.column_stack(
        [
            *numeric_features,
            rng.integers(4, size=num_rows),
            rng.integers(2, size=num_rows),
        ]
    )
    labels = (
        features[:, 0] ** 2
        + 1.5 * (features[:, 3] == 2)
        + rng.normal(0, noise, num_rows)
    )
    return features, (labels > 2).astype(float) if classify else labels


def make_examples(
    spark: SparkSession,
    features: np.ndarray,
    labels: np.ndarray,
    *,
    classify: bool = False
) -> Examples:
    """Build ``Examples`` from features and labels, with row IDs starting at 0."""
    table = pa.table(
        {
            "row_id": np.arange(len(labels)),
            "label": labels,
            "features": to_list_array(features),
        }
    )
    return Examples(spark.createDataFrame(table), LAYOUT, len(labels), classify)


def predict_scores(model: Model, training: TrainingSet) -> np.ndarray:
    """Score every row with every fit and return an array indexed by [fit, row]."""
    scored_df = model.predict(
        training.rows_per_fit(array_repeat(lit(True), training.fits))
    )
    table = scored_df.toArrow().sort_by([("fit", "ascending"), ("row_id", "ascending")])
    return table["score"].to_numpy().reshape(training.fits, -1)


def fit_and_score(learner: Learner, examples: Examples, *conditions: str) -> np.ndarray:
    """Fit once per condition on the matching rows and return scores for all rows, indexed by [fit, row]."""
    training = TrainingSet.of(examples, [expr(condition) for condition in conditions])
    return predict_scores(learner.fit(training), training)


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Return the coefficient of determination (R-squared)."""
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def f1(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Return the F1 score for the positive class (label 1)."""
    return 2 * np.sum(actual * predicted) / (np.sum(actual) + np.sum(predicted))
