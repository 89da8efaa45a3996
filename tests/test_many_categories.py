"""Test models on high-cardinality features: 10,000 synthetic categories, most of which occur once."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.brute_force import load_salary_features
from tests.training import r_squared
from wagescope.models.boosting import Boosting
from wagescope.models.forest import RandomForest
from wagescope.models.network import NeuralNetwork
from wagescope.models.validation import holdout_predictions
from wagescope.plans.classification import (
    logistic_classification,
    naive_bayes_classification,
)
from wagescope.plans.features import SalaryData, scaled_feature_matrix
from wagescope.plans.regression import run_linear_regression, run_tree_regression
from wagescope.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def wide_data(medium_data, tmp_path_factory):
    data_dir, postings = (
        tmp_path_factory.mktemp("wide"),
        pq.read_table(f"{medium_data}/postings.parquet")[:3_000],
    )
    for offset, column in enumerate(
        ("industry", "salary_currency", "employment_type", "company_size")
    ):
        categories = pa.array(
            [f"spelling {row % (2_600 + offset)}" for row in range(len(postings))]
        )
        postings = postings.drop_columns(column).append_column(column, categories)
    pq.write_table(
        postings.filter(postings["salary_usd"].is_valid()),
        data_dir / "postings.parquet",
    )
    return str(data_dir)


def training_rows(result_df, data_dir):
    rows = (
        result_df.toPandas()
        .set_index("row_ord")
        .join(load_salary_features(data_dir)[0])
    )
    return rows[rows.split == "train"]


def test_least_squares_residuals_are_orthogonal_to_features(spark, wide_data):
    rows = training_rows(run_linear_regression(spark, wide_data), wide_data)
    residuals = rows.salary_usd - rows.prediction
    for column in CATEGORICAL_FEATURES:
        np.testing.assert_allclose(residuals.groupby(rows[column]).mean(), 0, atol=0.01)
    np.testing.assert_allclose(
        residuals @ rows[list(NUMERIC_FEATURES)] / len(rows), 0, atol=0.01
    )


def test_logistic_regression_satisfies_optimality_conditions(spark, wide_data):
    rows = training_rows(logistic_classification(spark, wide_data), wide_data)
    residuals = rows.high_salary - rows.probability
    numeric_features = rows[list(NUMERIC_FEATURES)]
    z_scores = (numeric_features - numeric_features.mean()) / numeric_features.std(
        ddof=0
    )
    # At the optimum, each coefficient equals the dot product of its feature column and the residuals.
    categorical_terms = sum(
        residuals.groupby(rows[column]).transform("sum")
        for column in CATEGORICAL_FEATURES
    )
    implied_logits = z_scores @ (residuals @ z_scores) + categorical_terms
    assert (
        np.ptp(np.log(rows.probability / (1 - rows.probability)) - implied_logits)
        < 1e-3
    )
    assert residuals.sum() == pytest.approx(0, abs=1e-4)


def test_naive_bayes_has_high_training_accuracy(spark, wide_data):
    rows = training_rows(naive_bayes_classification(spark, wide_data), wide_data)
    assert (
        rows.probability.between(0, 1).all()
        and (rows.prediction == rows.high_salary).mean() > 0.98
    )


@pytest.mark.slow
def test_tree_leaves_predict_mean_training_label(spark, wide_data):
    leaf_means = (
        training_rows(run_tree_regression(spark, wide_data), wide_data)
        .groupby("prediction")
        .salary_usd.mean()
    )
    np.testing.assert_allclose(leaf_means, leaf_means.index)


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(8),
        Boosting(trees=6, depth=4, rate=0.4),
        NeuralNetwork(max_passes=8),
    ],
)
def test_ensembles_and_network_generalize_to_holdout(spark, wide_data, learner):
    data = SalaryData.of(spark.read.parquet(f"{wide_data}/postings.parquet"))
    holdout = (
        holdout_predictions(data.examples(classify=False), learner)
        .where("is_test")
        .toPandas()
    )
    assert r_squared(holdout.actual, holdout.predicted) > 0.5


def test_vector_metadata_names_every_feature_uniquely(spark, wide_data, folder):
    num_features = scaled_feature_matrix(spark, wide_data, folder.root).first().width
    attrs = (
        folder.read_table("feature_matrix")
        .schema["vector"]
        .metadata["ml_attr"]["attrs"]
    )
    names = pd.Series(
        {attr["idx"]: attr["name"] for attr in attrs["numeric"] + attrs["binary"]}
    )
    assert (
        num_features > 10_000
        and names.index.tolist() == list(range(num_features))
        and names.is_unique
    )
