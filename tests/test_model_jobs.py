"""Test the holdout accuracy and written outputs of full-size model jobs."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import load_salary_features
from tests.comparing import read_report
from tests.training import f1, r_squared
from wagescope.cli import find_jobs
from wagescope.operators.metrics import roc_auc
from wagescope.plans.classification import tree_classification
from wagescope.plans.regression import run_tree_regression
from wagescope.runtime.concurrency import run_concurrently
from wagescope.sources.results import ResultFolder

pytestmark = pytest.mark.slow

ITERATIVE_MODELS = ("boosting", "newton_boosting", "forest", "network")
LONG_JOBS = (
    *("regression_experiment", "classification_experiment"),
    *(
        f"{model}_{task}"
        for model in ITERATIVE_MODELS
        for task in ("regression", "classification")
    ),
)


@pytest.fixture(scope="module")
def finished(spark, medium_data, tmp_path_factory):
    """Return each long job's result and output folder. Jobs run concurrently as they mostly wait on short iterations."""

    def run_job(name, folder):
        return find_jobs()[name](spark, medium_data, folder.root).toPandas(), folder

    actions = (
        partial(run_job, name, ResultFolder(spark, str(tmp_path_factory.mktemp(name))))
        for name in LONG_JOBS
    )
    return dict(zip(LONG_JOBS, run_concurrently(spark, *actions)))


@pytest.mark.parametrize("model", ITERATIVE_MODELS)
def test_regressor_scores_all_labelled_rows_and_reports_holdout_metrics(
    finished, medium_data, model
):
    (result, folder), (_, salaries) = finished[
        f"{model}_regression"
    ], load_salary_features(medium_data)
    test = result[result.split == "test"]
    assert list(result.columns) == ["row_ord", "split", "salary_usd", "prediction"]
    assert result.set_index("row_ord").salary_usd.sort_index().equals(salaries)
    assert (
        len(test) == math.ceil(len(salaries) / 5)
        and np.isfinite(result.prediction).all()
    )
    assert 0.82 < r_squared(test.salary_usd, test.prediction) < 0.97
    assert read_report(folder, "metrics").r2[0] == pytest.approx(
        r_squared(test.salary_usd, test.prediction)
    )


@pytest.mark.parametrize("model", ITERATIVE_MODELS)
def test_classifier_scores_all_labelled_rows_and_reports_holdout_metrics(
    finished, medium_data, model
):
    (result, folder), (_, salaries) = finished[
        f"{model}_classification"
    ], load_salary_features(medium_data)
    test = result[result.split == "test"]
    assert list(result.columns) == [
        "row_ord",
        "split",
        "high_salary",
        "probability",
        "prediction",
    ]
    assert (
        result.set_index("row_ord").high_salary.sort_index()
        == (salaries >= salaries.quantile(0.75))
    ).all()
    assert (
        result.probability.between(0, 1).all()
        and (result.prediction == (result.probability > 0.5)).all()
    )
    assert 0.78 < f1(test.high_salary, test.prediction) < 0.97
    metrics = read_report(folder, "metrics")
    assert (
        metrics.f1[0] == pytest.approx(f1(test.high_salary, test.prediction))
        and metrics.roc_auc[0] > 0.94
    )


def test_regression_leaves_predict_mean_training_label(spark, medium_data, folder):
    result = run_tree_regression(spark, medium_data, folder.root).toPandas()
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    leaf_means = train.groupby("prediction").salary_usd.mean()
    np.testing.assert_allclose(leaf_means, leaf_means.index)
    assert read_report(folder, "metrics").r2[0] == pytest.approx(
        r_squared(test.salary_usd, test.prediction)
    )


def test_classification_leaves_predict_training_positive_rate(spark, medium_data):
    result = tree_classification(spark, medium_data).toPandas()
    positive_rates = (
        result[result.split == "train"].groupby("probability").high_salary.mean()
    )
    np.testing.assert_allclose(positive_rates, positive_rates.index)
    assert (result.prediction == (result.probability > 0.5)).all()
