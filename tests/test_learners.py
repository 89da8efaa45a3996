"""Test the behaviour required of all learners."""

import numpy as np
import pytest

from tests.training import (
    make_examples,
    f1,
    fit_and_score,
    make_nonlinear_data,
    r_squared,
)
from wagescope.models.boosting import Boosting
from wagescope.models.forest import RandomForest
from wagescope.models.linear import LeastSquares
from wagescope.models.network import NeuralNetwork
from wagescope.models.tree import DecisionTree

NONLINEAR_LEARNERS = {
    "tree": DecisionTree(max_depth=7),
    "forest": RandomForest(trees=16),
    "boosting": Boosting(trees=25, depth=3, rate=0.3),
    "newton_boosting": Boosting(second_order=True, trees=25, depth=3, rate=0.3),
    "network": NeuralNetwork(max_passes=40, rate=0.01),
}
REGRESSORS = {**NONLINEAR_LEARNERS, "linear": LeastSquares()}


@pytest.mark.parametrize("name", NONLINEAR_LEARNERS)
def test_fits_nonlinear_target_without_holdout_leakage(spark, name):
    features, labels = make_nonlinear_data(3_000)
    # Corrupt the labels of all holdout rows and shift the numeric features of half of them.
    is_shifted = np.arange(3_000) >= 2_700
    corrupted_data = features + np.outer(is_shifted, [0.7, 0.5, 3, 0, 0]), np.where(
        np.arange(3_000) < 2_400, labels, -50.0
    )
    clean_scores, corrupted_scores = (
        fit_and_score(
            NONLINEAR_LEARNERS[name],
            make_examples(spark, *dataset),
            "row_id < 2400",
            "row_id >= 2000",
        )[0]
        for dataset in ((features, labels), corrupted_data)
    )
    assert r_squared(labels[2_400:], clean_scores[2_400:]) > 0.93
    np.testing.assert_allclose(
        corrupted_scores[~is_shifted], clean_scores[~is_shifted], rtol=1e-9
    )


@pytest.mark.parametrize("name", NONLINEAR_LEARNERS)
def test_fits_nonlinear_decision_boundary(spark, name):
    features, labels = make_nonlinear_data(3_000, classify=True)
    (scores,) = fit_and_score(
        NONLINEAR_LEARNERS[name],
        make_examples(spark, features, labels, classify=True),
        "row_id < 2400",
    )
    assert 0 <= scores.min() <= scores.max() <= 1
    assert f1(labels[2_400:], scores[2_400:] > 0.5) > 0.9


@pytest.mark.parametrize("name", REGRESSORS)
def test_model_trained_on_single_row_always_predicts_its_label(spark, name):
    features, labels = make_nonlinear_data(4)
    scores = fit_and_score(
        REGRESSORS[name], make_examples(spark, features, labels), "row_id = 0"
    )
    np.testing.assert_allclose(scores, labels[0])


@pytest.mark.parametrize("name", ["boosting", "network"])
def test_fits_large_table_without_initial_repartition(spark, monkeypatch, name):
    monkeypatch.setattr("wagescope.models.training.is_large", lambda *_: True)
    features, labels = make_nonlinear_data(3_000)
    features = features[labels.argsort()]
    labels = np.sort(labels)
    (scores,) = fit_and_score(
        NONLINEAR_LEARNERS[name],
        make_examples(spark, features, labels),
        "row_id % 5 > 0",
    )
    assert r_squared(labels[::5], scores[::5]) > 0.93


def test_network_scores_are_independent_of_parallelism(spark, monkeypatch):
    monkeypatch.setattr("wagescope.models.network.SHARD_ROWS", 500)
    examples = make_examples(spark, *make_nonlinear_data(3_000))
    scores = []
    for num_partitions in (1, 4):
        for module in ("models.training", "runtime.partitioning"):
            monkeypatch.setattr(
                f"wagescope.{module}.partitions_for",
                lambda *_, num_partitions=num_partitions: num_partitions,
            )
        scores.append(
            fit_and_score(NeuralNetwork(max_passes=10), examples, "row_id % 5 > 0")
        )
    np.testing.assert_allclose(*scores, atol=1e-5)


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_and_score(
            LeastSquares(), make_examples(spark, np.empty((0, 5)), np.empty(0)), "true"
        )
