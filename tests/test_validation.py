"""Test cross-validation and models with a unique solution against NumPy references on edge-case data."""

from unittest.mock import Mock, patch

import numpy as np
import pytest

from tests.brute_force import (
    design_matrix,
    least_squares,
    logistic,
    load_salary_features,
)
from tests.comparing import collect_sorted_rows
from tests.training import LAYOUT, make_examples, f1, make_nonlinear_data, r_squared
from wagescope.models.boosting import Boosting
from wagescope.models.forest import RandomForest
from wagescope.models.linear import LeastSquares
from wagescope.models.validation import compare_learners, learning_curve, search_forests
from wagescope.plans.classification import (
    cross_validate_logistic,
    logistic_classification,
    naive_bayes_classification,
)
from wagescope.plans.features import scaled_feature_matrix
from wagescope.plans.regression import cross_validate_linear, run_linear_regression
from wagescope.runtime.blocks import CachedBlocks
from wagescope.runtime.storage import find_files, ensure_checkpoint_dir


def fold_numbers(num_rows, num_folds=5):
    return np.repeat(
        range(num_folds),
        [len(fold) for fold in np.array_split(range(num_rows), num_folds)],
    )


def to_ordered_pandas(df):
    return df.toPandas().set_index("row_ord").sort_index()


def test_least_squares_matches_numpy(spark, odd_data):
    (features, salaries), result = load_salary_features(odd_data), to_ordered_pandas(
        run_linear_regression(spark, odd_data)
    )
    is_train = (result.split == "train").to_numpy()
    expected = least_squares(
        design_matrix(features, is_train, standardize=False),
        salaries.to_numpy(),
        is_train,
    )
    assert result.salary_usd.equals(salaries)
    np.testing.assert_allclose(result.prediction, expected, atol=1e-3)


def test_logistic_regression_converges_to_regularized_optimum(spark, odd_data):
    (features, salaries), result = load_salary_features(odd_data), to_ordered_pandas(
        logistic_classification(spark, odd_data)
    )
    is_train = (result.split == "train").to_numpy()
    labels = (salaries >= salaries.quantile(0.75)).to_numpy(int)
    np.testing.assert_array_equal(result.high_salary, labels)
    expected = logistic(
        design_matrix(features, is_train, standardize=True), labels, is_train
    )
    np.testing.assert_allclose(result.probability, expected, atol=1e-6)


def test_naive_bayes_posterior_matches_numpy(spark, odd_data):
    (features, _), result = load_salary_features(odd_data), to_ordered_pandas(
        naive_bayes_classification(spark, odd_data)
    )
    is_train = (result.split == "train").to_numpy()
    x = design_matrix(features, is_train, standardize=True)
    log_joint = []
    for label in (0, 1):
        class_rows = x[is_train & (result.high_salary == label)]
        variance = class_rows.var(axis=0) + 1e-9 * x[is_train].var(axis=0).max()
        deviance = (x - class_rows.mean(axis=0)) ** 2 / variance + np.log(variance)
        log_joint.append(np.log(len(class_rows)) - deviance.sum(axis=1) / 2)
    np.testing.assert_allclose(
        result.probability, np.exp(log_joint[1] - np.logaddexp(*log_joint)), atol=1e-5
    )


def test_linear_cv_refits_category_encoding_per_fold(spark, odd_data):
    features, salaries = load_salary_features(odd_data)
    y = salaries.to_numpy()
    folds = fold_numbers(len(salaries))
    scores = []
    for is_train in folds != np.arange(5)[:, None]:
        predicted = least_squares(
            design_matrix(features, is_train, standardize=False), y, is_train
        )
        scores.append(r_squared(y[~is_train], predicted[~is_train]))
    result = cross_validate_linear(spark, odd_data).toPandas().sort_values("fold")
    np.testing.assert_array_equal(result.test_rows, np.bincount(folds))
    np.testing.assert_allclose(result.r2, scores, rtol=1e-9)
    np.testing.assert_allclose(
        result[["cv_r2_mean", "cv_r2_std"]], [[np.mean(scores), np.std(scores)]] * 5
    )


def test_logistic_cv_is_stratified_and_rescales_per_fold(spark, odd_data):
    features, salaries = load_salary_features(odd_data)
    labels = (salaries >= salaries.quantile(0.75)).to_numpy(int)
    scores = []
    folds = np.empty_like(labels)
    for label in (0, 1):
        folds[labels == label] = fold_numbers((labels == label).sum())
    for is_train in folds != np.arange(5)[:, None]:
        predicted = (
            logistic(
                design_matrix(features, is_train, standardize=True), labels, is_train
            )
            > 0.5
        )
        scores.append(f1(labels[~is_train], predicted[~is_train]))
    result = cross_validate_logistic(spark, odd_data).toPandas().sort_values("fold")
    np.testing.assert_array_equal(result.positive_rows, np.bincount(folds, labels))
    np.testing.assert_allclose(result.f1, scores)


def test_learning_curve_trains_on_prefix_of_each_training_split(spark):
    features, labels = make_nonlinear_data(503)
    x = LAYOUT.expand(features)
    folds = fold_numbers(503)
    expected = []
    for step, size in enumerate((np.linspace(0.1, 1, 8) * 402).astype(int), 1):
        scores = []
        for held_out in folds == np.arange(5)[:, None]:
            is_train = ~held_out & (np.cumsum(~held_out) <= size)
            predicted = least_squares(x, labels, is_train)
            scores.append(
                [
                    r_squared(labels[mask], predicted[mask])
                    for mask in (is_train, held_out)
                ]
            )
        expected.append(
            [
                step,
                size,
                *np.column_stack(
                    [np.mean(scores, axis=0), np.std(scores, axis=0)]
                ).ravel(),
            ]
        )

    examples = make_examples(spark, features, labels)
    np.testing.assert_allclose(
        collect_sorted_rows(learning_curve(examples, LeastSquares())),
        expected,
        atol=1e-9,
    )


def test_learning_curve_fits_in_batches_and_cleans_up_checkpoints(spark, monkeypatch):
    examples = make_examples(spark, *make_nonlinear_data(200))
    pattern = f"{ensure_checkpoint_dir(spark)}/*/rdd-*"
    expected = collect_sorted_rows(learning_curve(examples, RandomForest(2)))
    files_before = set(find_files(spark, pattern))
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "wagescope.models.validation.CURVE_ROWS_PER_CORE", 27 * 200 // cores
    )
    np.testing.assert_allclose(
        collect_sorted_rows(learning_curve(examples, RandomForest(2))),
        expected,
        atol=1e-12,
    )
    assert len(set(find_files(spark, pattern)) - files_before) == 1


def test_learning_curve_deduplicates_identical_training_sets(spark):
    learner = Mock(wraps=LeastSquares())
    learning_curve(make_examples(spark, *make_nonlinear_data(200)), learner)
    training_sets = [call.args[0] for call in learner.fit.call_args_list]
    masks = np.hstack(
        [
            [row.trains for row in training.rows.orderBy("row_id").collect()]
            for training in training_sets
        ]
    )
    assert masks.shape[1] == np.unique(masks, axis=1).shape[1] == 28


@pytest.mark.parametrize("classify", [False, True])
def test_compared_boosters_share_data_passes_and_match_separate_runs(spark, classify):
    examples = make_examples(
        spark, *make_nonlinear_data(200, classify=classify), classify=classify
    )
    boosters = {
        "plain": Boosting(trees=2, depth=3),
        "newton": Boosting(second_order=True, trees=2, depth=3),
    }
    expected = [
        row
        for name in boosters
        for row in compare_learners(examples, {name: boosters[name]})[0].collect()
    ]
    with patch.object(
        CachedBlocks, "sum", autospec=True, side_effect=CachedBlocks.sum
    ) as sum_spy:
        combined_df, _ = compare_learners(examples, boosters)
    assert sorted(combined_df.collect()) == sorted(expected)
    assert sum_spy.call_count == 1 + 2 * 3


def test_compared_learners_use_same_holdout_and_folds(spark):
    features, labels = make_nonlinear_data(203)
    holdout_df, cv_df = compare_learners(
        make_examples(spark, features, labels), dict.fromkeys("ab", LeastSquares())
    )
    rows_a, rows_b = (
        collect_sorted_rows(
            holdout_df.where(f"model = '{name}'").select("row_id", "predicted")
        )
        for name in "ab"
    )
    x = LAYOUT.expand(features)
    is_train = ~np.isin(range(203), [row_id for row_id, _ in rows_a])
    assert rows_a == rows_b
    np.testing.assert_allclose(
        [value for _, value in rows_a], least_squares(x, labels, is_train)[~is_train]
    )
    scores = [
        r_squared(labels[held_out], least_squares(x, labels, ~held_out)[held_out])
        for held_out in fold_numbers(203) == np.arange(5)[:, None]
    ]
    assert collect_sorted_rows(cv_df)[0][1:] == pytest.approx(
        (np.mean(scores), np.std(scores))
    )


def test_deeper_trees_and_smaller_leaves_improve_training_score(spark):
    grid = search_forests(
        make_examples(spark, *make_nonlinear_data(400)),
        sizes=[1, 12],
        depths=[2, 30],
        min_leaves=[1, 8],
        folds=3,
    )
    scores = grid.toPandas().set_index(["trees", "depth", "min_leaf"])
    assert len(scores) == 8
    assert (
        scores.train_mean[12, 30, 1]
        > scores.train_mean[12, 30, 8]
        > scores.train_mean[12, 2, 8]
    )
    assert (
        scores.train_mean[12, 30, 1]
        > scores.valid_mean[12, 30, 1]
        > scores.valid_mean[1, 30, 1]
    )


def test_feature_vectors_store_scaled_and_one_hot_values_in_named_slots(
    spark, odd_data, folder
):
    scaled_feature_matrix(spark, odd_data, folder.root)
    matrix = folder.read_table("feature_matrix")
    attrs = matrix.schema["vector"].metadata["ml_attr"]["attrs"]
    assert attrs["numeric"][0] == {"idx": 0, "name": "years_experience"}
    assert "experience_level_EN" in [attr["name"] for attr in attrs["binary"]]
    for row in matrix.collect():
        expected = np.zeros(row.width)
        expected[:9], expected[list(row[10:16])] = row[1:10], 1
        np.testing.assert_array_equal(row.vector.toArray(), expected)
