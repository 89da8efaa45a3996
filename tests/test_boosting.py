"""Tests for gradient boosting against a simple recursive reference implementation."""

import pickle

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.training import LAYOUT, make_examples, fit_and_score, make_nonlinear_data
from wagescope.models import boosting
from wagescope.models.boosting import Boosting
from wagescope.models.training import TrainingSet
from wagescope.runtime.blocks import CachedBlocks


def reference_tree_predictions(features, grad, hess, depth, second_order):
    penalty, weights = (1.0, hess) if second_order else (0.0, np.ones(len(grad)))
    predictions = np.full(len(grad), -grad.sum() / (hess.sum() + penalty))
    left_masks = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    gains = [
        sum(
            grad[mask].sum() ** 2 / (weights[mask].sum() + penalty)
            for mask in (left, ~left)
        )
        for left in left_masks
    ]
    if (
        depth
        and max(gains, default=0) > grad.sum() ** 2 / (weights.sum() + penalty) + 1e-9
    ):
        left = left_masks[np.argmax(gains)]
        for mask in (left, ~left):
            predictions[mask] = reference_tree_predictions(
                features[mask], grad[mask], hess[mask], depth - 1, second_order
            )
    return predictions


@pytest.mark.parametrize("classify", [False, True])
@pytest.mark.parametrize("second_order", [False, True])
def test_predictions_match_reference_implementation(spark, classify, second_order):
    features, labels = make_nonlinear_data(3_000, classify=classify, noise=1.0)
    features[:, 0] = np.round(features[:, 0] * 4)

    def inverse_link(margin):
        return 1 / (1 + np.exp(-margin)) if classify else margin

    margin = np.full(
        3_000,
        np.log(labels.mean() / (1 - labels.mean())) if classify else labels.mean(),
    )
    for _ in range(12):
        hess = (
            inverse_link(margin) * (1 - inverse_link(margin))
            if classify
            else np.ones(3_000)
        )
        margin += 0.1 * reference_tree_predictions(
            LAYOUT.expand(features),
            inverse_link(margin) - labels,
            hess,
            3,
            second_order,
        )

    learner = Boosting(second_order, trees=12, depth=3)
    (scores,) = fit_and_score(
        learner, make_examples(spark, features, labels, classify=classify), "true"
    )
    np.testing.assert_allclose(scores, inverse_link(margin), atol=1e-5)


def make_large_block(bin_counts, classify, fits=1):
    """Build a block of random rows with an initial single-leaf tree applied."""
    rng = np.random.default_rng(0)
    row_counts = [20_000 + 500 * fit for fit in range(fits)]
    binned = [
        np.array([rng.integers(num_bins, size=n) for num_bins in bin_counts], np.uint8)
        for n in row_counts
    ]
    labels = [rng.random(n) > 0.7 if classify else rng.random(n) for n in row_counts]
    block = {
        "binned": binned,
        "label": labels,
        "margin": [rng.normal(size=n) for n in row_counts],
    }
    return boosting._add_tree(
        block, np.zeros((3, fits, 1), np.int32), np.zeros((fits, 1)), classify
    )


def assert_bundled_sums_match_reference(classify, count, fits=1):
    bin_counts = [256, 4, 1, 16, 2, 8]
    block = make_large_block(bin_counts, classify, fits)
    splits = np.tile([[[0, 3]], [[0, 0]], [[0, 5]]], (1, fits, 1))
    (histograms,) = boosting._compute_histograms(
        block, splits, np.tile([False, True], (fits, 1)), bin_counts, count
    )
    for fit, (binned, label, estimate) in enumerate(
        zip(block["binned"], block["label"], block["estimate"])
    ):
        stats = [estimate - label, estimate * (1 - estimate) if classify else 1.0, 1.0][
            : 2 + count
        ]
        expected = [
            np.hstack([np.bincount(bins, values * (binned[3] > 5)) for bins in binned])
            for values in stats
        ]
        np.testing.assert_allclose(histograms[:, fit, 0], expected, atol=1e-9)


def test_feature_bundling_preserves_gradient_hessian_and_count_histograms():
    assert boosting._bundle_features([256, 4, 1, 16, 2, 8], 4_096) == [
        [2, 3, 0],
        [4, 1, 5],
    ]
    assert_bundled_sums_match_reference(classify=True, count=True)


def test_classification_block_serializes_compactly():
    assert len(pickle.dumps(make_large_block([8] * 15, classify=True))) < 33 * 20_000
    assert_bundled_sums_match_reference(classify=True, count=False)


def test_regression_block_serializes_compactly():
    assert len(pickle.dumps(make_large_block([8] * 15, classify=False))) < 32 * 20_000
    assert_bundled_sums_match_reference(classify=False, count=False)


def test_batches_are_concatenated_into_large_blocks(spark):
    with CachedBlocks(
        spark.range(0, 60_000, numPartitions=1), block_rows=25_000
    ) as blocks:
        assert blocks.sum(lambda block: (1, block["id"].sum())) == (
            3,
            sum(range(60_000)),
        )


def test_single_pass_computes_separate_histograms_per_fold():
    assert_bundled_sums_match_reference(classify=True, count=True, fits=6)


def test_training_pass_runs_one_balanced_task_per_core(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("wagescope.runtime.partitioning.MAX_PARTITION_ROWS", 400)
    training_set = TrainingSet.of(
        make_examples(spark, *make_nonlinear_data(1_000 * num_cores)), [lit(True)]
    )
    with training_set.blocks(block_rows=10**6) as blocks:
        totals = blocks.sum(
            lambda block: (1, 850 < len(block["label"]) < 1_150, len(block["label"]))
        )
    assert totals == (num_cores, num_cores, training_set.count)


def test_probabilities_are_recomputed_instead_of_cached():
    block = make_large_block([8] * 15, classify=True)
    codec = boosting._BlockCodec(classify=True)
    packed = codec.pack(block)
    assert len(pickle.dumps(packed)) < 25 * 20_000
    np.testing.assert_equal(codec.unpack(packed), block)


def test_low_cardinality_features_are_bit_packed():
    bin_counts = [40, 3, 256, 80, 27, 110, 2, 4, 5, 8, 8, 7, 17, 26, 8, 1]
    block = make_large_block(bin_counts, classify=False, fits=2)
    codec = boosting._BlockCodec(False, boosting._allocate_bit_fields(bin_counts, 8))
    packed = codec.pack(block)
    assert len(pickle.dumps(packed)) < 25 * 40_500
    np.testing.assert_equal(codec.unpack(packed), block)


def test_storage_level_stays_deserialized_with_disk_spill_after_update(spark):
    with CachedBlocks(spark.range(100)) as blocks:
        for num_updates in range(2):
            assert blocks.sum(lambda block: (block["id"].sum(),)) == (
                4_950 + 100 * num_updates,
            )
            storage_level = blocks._blocks.getStorageLevel()
            assert storage_level.deserialized and storage_level.useDisk
            blocks.update(lambda block: {"id": block["id"] + 1})
