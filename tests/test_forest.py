"""Test random forest splits against brute force and check that trees do not depend on partitioning."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from tests.brute_force import best_split_gain
from tests.comparing import collect_sorted_rows
from tests.training import (
    LAYOUT,
    make_examples,
    make_nonlinear_data,
    r_squared,
    predict_scores,
)
from wagescope.models import forest
from wagescope.models.bins import Bins
from wagescope.models.branch_format import serialize_subtree
from wagescope.models.branches import predict_at_depths, grow_subtrees
from wagescope.models.forest import TASK_ROWS, ForestModel, RandomForest
from wagescope.models.splits import Cells, TreeParams, Nodes, best_sides
from wagescope.models.training import TrainingSet
from wagescope.models.trunks import NODE_KEYS
from wagescope.runtime import bounded
from wagescope.runtime.arrays import hash_keys


def grow_local_trees(features, labels, num_trees, max_depth, min_leaf, max_features):
    """Grow trees locally with one bin per distinct value and return the tree params, binned features and trees."""
    edges = [np.unique(values)[:-1] for values in features.T[: LAYOUT.numbers]]
    params = TreeParams(
        Bins(LAYOUT, [edges]), max_depth, min_leaf, max_features, seed=0
    )
    rows = np.zeros(
        (num_trees, len(labels)),
        [("bins", params.bins.dtype, 5), ("label", "<i8"), ("draws", "u1")],
    )
    rows["bins"], rows["label"] = params.bins.of(features, 0), labels
    rows["draws"] = [
        params.draws(tree_id, np.arange(len(labels))) for tree_id in range(num_trees)
    ]
    bootstrap_samples = [tree_rows[tree_rows["draws"] > 0] for tree_rows in rows]
    return (
        params,
        rows["bins"][0],
        grow_subtrees(
            np.arange(num_trees),
            np.ones(num_trees, np.int64),
            bootstrap_samples,
            params,
        ),
    )


@pytest.mark.parametrize("classify", [False, True])
@pytest.mark.parametrize("min_leaf", [1, 3])
def test_node_values_and_splits_match_brute_force(classify, min_leaf):
    features, labels = make_nonlinear_data(120, classify=classify)
    encoded = LAYOUT.expand(features)
    labels = np.rint((labels - labels.min()) * 1_000)
    params, bins, trees = grow_local_trees(
        features, labels, 3, 30, min_leaf, LAYOUT.width
    )
    for tree_id, tree in enumerate(trees):
        weights, (leaf_values,) = params.draws(
            tree_id, np.arange(120)
        ), predict_at_depths(tree, bins, [30], params)
        pending = [(0, np.flatnonzero(weights))]
        while pending:
            node_index, rows = pending.pop()
            node = tree[node_index]
            best_gain = best_split_gain(
                encoded[rows], labels[rows], weights[rows], min_leaf
            )
            assert node["value"] == pytest.approx(
                np.average(labels[rows], weights=weights[rows]), abs=0.501
            )
            right_mask = params.goes_right(
                bins[rows, node["feature"]], node["feature"], node["cut"]
            )
            gain = best_split_gain(
                right_mask[:, None], labels[rows], weights[rows], min_leaf
            )
            assert (gain, node["gain"]) == pytest.approx(
                (best_gain, best_gain), abs=1e-3, rel=1e-6
            )
            if right_mask.any():
                pending += zip(node["children"], (rows[~right_mask], rows[right_mask]))
            else:
                assert (leaf_values[rows] == node["value"]).all()


def test_pruned_tree_matches_tree_grown_to_same_depth():
    features, labels = make_nonlinear_data(300, classify=True)
    params, bins, deep_trees = grow_local_trees(features, labels * 999, 4, 30, 2, 3)
    *_, shallow_trees = grow_local_trees(features, labels * 999, 4, 3, 2, 3)
    for deep, shallow in zip(deep_trees, shallow_trees):
        np.testing.assert_array_equal(
            predict_at_depths(deep, bins, [3, 30], params)[0],
            predict_at_depths(shallow, bins, [30], params)[0],
        )


@pytest.mark.parametrize(
    ("min_leaf", "tried_slots"), [(1, LAYOUT.width), (4, LAYOUT.width), (2, 3)]
)
def test_sort_based_splits_match_histogram_splits(monkeypatch, min_leaf, tried_slots):
    features, labels = make_nonlinear_data(2_000)
    results = []
    for bins_per_row in (0, 100, 10**6):
        monkeypatch.setattr("wagescope.models.branches._BINS_PER_ROW", bins_per_row)
        *_, trees = grow_local_trees(
            features, np.rint((labels + 2) * 2**37), 3, 30, min_leaf, tried_slots
        )
        results.append(
            [
                (serialize_subtree(tree).tobytes(), sorted(tree["gain"]))
                for tree in trees
            ]
        )
    assert results[0] == results[1] == results[2]


def test_few_candidate_splits_need_exact_scoring():
    features, labels = make_nonlinear_data(5_000)
    with patch(
        "wagescope.models.branches.best_sides", wraps=best_sides
    ) as best_sides_spy:
        *_, (tree,) = grow_local_trees(
            features, np.rint((labels + 2) * 2**37), 1, 30, 2, LAYOUT.width
        )
    assert sum(len(call.args[1].node) for call in best_sides_spy.call_args_list) < len(
        tree
    )


@pytest.mark.parametrize("bins_per_row", [0, 10**6])
@pytest.mark.parametrize(
    ("base", "unit"), [(2**39, 2**36), (2**40, 2**18), (2**40, 2**6), (2**50, 2**47)]
)
def test_candidate_filtering_keeps_best_split_for_nearly_equal_labels(
    monkeypatch, bins_per_row, base, unit
):
    (features, labels), results = make_nonlinear_data(600), []
    monkeypatch.setattr("wagescope.models.branches._BINS_PER_ROW", bins_per_row)
    for _ in range(2):
        *_, trees = grow_local_trees(
            features, np.rint(base + labels * unit), 3, 30, 1, LAYOUT.width
        )
        results.append([serialize_subtree(tree).tobytes() for tree in trees])
        monkeypatch.setattr("wagescope.models.tallies._ROUNDING", np.inf)
    assert results[0] == results[1]


def test_bootstrap_weights_are_poisson_quantiles_of_row_hashes():
    params = TreeParams(Bins(LAYOUT, [[np.zeros(0)] * 3]), 30, 2, tried_slots=3, seed=5)
    row_ids = np.arange(500_000)
    poisson_cdf = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
    np.testing.assert_array_equal(
        params.draws(7, row_ids),
        np.searchsorted(poisson_cdf, hash_keys(5, 7, row_ids) / 2.0**64),
    )


def test_rows_are_bootstrapped_and_features_are_sampled_uniformly():
    params = TreeParams(Bins(LAYOUT, [[np.zeros(0)] * 3]), 30, 2, tried_slots=3, seed=0)
    weights_a, weights_b = (
        params.draws(tree_id, np.arange(100_000)) for tree_id in (0, 1)
    )
    assert (
        weights_a.mean(),
        (weights_a == 0).mean(),
        np.corrcoef(weights_a, weights_b)[0, 1],
    ) == pytest.approx((1, 0.368, 0), abs=0.01)

    feature_bins = np.array([0, 1, 2, 4, 5, 6, 7, 9, 10])
    node_ids = np.arange(1, 5_001)
    cells = Cells(
        np.arange(5_000).repeat(9), np.tile(feature_bins, 5_000), None, None, None
    )
    feature_mask = params.tries(
        Nodes(node_ids * 0, node_ids, None, None, None), cells
    ).reshape(5_000, 9)
    assert (feature_mask.sum(axis=1) == 3).all()
    np.testing.assert_allclose(feature_mask.mean(axis=0), 1 / 3, atol=0.03)


@pytest.fixture(scope="module")
def large(spark):
    """Fit a forest on more rows than the per-task limit, a third of which are duplicates of one row."""
    features, labels = make_nonlinear_data(1_800)
    features[:500], labels[:500] = features[0], labels[0]
    training = TrainingSet.of(
        make_examples(spark, features, labels), [expr("row_id < 1500")]
    )
    return (
        RandomForest(trees=10, task_rows=200).fit(training),
        training,
        features,
        labels,
    )


def test_task_row_limit_is_enforced_without_changing_scores(large):
    model, training, _, labels = large
    node_sizes_df = model.below.groupBy(*NODE_KEYS).agg(
        F.sum(length("rows")) / model.shape.drawn_row.itemsize
    )
    assert max(size for *_, size in node_sizes_df.collect()) <= 200
    (scores,) = predict_scores(model, training)
    np.testing.assert_array_equal(
        predict_scores(RandomForest(trees=10).fit(training), training)[0], scores
    )
    assert scores[0] == pytest.approx(labels[0], abs=0.01)
    assert r_squared(labels[1_500:], scores[1_500:]) > 0.93


def test_training_with_only_aggregations_and_joins_gives_same_scores(
    spark, monkeypatch
):
    features, labels = make_nonlinear_data(40, classify=True)
    training = TrainingSet.of(
        make_examples(spark, features, labels, classify=True),
        [lit(True), expr("row_id < 30")],
    )
    forest_params = {"trees": 5, "min_leaf": 4, "sqrt_slots": True}
    expected = predict_scores(RandomForest(**forest_params).fit(training), training)
    monkeypatch.setattr(bounded, "SMALL_ROWS", 2)
    model = RandomForest(**forest_params, task_rows=0).fit(training)
    assert model.below.isEmpty()
    np.testing.assert_array_equal(predict_scores(model, training), expected)


def test_each_tree_splits_root_on_its_own_bootstrap_sample(large):
    model, _, features, labels = large
    roots = collect_sorted_rows(model.trunk[0].select("tree", "gain", "feature", "cut"))
    assert len({root[2:] for root in roots}) > 1
    for tree_id, gain, *_ in roots[:3]:
        weights = model.shape.growth.draws(tree_id, np.arange(1_500))
        in_bag = np.flatnonzero(weights)
        best_gain = best_split_gain(
            LAYOUT.expand(features[in_bag]), labels[in_bag], weights[in_bag], 2
        )
        assert (
            0.99 * best_gain
            < gain * model.shape.step_sizes[0] ** 2
            <= best_gain * (1 + 1e-9)
        )


def test_pruning_within_top_levels_predicts_node_values(large):
    model, training, _, labels = large
    pruned = model.predict_pruned(
        training.rows_per_fit(col("trains")), [1, 10], [0, 1]
    ).toPandas()
    scores = pruned.groupby(["depth", "trees"]).score.unique()
    means = [
        np.average(
            labels[:1_500], weights=model.shape.growth.draws(tree_id, np.arange(1_500))
        )
        for tree_id in range(10)
    ]
    assert [*scores[0, 1], *scores[0, 10]] == pytest.approx([means[0], np.mean(means)])
    assert len(scores[1, 1]) == 2 < len(scores[1, 10])


def test_reloaded_forest_preserves_scores_and_ranks_informative_features_highest(
    large, folder
):
    model, training, *_ = large
    model.save(folder)
    loaded = ForestModel.load(folder)
    np.testing.assert_array_equal(
        predict_scores(loaded, training), predict_scores(model, training)
    )
    features_by_gain = [
        feature for _, feature, _ in collect_sorted_rows(loaded.slot_gains(), "gain")
    ]
    assert features_by_gain[-2:] == [5, 0]
    assert 2 not in features_by_gain


def test_leaves_in_top_levels_keep_their_own_values(spark):
    features, _ = make_nonlinear_data(400)
    labels = features[:, 4]
    training = TrainingSet.of(
        make_examples(spark, features, labels, classify=True), [lit(True)]
    )
    np.testing.assert_array_equal(
        predict_scores(RandomForest(trees=2).fit(training), training)[0], labels
    )


def test_input_over_batch_limit_is_scored_in_chunks(spark, monkeypatch):
    features, labels = make_nonlinear_data(50)
    training = TrainingSet.of(make_examples(spark, features, labels), [lit(True)])
    model = RandomForest(trees=5).fit(training)
    expected = np.tile(predict_scores(model, training), 20)
    monkeypatch.setattr(forest, "SCORED_LOT_ROWS", 1_000)
    repeated = TrainingSet.of(
        make_examples(spark, np.tile(features, (20, 1)), np.tile(labels, 20)),
        [lit(True)],
    )
    np.testing.assert_array_equal(predict_scores(model, repeated), expected)


@pytest.mark.slow
def test_nodes_over_task_limit_add_distributed_levels_without_changing_scores(spark):
    features, labels = make_nonlinear_data(600_000)
    training = TrainingSet.of(
        make_examples(spark, features, labels), [expr("row_id % 10 > 0")]
    )
    default_model, high_limit_model = (
        RandomForest(4, task_rows=limit).fit(training)
        for limit in (TASK_ROWS, len(labels))
    )
    assert len(default_model.trunk) > len(high_limit_model.trunk)
    (scores,) = predict_scores(default_model, training)
    np.testing.assert_array_equal(scores, predict_scores(high_limit_model, training)[0])
    assert r_squared(labels[::10], scores[::10]) > 0.95
