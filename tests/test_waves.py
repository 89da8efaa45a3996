"""Test that forests processed in waves (batches of trees) use bounded storage and match single-wave results."""

import time
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import collect_sorted_rows
from tests.test_forest import grow_local_trees
from tests.training import LAYOUT, make_examples, make_nonlinear_data, predict_scores
from wagescope.models import forest
from wagescope.models.branch_format import deserialize_subtree, serialize_subtree
from wagescope.models.branches import predict_at_depths
from wagescope.models.forest import ForestModel, RandomForest
from wagescope.models.training import TrainingSet
from wagescope.models.trunks import NodeChunk, NodeChunkSource
from wagescope.models.waves import plan_waves
from wagescope.runtime.concurrency import run_concurrently
from wagescope.runtime.storage import CheckpointScope, find_files


@pytest.fixture(scope="module")
def small(spark):
    """Return a fitted two-tree forest, its training set and its predicted scores."""
    training = TrainingSet.of(
        make_examples(spark, *make_nonlinear_data(300, classify=True), classify=True),
        [lit(True)],
    )
    model = RandomForest(trees=2, sqrt_slots=True).fit(training)
    return model, training, predict_scores(model, training)


@pytest.mark.parametrize("rows", [3, 5_000])
def test_subtree_serialization_is_compact_and_lossless(rows):
    features, labels = make_nonlinear_data(rows)
    config, bins, subtrees = grow_local_trees(
        features, np.rint((labels + 2) * 2**36), 1, 30, 2, LAYOUT.width
    )
    (subtree,), depths = subtrees, [0, 1, 5, 30]
    loaded = deserialize_subtree(serialized := serialize_subtree(subtree))
    assert len(serialized) < 50 + 5 * len(subtree)
    np.testing.assert_array_equal(
        predict_at_depths(loaded, bins, depths, config),
        predict_at_depths(subtree, bins, depths, config),
    )
    fields = ["value", "gain", "feature", "cut"]
    assert sorted(loaded[fields].tolist()) == sorted(subtree[fields].tolist())


def test_gains_are_summed_across_waves(small, monkeypatch):
    model, *_ = small
    expected = collect_sorted_rows(model.slot_gains(), "slot")
    monkeypatch.setattr(forest, "WAVE_ROWS_PER_CORE", 0)
    np.testing.assert_allclose(
        collect_sorted_rows(model.slot_gains(), "slot"), expected, rtol=1e-12
    )


def test_one_tree_per_wave_gives_same_probabilities(small, monkeypatch):
    _, training, expected = small
    monkeypatch.setattr(forest, "WAVE_ROWS_PER_CORE", 0)
    monkeypatch.setattr(forest, "TRUNK_WAVE_NODES", 0)
    np.testing.assert_array_equal(
        predict_scores(RandomForest(trees=2, sqrt_slots=True).fit(training), training),
        expected,
    )


def test_checkpoint_scope_cleans_up_shuffle_and_checkpoint_files(spark):
    local_dir, *_ = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    shuffle_glob = f"{local_dir}/*/shuffle_*"
    checkpoint_glob = f"{spark.conf.get('spark.checkpoint.dir')}/*/rdd-*"
    files_before = {
        *find_files(spark, shuffle_glob),
        *find_files(spark, checkpoint_glob),
    }
    df = spark.range(100).repartition(3, "id").groupBy(col("id") % 7).count()
    with CheckpointScope(spark) as scope:
        assert len(scope.keep(df).collect()) == 7
        assert set(find_files(spark, shuffle_glob)) <= files_before
        assert len(set(find_files(spark, checkpoint_glob)) - files_before) == 1
    assert set(find_files(spark, checkpoint_glob)) <= files_before


def test_saving_in_waves_overwrites_subtrees_and_preserves_scores(
    small, folder, monkeypatch
):
    model, training, expected = small
    folder.write_table("branches", model.below)
    monkeypatch.setattr(forest, "WAVE_ROWS_PER_CORE", 0)
    model.save(folder)
    np.testing.assert_array_equal(
        predict_scores(ForestModel.load(folder), training), expected
    )


def test_pruned_predictions_in_waves_match_single_wave(small, monkeypatch):
    model, training, _ = small
    df = training.rows_per_fit(col("trains"))
    expected = sorted(model.predict_pruned(df, [1, 2], [1, 4, 30]).collect())
    monkeypatch.setattr(forest, "WAVE_ROWS_PER_CORE", 0)
    monkeypatch.setattr(forest, "BUCKET_ROWS", 100)
    assert sorted(model.predict_pruned(df, [1, 2], [1, 4, 30]).collect()) == expected


def test_fits_of_any_size_are_split_into_bounded_waves():
    row_counts = [0, 3, 4, 60, 0, 5, 500, 9, 1]
    waves = plan_waves(row_counts, 10, 100)
    assert [
        (fit, tree) for wave in waves for fit in wave.fits for tree in wave.trees
    ] == list(np.ndindex(9, 10))
    assert all(
        wave.rows(row_counts) <= 100 or len(wave.fits) == len(wave.trees) == 1
        for wave in waves
    )
    assert waves[0].fits == range(3)


def test_waves_respect_concurrency_limit(spark, small):
    (model, *_), running = small, []

    def run_wave():
        with model._turn():
            running.append(True)
            time.sleep(0.1)
            concurrency = len(running)
            running.pop()
        return concurrency

    assert max(run_concurrently(spark, *[run_wave] * 6)) <= forest.CONCURRENT_WAVES


def test_partitioning_training_rows_leaves_no_shuffle_files(spark):
    local_dir, *_ = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    files_before = set(find_files(spark, f"{local_dir}/*/shuffle_*"))
    training = TrainingSet.of(
        make_examples(spark, *make_nonlinear_data(300)), [lit(True)]
    )
    assert set(find_files(spark, f"{local_dir}/*/shuffle_*")) <= files_before
    assert training.rows.count() == 300


def test_concurrent_waves_have_bounded_disk_usage_per_core(spark, small):
    (model, *_), cores = small, spark.sparkContext.defaultParallelism
    row_counts = [2_000_000 * cores]
    max_wave_rows = max(wave.rows(row_counts) for wave in model._waves(row_counts))
    assert forest.CONCURRENT_WAVES * max_wave_rows * 24 / cores <= 100 * 2**20


def test_predict_preserves_input_columns_without_extra_shuffle(
    small, monkeypatch, capsys
):
    model, training, (expected,) = small
    monkeypatch.setattr(forest, "BUCKET_ROWS", 64)
    note = expr("if(row_id % 3 = 0, NULL, array(string(row_id)))")
    scored_df = model.predict(
        training.rows_per_fit(col("trains")).withColumn("note", note).repartition(3)
    )
    scored_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    actual = sorted((row.row_id, row.note, row.score) for row in scored_df.collect())
    assert actual == [
        (row_id, [str(row_id)] if row_id % 3 else None, score)
        for row_id, score in enumerate(expected)
    ]


def test_small_wave_is_saved_as_single_file(spark, small, folder, monkeypatch):
    model, *_ = small
    monkeypatch.setattr(forest, "LOT_ROWS", 20)
    model.save(folder)
    assert len(find_files(spark, folder.path("branches/part-*"))) == 1


def test_row_routing_evaluates_each_distinct_split_once_per_block():
    rows = np.zeros(512, [("bins", "u1", 9), ("place", "<i8")])
    rows["place"], rows["bins"] = (
        np.arange(512),
        np.arange(512)[:, None] >> np.arange(8, -1, -1) & 1,
    )
    defaults = {
        "fit": 0,
        "value": 0.0,
        "cut": 0,
        "left_is_open": False,
        "right_is_open": False,
    }
    nodes = [(tree, node) for tree in (0, 1) for node in range(1, 512)]
    splits = [
        {"tree": tree, "node": node, "feature": node.bit_length() - 1, **defaults}
        for tree, node in nodes
    ]
    config = Mock(
        **{"goes_right.side_effect": lambda bins, _, threshold: bins > threshold}
    )
    roots = [NodeChunk(0, tree, 1, True, [], rows) for tree in (0, 1)]
    source = NodeChunkSource(
        None, iter, rows.dtype, config, listed=(pa.Table.from_pylist(splits),)
    )
    actual = sorted(
        (leaf.tree, leaf.node, *leaf.rows["place"])
        for leaf in source.reader(only_open=False)(roots)
    )
    assert actual == [(tree, 512 + row, row) for tree in (0, 1) for row in range(512)]
    assert config.goes_right.call_count == 9
