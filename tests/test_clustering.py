"""Tests for clustering, silhouette scores and projection against brute-force references."""

import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tests.brute_force import silhouettes, within_cluster_ss
from tests.comparing import collect_sorted_rows
from wagescope.clustering.components import connected_components


def to_ordered_pandas(df):
    return df.toPandas().set_index("row_ord").sort_index()


def best_merge_inertia(points, labels):
    return min(
        within_cluster_ss(points, np.where(labels == b, a, labels))
        for a, b in combinations(np.unique(labels), 2)
    )


@pytest.mark.parametrize("task_edges", [0, 1_000])
def test_connected_components_on_path_and_star_graphs(spark, task_edges):
    path_a, path_b, star = np.split(np.random.default_rng(0).permutation(90), 3)
    edges = [
        *zip(path_a, path_a[1:]),
        *zip(path_b, path_b[1:]),
        *((star[0], node) for node in star),
    ]
    edges_df = spark.createDataFrame(
        np.array(edges).tolist(), "a bigint, b bigint"
    ).repartition(3)
    expected = sorted(
        (node, nodes.min())
        for nodes in (path_a, path_b, star)
        for node in nodes
        if node != nodes.min()
    )
    assert collect_sorted_rows(connected_components(edges_df, task_edges)) == expected
