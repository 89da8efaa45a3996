"""Tests for nearest-neighbour search and embedding deduplication against brute-force references."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.brute_force import connected_components
from wagescope.llm import neighbour_descent, neighbour_search
from wagescope.llm.dimension_scan import Rotation, prune_candidates
from wagescope.llm.embedding_duplicates import embedding_duplicate_classes
from wagescope.llm.neighbour_descent import (
    run_nn_descent,
    assign_random_cells,
    initial_neighbours,
)
from wagescope.llm.neighbour_search import (
    build_index,
    assign_probe_batches,
    nearest_neighbours,
)
from wagescope.llm.queries import embedding_duplicates, embedding_neighbours
from wagescope.llm.vectors import normalize_rows, filter_valid_vectors
from wagescope.runtime.bounded import create_local_df
from wagescope.runtime.storage import store

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 1.0, 1.0],
]


@pytest.fixture
def embeddings(spark):
    """Return a factory for DataFrames of (id, vector, label) rows, with extra columns to test name collisions."""
    schema = "vec_id bigint, embedding array<double>, label int, id string, vector string, score string"
    return lambda rows: create_local_df(
        spark, [(*row, "x", "y", "z") for row in rows], schema
    ).repartition(3)


def check_and_compute_recall(results, vectors, k):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    hits = []
    for query_id in sorted({row.query_id for row in results}):
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += [scores[row.vec_id] >= np.sort(scores)[-k] for row in rows]
    return np.mean(hits)


def test_partial_distance_pruning_drops_far_candidates_and_keeps_neighbours():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(
        rng.normal(size=(20, 64)).repeat(100, axis=0)
        + 0.4 * rng.normal(size=(2000, 64))
    )
    rotation = Rotation.draw(64, 1.0, seed=0)
    queries, rows = map(
        rotation.in_column_blocks,
        (rotation.of_queries(vectors[::20]), rotation.of_rows(vectors)),
    )
    distances = 2 - 2 * vectors[::20] @ vectors.T
    kth_distances = np.sort(distances, axis=1)[:, 20]
    thresholds = np.outer(rotation.critical_shares, kth_distances)
    query_idx, row_idx, _ = prune_candidates(
        queries[:1], rows[:1], np.ones(distances.shape, bool), thresholds
    )
    assert len(row_idx) < 0.1 * distances.size
    assert (
        distances[query_idx, row_idx] < kth_distances[query_idx]
    ).sum() >= 0.995 * 20 * 100


def test_search_recall_with_skewed_norms_across_shards_and_batches(
    embeddings, monkeypatch
):
    for name, value in {
        "SHARD_ROWS": 100,
        "BATCH_QUERIES": 60,
        "CALIBRATION_QUERIES": 40,
    }.items():
        monkeypatch.setattr(neighbour_search, name, value)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 40)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[:1000] = vectors[0] + 0.01 * rng.normal(size=(1000, 40))
    df = embeddings(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    index = build_index(df)
    assert index.list_sizes.sum() == 3000
    assert index.shards.selectExpr("max(size(ids))").first()[0] < 150
    results = nearest_neighbours(index, df.where("vec_id % 20 = 0"), 10).collect()
    assert (
        len(results) == 1500 and check_and_compute_recall(results, vectors, 10) >= 0.9
    )


def test_inverted_list_is_replicated_only_for_its_probe_batches(
    spark, embeddings, monkeypatch
):
    monkeypatch.setattr(neighbour_search, "BATCH_QUERIES", 50)
    vectors = np.random.default_rng(0).normal(size=(200, 8))
    index = build_index(
        embeddings(
            [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
        )
    )
    probes_df = spark.range(150).selectExpr(
        "id", "if(id < 10, array(0, 2), array(0)) AS lists"
    )
    shards, probes = (
        df.select("list", "batch").collect()
        for df in assign_probe_batches(index, probes_df)
    )
    assert sorted(shards) == [(0, 0), (0, 1), (0, 2), (2, 0)]
    assert len(probes) == 160 and set(probes) == set(shards)


def test_search_handles_ties_few_candidates_and_invalid_rows(embeddings):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    df = embeddings([(*row, None) for row in [*rows, *enumerate(INVALID_VECTORS, 10)]])
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0, 1.0),
        (0, 2, 3, 2.0, 1.0),
        (0, 3, 1, -1.0, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 1)]])
def test_empty_or_single_row_input_has_no_neighbours_or_duplicates(embeddings, rows):
    df = embeddings(rows)
    assert nearest_neighbours(build_index(df), df, 5).collect() == []
    assert embedding_duplicate_classes(df).collect() == [(0, 0, 0, True, 1.0)] * len(
        rows
    )


def test_search_recall_on_sample_corpus(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    results = embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert {row.query_id for row in results} == set(range(0, len(table), 20))
    assert check_and_compute_recall(
        results, np.array(table["embedding"].to_pylist()), 20
    ) == pytest.approx(results[0].sample_recall)
    assert results[0].sample_recall >= 0.9


def expected_duplicate_clusters(vectors, labels):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    return [
        (node, adjacency[node].sum(), roots[node], roots[node] == node)
        for node in range(len(vectors))
    ]


def make_clustered_vectors(sizes, noise, seed=0):
    """Generate noisy vectors around random centres so some intra-cluster cosines fall below the threshold."""
    rng = np.random.default_rng(seed)
    centres = normalize_rows(rng.normal(size=(len(sizes), 24))).repeat(sizes, axis=0)
    return rng.permutation(centres + noise * rng.normal(size=centres.shape))


def test_deduplication_with_full_neighbour_lists_and_exact_duplicates(
    embeddings, monkeypatch
):
    monkeypatch.setattr(neighbour_descent, "BLOCK_ROWS", 100)
    vectors = make_clustered_vectors([400, 40, 20, *[4] * 30, *[1] * 200], noise=0.026)
    vectors = np.vstack([vectors, vectors[[0] * 50 + [1, 2, 3]], 3 * vectors[:20]])
    labels = np.arange(len(vectors)) % 2
    result_df = embedding_duplicate_classes(
        embeddings(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    assert sorted(result_df.drop("recall").collect()) == expected_duplicate_clusters(
        vectors, labels
    )


def test_single_edge_merges_dense_clusters_with_full_neighbour_lists(
    embeddings, monkeypatch
):
    monkeypatch.setattr(neighbour_descent, "BLOCK_ROWS", 40)
    degrees = np.concatenate([np.linspace(-10, 0, 150), np.linspace(11.45, 14, 60)])
    vectors = np.column_stack(
        [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))]
    )
    result_df = embedding_duplicate_classes(
        embeddings((n, vector, 0) for n, vector in enumerate(vectors.tolist()))
    )
    assert sorted(result_df.drop("recall").collect()) == expected_duplicate_clusters(
        vectors, np.zeros(len(vectors))
    )
    assert result_df.where("kept").count() == 1


def test_nn_descent_improves_initial_graph_and_recall_reflects_missed_edges(
    embeddings, monkeypatch
):
    monkeypatch.setattr(neighbour_descent, "MAX_CUTTINGS", 2)
    monkeypatch.setattr(neighbour_descent, "CELL_ROWS", 4)
    vectors = make_clustered_vectors([12] * 40 + [2] * 100, noise=0.02)
    df = embeddings(
        (vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())
    )
    true_degrees = np.array(
        [
            degree
            for _, degree, _, _ in expected_duplicate_clusters(
                vectors, np.zeros(len(vectors))
            )
        ]
    )

    nodes = store(filter_valid_vectors(df, ["label"])[0])
    initial_edges = store(
        initial_neighbours(
            assign_random_cells(nodes, 24, len(vectors), 0.98, 0, store), nodes, 0.98
        )
    )
    assert (
        initial_edges.where("cosine >= 0.98")
        .select("id", "neighbour")
        .distinct()
        .count()
        < 0.95 * true_degrees.sum()
    )
    assert (
        run_nn_descent(None, initial_edges, nodes, 0.98, store)
        .where("cosine >= 0.98")
        .count()
        > 0.98 * true_degrees.sum()
    )

    results = sorted(embedding_duplicate_classes(df, target_recall=0).collect())
    node_recalls = (
        np.array([row.n_links for row in results])[true_degrees > 0]
        / true_degrees[true_degrees > 0]
    )
    assert (
        results[0].recall == pytest.approx(node_recalls.mean())
        and results[0].recall < 1
    )
    assert (
        embedding_duplicate_classes(df, target_recall=1).first().recall
        > results[0].recall
    )


def test_invalid_rows_are_not_matched_as_duplicates(embeddings):
    ones = [1.0, 1.0]
    rows = [
        (1, ones, 0),
        (2, ones, 0),
        (2, ones, 0),
        (3, [1e200, 1e200], 0),
        (4, ones, 1),
        (5, ones, None),
    ]
    rows += [
        (6, ones, None),
        (None, ones, 0),
        *((vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_VECTORS, 10)),
    ]
    results = embedding_duplicate_classes(embeddings(rows)).drop("recall").collect()
    expected = [
        (n, 2, 1, n == 1) if n in (1, 2, 3) else (n, 0, n, True) for n, _, _ in rows
    ]
    assert sorted(map(tuple, results), key=str) == sorted(expected, key=str)


def test_deduplication_matches_brute_force_on_sample_corpus(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    expected = expected_duplicate_clusters(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    )
    assert (
        sorted(
            embedding_duplicates(spark, str(data_root / "sf0.001"))
            .drop("recall")
            .collect()
        )
        == expected
    )
