"""Clustering of near-duplicate embeddings, using the neighbour graph edges that meet a cosine similarity threshold.

NN-descent finds the edges. Two exact steps handle dense regions that overflow its neighbour lists and blocks, without
materializing all their edges. First, vectors from different clusters are compared within each dense cell. Then the
edges of those clusters are counted: vectors within half the threshold angle of their cluster's centroid form a clique,
so only the remaining vectors need to be compared.

Recall is estimated against a brute-force search for a sample of vectors, and NN-descent continues with new seeds while
it is below the target.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    equal_null,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wagescope.clustering.components import EDGE_SCHEMA, connected_components, to_stars
from wagescope.llm import neighbour_descent
from wagescope.llm.neighbour_descent import (
    pairwise_cosines,
    run_nn_descent,
    assign_random_cells,
    initial_neighbours,
)
from wagescope.llm.tasks import WorkerBroadcast, coalesce_batches, slice_by_size
from wagescope.llm.tiles import (
    Tile,
    map_tiles,
    assign_cross_component_tiles,
    with_component_ids,
)
from wagescope.llm.vectors import (
    as_matrix,
    sample_vectors,
    normalize_rows,
    filter_valid_vectors,
)
from wagescope.operators.joins import join_lookup, join_large_lookup, inner_join_lookup
from wagescope.runtime.arrays import to_numpy
from wagescope.runtime.bounded import create_local_df
from wagescope.runtime.storage import Store, checkpoint, temporary_tables

THRESHOLD = 0.98

AUDIT_SAMPLE_SIZE = 1024
TARGET_RECALL = 0.99
MAX_ATTEMPTS = 3

_COUNT_SCHEMA = "id bigint, links bigint"
_CORE_SIDE = -(2**63)
_AUDIT_CELLS = 2**21


def embedding_duplicate_classes(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    group_col: str = "label",
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id), ``kept`` and ``recall`` per row.

    Vectors with the same ``group_col`` value are linked if the search finds that their double-precision cosine
    similarity is at least ``threshold``. ``recall`` is the mean fraction of true links found for the sampled vectors,
    or 1 if they have none.

    Rows excluded by ``filter_valid_vectors`` have no links and are kept; those with a null id also have no component.
    Rows with the same id get the same result. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    spark = embeddings.sparkSession
    label = when(col(group_col).isNotNull(), xxhash64(group_col)).alias("label")
    valid_df, dim = filter_valid_vectors(
        embeddings.select("vec_id", "embedding", label), ["label"]
    )
    with temporary_tables(spark) as store:
        if dim:
            clusters, recall = _cluster_duplicates(
                store(valid_df), dim, threshold, target_recall, store
            )
        else:
            clusters, recall = (
                create_local_df(spark, [], "id bigint, links bigint, component bigint"),
                1.0,
            )
        all_rows = embeddings.select(col("vec_id").cast("bigint").alias("id")).join(
            clusters, "id", "left"
        )
        result = all_rows.selectExpr(
            "id AS vec_id",
            "nvl(links, 0) AS n_links",
            "nvl(component, id) AS component_id",
        )
        return checkpoint(
            result.withColumns(
                {"kept": equal_null("vec_id", "component_id"), "recall": lit(recall)}
            )
        )


def _cluster_duplicates(
    vectors: DataFrame, dim: int, threshold: float, target_recall: float, store: Store
) -> tuple[DataFrame, float]:
    """Return ``links`` and ``component`` per ``id``, and the estimated recall. Identical vectors share one node."""
    nodes = store(
        vectors.groupBy("label", "vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    max_group_size = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
    graph = None
    for attempt in range(MAX_ATTEMPTS):
        cells = assign_random_cells(
            nodes, dim, max_group_size, threshold, attempt, store
        )
        graph = run_nn_descent(
            graph, initial_neighbours(cells, nodes, threshold), nodes, threshold, store
        )
        edges = graph.where(col("cosine") >= threshold).select("id", "neighbour")
        node_stats = store(
            _link_counts_and_components(edges, cells, nodes, threshold, store)
        )
        recall = _estimate_recall(node_stats, nodes, threshold, attempt)
        if recall >= target_recall:
            break
    results = nodes.join(node_stats, "id").selectExpr(
        "label", "vector", "links + copies - 1 AS links", "component"
    )
    row_results = join_large_lookup(
        vectors, results, ["label", "vector"], nodes.select("label", "vector", "copies")
    )
    return row_results.select("id", "links", "component"), recall


def _link_counts_and_components(
    edges: DataFrame, cells: DataFrame, nodes: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return each node's connected component and the total number of vectors in its adjacent nodes."""
    components = connected_components(edges)
    # Edges are symmetric unless a neighbour list is saturated, so copy counts can be summed over incoming edges.
    incoming = edges.join(nodes.select("id", "copies"), "id").groupBy(
        col("neighbour").alias("id")
    )
    counts = nodes.select("id").join(
        incoming.agg(F.sum("copies").alias("links")), "id", "left"
    )

    saturated = edges.groupBy("id").agg(
        (F.count("*") >= neighbour_descent.LONGEST_LIST).alias("saturated")
    )
    is_dense = col("saturated") | (col("count") > neighbour_descent.BLOCK_ROWS)
    dense_cells = store(
        cells.join(saturated, "id", "left").where(is_dense).select("group").distinct()
    )
    if not dense_cells.isEmpty():
        members = store(
            with_component_ids(
                inner_join_lookup(cells.select("group", "id"), dense_cells, ["group"]),
                components,
            )
        )
        components = connected_components(
            components.union(_find_cross_side_edges(members, nodes, threshold, store))
        )
        affected = (
            with_component_ids(members.select("id").distinct(), components)
            .select("side")
            .distinct()
        )
        clusters = inner_join_lookup(
            with_component_ids(nodes, components), affected, ["side"]
        ).withColumnRenamed("side", "group")
        exact_counts = _count_links(store(clusters), threshold, store).toDF(
            "id", "exact"
        )
        counts = counts.join(exact_counts, "id", "left").withColumn(
            "links", coalesce("exact", "links")
        )
    return with_component_ids(counts, components).selectExpr(
        "id", "nvl(links, 0) AS links", "side AS component"
    )


def _find_cross_side_edges(
    members: DataFrame, nodes: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Find edges between different ``side`` values in each group, reduced to a set with the same connectivity."""

    def find_edges(tiles: Iterator[Tile]) -> Iterator[dict[str, np.ndarray]]:
        for left, right in tiles:
            row, column = np.nonzero(_link_mask(left, right, threshold))
            yield {
                "id": to_numpy(left["id"])[row],
                "neighbour": to_numpy(right["id"])[column],
            }

    return map_tiles(
        _tile_vectors(members, nodes, store),
        lambda tiles: to_stars(coalesce_batches(find_edges(tiles))),
        EDGE_SCHEMA,
    )


def _count_links(clusters: DataFrame, threshold: float, store: Store) -> DataFrame:
    """Return the exact number of vectors linked to each node within its ``group``."""

    def count(tiles: Iterator[Tile]) -> Iterator[dict[str, np.ndarray]]:
        for left, right in tiles:
            adjacency = _link_mask(left, right, threshold)
            yield {
                "id": to_numpy(left["id"]),
                "links": adjacency @ to_numpy(right["copies"]),
            }
            if left is not right:
                yield {
                    "id": to_numpy(right["id"]),
                    "links": to_numpy(left["copies"]) @ adjacency,
                }

    in_core = _cosine_to_centroid() > math.cos(math.acos(threshold) / 2) + 1e-12
    side = when(in_core, _CORE_SIDE).otherwise(col("id")).alias("side")
    members = store(
        join_lookup(clusters, _compute_centroids(clusters), ["group"]).select(
            "group", "id", "copies", side
        )
    )
    core = members.where(col("side") == _CORE_SIDE)
    core_counts = join_lookup(
        core, core.groupBy("group").agg(F.sum("copies").alias("core")), ["group"]
    )
    tile_counts = map_tiles(
        _tile_vectors(members, clusters, store),
        lambda tiles: coalesce_batches(count(tiles)),
        _COUNT_SCHEMA,
    )
    return (
        tile_counts.union(core_counts.selectExpr("id", "core - copies"))
        .groupBy("id")
        .sum("links")
    )


def _compute_centroids(clusters: DataFrame) -> DataFrame:
    """Compute a ``centre`` per ``group`` by summing its vectors, each divided by its maximum absolute component."""
    max_abs = array_max(transform("vector", F.abs)).alias("largest")
    exploded = clusters.select("group", "vector", max_abs).select(
        "group", "largest", posexplode("vector")
    )
    sums = exploded.groupBy("group", "pos").agg(
        F.sum(col("col") / col("largest")).alias("total")
    )
    return sums.groupBy("group").agg(
        sort_array(collect_list(struct("pos", "total")))["total"].alias("centre")
    )


def _cosine_to_centroid() -> Column:
    def cosine(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return pa.array(
            np.nan_to_num(
                (
                    normalize_rows(as_matrix(vectors))
                    * normalize_rows(as_matrix(centroids))
                ).sum(axis=1)
            )
        )

    return arrow_udf(cosine, "double")("vector", "centre")


def _tile_vectors(members: DataFrame, nodes: DataFrame, store: Store) -> DataFrame:
    tiled = assign_cross_component_tiles(
        members.withColumn("weight", lit(1)), neighbour_descent.BLOCK_ROWS, store
    )
    return tiled.join(nodes.select("id", "vector", "copies"), "id")


def _link_mask(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return a mask of the vector pairs from two blocks that meet the threshold and differ in ``side``."""
    return (pairwise_cosines(left, right) >= threshold) & (
        to_numpy(left["side"])[:, None] != to_numpy(right["side"])
    )


def _estimate_recall(
    node_stats: DataFrame, nodes: DataFrame, threshold: float, seed: int
) -> float:
    """Compare a sample against all nodes by brute force and return the mean fraction of its true links found."""
    sample = (
        sample_vectors(nodes, AUDIT_SAMPLE_SIZE, seed).combine_chunks().to_batches()[0]
    )
    broadcast = WorkerBroadcast(nodes.sparkSession, sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast.get()
        ids = to_numpy(queries["id"])
        labels = to_numpy(queries["label"])
        counts = np.zeros(len(queries), np.int64)
        for batch in filter(len, batches):
            for block in (
                batch[rows]
                for rows in slice_by_size(np.full(len(batch), len(ids)), _AUDIT_CELLS)
            ):
                is_candidate = (labels[:, None] == to_numpy(block["label"])) & (
                    ids[:, None] != to_numpy(block["id"])
                )
                counts += (
                    is_candidate & (pairwise_cosines(queries, block) >= threshold)
                ) @ to_numpy(block["copies"])
        yield pa.record_batch({"id": ids[counts > 0], "links": counts[counts > 0]})

    ground_truth = (
        nodes.mapInArrow(count, _COUNT_SCHEMA)
        .groupBy("id")
        .agg(F.sum("links").alias("true_links"))
    )
    recall = (
        node_stats.join(F.broadcast(ground_truth), "id")
        .agg(avg(col("links") / col("true_links")))
        .first()[0]
    )
    return 1.0 if recall is None else recall
