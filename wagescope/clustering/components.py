"""Connected components of a graph represented as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from wagescope.operators.joins import join_large_lookup
from wagescope.runtime.arrays import to_numpy
from wagescope.runtime.storage import checkpoint

# Maximum number of edges buffered per task (32 MB).
MAX_EDGES_PER_TASK = 2_000_000

EDGE_SCHEMA = "node bigint, lower bigint"


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node ID connected to it. Root nodes have no output row.

    ``edges`` must have two bigint columns. Each partition is first contracted to star graphs, which removes most
    edges. While more than ``max_task_edges`` remain, large-star and small-star steps (Kiveris et al., 2014) shrink the
    graph using joins that salt high-degree nodes to handle skew.
    """
    edge_cols = edges.columns
    graph = edges.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("lower")
    ).where("node != lower")
    graph = checkpoint(graph.mapInArrow(to_stars, EDGE_SCHEMA))
    while graph.count() > max_task_edges:
        if _is_star_forest(graph):
            return graph.toDF("node", "component")
        graph = checkpoint(_small_star(checkpoint(_large_star(graph))))
    return checkpoint(graph.coalesce(1).mapInArrow(to_stars, EDGE_SCHEMA)).toDF(
        "node", "component"
    )


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_ids = graph.groupBy("node").agg(F.min("lower")).toDF("lower", "lowest")
    return join_large_lookup(graph, min_ids, ["lower"]).select(
        "node", coalesce("lowest", "lower").alias("lower")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_ids = graph.groupBy("node").agg(F.min("lower").alias("lowest"))
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    joined_df = join_large_lookup(graph, min_ids, ["node"])
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node is a leaf (its only neighbour is smaller) or a root (all neighbours are larger)."""
    endpoints = graph.selectExpr("stack(2, node, 1, lower, 0) AS (node, downward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("downward").alias("downward"), count("*").alias("degree")
    )
    return degrees.where("downward > 0 AND degree > 1").isEmpty()


def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks, linking each node to the smallest node reachable within its chunk."""
    buffer = []
    for batch in batches:
        buffer.append(np.array([to_numpy(column) for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) > MAX_EDGES_PER_TASK:
            yield _contract_to_stars(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_leaf], "lower": nodes[parent][is_leaf]})
