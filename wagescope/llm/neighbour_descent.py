"""Approximate k-nearest-neighbour graph by cosine similarity, refined by NN-descent (Dong, Charikar and Li, 2011).

The graph is an edge table of ``id``, ``neighbour``, ``cosine`` and ``fresh``, which flags edges from the latest round.
A neighbour list is saturated when all its edges meet the threshold, since further matches may have been cut off. Its
capacity is then doubled, up to ``LONGEST_LIST``. Every step is linear in the number of vectors, regardless of skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    when,
    xxhash64,
)

from wagescope.llm.tasks import coalesce_batches
from wagescope.llm.vectors import as_matrix, normalize_rows
from wagescope.operators.joins import join_large_lookup
from wagescope.operators.ranking import top_k
from wagescope.runtime.arrays import iter_sorted_groups, to_list_array, to_numpy
from wagescope.runtime.storage import Store

FIRST_LIST, LONGEST_LIST = 4, 32

# NN-descent has converged when a round grows the number of edges meeting the threshold by at most this fraction.
SETTLED_GROWTH = 1e-3
MAX_ROUNDS = 10

# Random-hyperplane LSH splits the largest group into cells of about this size. Enough hash tables are used that a pair
# at the threshold fails to collide with probability at most SEED_MISS, up to a limit of MAX_CUTTINGS tables.
CELL_ROWS = 256
SEED_MISS = 1e-3
MAX_CUTTINGS = 24

BLOCK_ROWS = 512

_ENTRY_SCHEMA = "id bigint, neighbour bigint, cosine double"


def assign_random_cells(
    nodes: DataFrame,
    length: int,
    max_group_size: int,
    threshold: float,
    seed: int,
    keep: Store,
) -> DataFrame:
    """Hash ``nodes`` (``id``, ``label``, ``vector``) into LSH cells, each with key ``group`` and size ``count``."""
    num_bits = max(1, math.ceil(math.log2(max_group_size / CELL_ROWS)))
    miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = next(
        (n for n in range(1, MAX_CUTTINGS) if miss_probability**n <= SEED_MISS),
        MAX_CUTTINGS,
    )

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        planes = np.random.default_rng(seed).standard_normal(
            (length, num_tables * num_bits)
        )
        sign_bits = (normalize_rows(as_matrix(vectors)) @ planes > 0).reshape(
            -1, num_tables, num_bits
        )
        return to_list_array(
            (sign_bits @ 2 ** np.arange(num_bits)) * num_tables + np.arange(num_tables)
        )

    cell = explode(
        arrow_udf(hash_vectors, "array<bigint>").asNondeterministic()("vector")
    ).alias("cell")
    members = keep(
        nodes.select("id", "label", cell).select(
            xxhash64("label", "cell").alias("group"), "id"
        )
    )
    cell_sizes = keep(members.groupBy("group").count())
    return keep(join_large_lookup(members, cell_sizes, ["group"], cell_sizes))


def initial_neighbours(
    cells: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Find the nearest neighbours within each cell, splitting cells larger than ``BLOCK_ROWS`` into random blocks."""

    def search_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        for block in iter_sorted_groups(batches, ["group", "block"]):
            yield _nearest_candidates(
                to_numpy(block["id"]), pairwise_cosines(block, block), threshold
            )

    salted = cells.withColumn(
        "block", pmod(xxhash64("id", "group"), ceil(col("count") / BLOCK_ROWS))
    )
    blocks = salted.join(nodes.select("id", "vector"), "id").repartition(
        "group", "block"
    )
    ordered = blocks.sortWithinPartitions("group", "block", "id")
    return ordered.mapInArrow(
        lambda batches: coalesce_batches(search_blocks(batches)), _ENTRY_SCHEMA
    )


def run_nn_descent(
    graph: DataFrame | None,
    new_edges: DataFrame,
    nodes: DataFrame,
    threshold: float,
    keep: Store,
) -> DataFrame:
    """Merge new edges into the graph, then run local joins until convergence or ``MAX_ROUNDS``."""
    match_count = None
    for _ in range(1 + MAX_ROUNDS):
        graph = keep(_merge_neighbours(graph, new_edges, threshold))
        previous_count = match_count
        match_count = graph.where(col("cosine") >= threshold).count()
        if previous_count is not None and match_count <= previous_count * (
            1 + SETTLED_GROWTH
        ):
            break
        new_edges = _local_joins(graph, nodes, threshold)
    return graph


def pairwise_cosines(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Return the cosine similarity matrix of two blocks, with -inf on the diagonal if they are the same object."""
    left_vectors = normalize_rows(as_matrix(left["vector"]))
    if left is not right:
        return left_vectors @ normalize_rows(as_matrix(right["vector"])).T
    cosines = left_vectors @ left_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def _merge_neighbours(
    graph: DataFrame | None, new_edges: DataFrame, threshold: float
) -> DataFrame:
    """Merge and deduplicate edges, then truncate each neighbour list, doubling its capacity while it is saturated."""
    new_edges = new_edges.withColumn("fresh", lit(True))
    all_edges = (new_edges if graph is None else graph.union(new_edges)).repartition(
        "id"
    )
    merged = all_edges.groupBy("id", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    rank_window = Window.partitionBy("id").orderBy(
        desc_nulls_last("cosine"), "neighbour"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    match_count = count_if(col("cosine") >= threshold).over(full_window)
    capacity = least(
        greatest(F.pow(2, ceil(log2(match_count + 1))), lit(FIRST_LIST)),
        lit(LONGEST_LIST),
    )
    within_capacity = row_number().over(rank_window) <= capacity
    return merged.withColumn("fits", within_capacity).where("fits").drop("fits")


def _local_joins(graph: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare each node's neighbours and reverse neighbours pairwise, returning edges that could improve the graph."""
    # The cap is safe: a node with more reverse matches is itself saturated, and its matches are then counted exactly.
    reverse_edges = graph.selectExpr(
        "neighbour AS id", "id AS neighbour", "cosine", "fresh"
    )
    reverse_edges = top_k(
        reverse_edges, [desc("cosine"), "neighbour"], LONGEST_LIST, by=["id"]
    ).drop("rank")
    neighbourhoods = graph.union(reverse_edges).selectExpr(
        "id AS centre", "neighbour AS id", "fresh"
    )
    neighbourhoods = neighbourhoods.groupBy("centre", "id").agg(
        F.max("fresh").alias("fresh")
    )

    min_cosine = when(count("*") >= FIRST_LIST, F.min("cosine")).alias("worst")
    lookup = (
        nodes.select("id", "vector")
        .join(graph.groupBy("id").agg(min_cosine), "id", "left")
        .fillna(-2.0, "worst")
    )
    members = join_large_lookup(
        neighbourhoods, lookup, ["id"], graph.groupBy("neighbour").count()
    )

    def propose_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        for group in iter_sorted_groups(batches, ["centre"]):
            ids = to_numpy(group["id"])
            is_new = to_numpy(group["fresh"])
            cosines = pairwise_cosines(group, group)
            eligible = (cosines > to_numpy(group["worst"])[:, None]) | (
                cosines >= threshold
            )
            yield _nearest_candidates(
                ids,
                np.where(eligible & (is_new[:, None] | is_new), cosines, -np.inf),
                threshold,
            )

    ordered = members.repartition("centre").sortWithinPartitions("centre", "id")
    candidate_edges = ordered.mapInArrow(
        lambda batches: coalesce_batches(propose_edges(batches)), _ENTRY_SCHEMA
    )
    return candidate_edges.union(reverse_edges.drop("fresh"))


def _nearest_candidates(
    ids: np.ndarray, cosines: np.ndarray, threshold: float
) -> dict[str, np.ndarray]:
    """Return each row's top ``FIRST_LIST`` edges plus any meeting the threshold, up to ``LONGEST_LIST`` in total."""
    order = np.argsort(-cosines, axis=1)[:, :LONGEST_LIST]
    scores = np.take_along_axis(cosines, order, axis=1)
    row, rank = np.nonzero(
        (scores >= threshold)
        | (scores > -np.inf) & (np.arange(scores.shape[1]) < FIRST_LIST)
    )
    return {
        "id": ids[row],
        "neighbour": ids[order[row, rank]],
        "cosine": scores[row, rank],
    }
