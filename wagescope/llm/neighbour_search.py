"""Maximum inner product search over an inverted file (IVF) index whose lists are scanned dimension by dimension.

Each row is assigned to the inverted list of its nearest centroid. Lists are stored in bounded shards and probed by
bounded query batches, so neither a large list nor a hot one ends up in a single task. The first pass scans each query's
nearest lists. The resulting distance bounds let the second pass prune candidates from its very first row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from wagescope.llm.dimension_scan import Rotation, rank_within_groups, scan_nearest
from wagescope.llm.tasks import WorkerBroadcast, coalesce_batches, slice_by_size
from wagescope.llm.vectors import (
    as_matrix,
    sample_vectors,
    normalize_rows,
    filter_valid_vectors,
)
from wagescope.operators.ranking import top_k
from wagescope.runtime.arrays import to_list_array, to_numpy
from wagescope.runtime.bounded import create_local_df
from wagescope.runtime.storage import checkpoint, store, temporary_tables

# Centroids are fitted on a sample of SAMPLE_PER_LIST rows per list, capped at SAMPLE_VALUES vector elements in total.
MAX_LISTS = 4096
SAMPLE_PER_LIST = 128
SAMPLE_VALUES = 2**24
FITTING_PASSES = 12

# The number of lists to probe is tuned to reach the target recall on this many queries, against a brute-force search.
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97

SHARD_ROWS = 4096
BATCH_QUERIES = 4096

RESULT_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, sample_recall double"
)
_FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double, distance float"
_CELLS_AT_ONCE = 2**19


@dataclass(frozen=True)
class Router:
    """Coarse quantizer that maps vectors to inverted lists."""

    rotation: Rotation
    centroids: np.ndarray

    def nearest_list(self, points: np.ndarray) -> np.ndarray:
        """Return the list id of the nearest centroid for each rotated row."""
        chunks = _row_slices(len(points), len(self.centroids))
        return np.concatenate(
            [np.argmax(points[chunk] @ self.centroids.T, axis=1) for chunk in chunks]
        ).astype(np.int32)

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Return all list ids for each query, ordered by descending centroid similarity."""
        return np.argsort(
            -self.rotation.of_queries(queries) @ self.centroids.T, axis=1, kind="stable"
        ).astype(np.int32)


@dataclass(frozen=True)
class VectorIndex:
    """IVF index: a table with one row per list shard, the router, the row count per list and the vector dimension."""

    shards: DataFrame
    router: Router
    list_sizes: np.ndarray
    length: int


def build_index(embeddings: DataFrame, seed: int = 0) -> VectorIndex | None:
    """Index the rows that pass ``filter_valid_vectors``, or return None if there are none."""
    spark = embeddings.sparkSession
    rows, length = filter_valid_vectors(embeddings)
    if not length:
        return None
    with temporary_tables(spark) as materialize:
        rows = materialize(rows)
        router = _fit_router(rows, length, seed)
        broadcast = WorkerBroadcast(spark, router)
        vector_type = rows.schema["vector"].dataType.simpleString()

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                points = broadcast.get().rotation.of_rows(as_matrix(batch["vector"]))
                with_list_id = batch.append_column(
                    "list", pa.array(broadcast.get().nearest_list(points))
                )
                yield with_list_id.append_column("point", to_list_array(points))

        def pack_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            columns = broadcast.get().rotation.in_column_blocks(
                to_numpy(shard["point"])
            )
            arrays = {
                "ids": to_numpy(shard["id"]),
                "vectors": to_numpy(shard["vector"]),
                "column_blocks": columns,
            }
            packed = {
                name: to_list_array(values.reshape(1, -1))
                for name, values in arrays.items()
            }
            return pa.table(
                {"list": shard["list"][:1], "shard": shard["shard"][:1], **packed}
            )

        assigned = materialize(
            rows.mapInArrow(
                assign_lists,
                f"id bigint, vector {vector_type}, list int, point array<float>",
            )
        )
        list_sizes = _rows_per_list(assigned, router)
        shard = pmod(xxhash64("id"), lit(_shard_counts(list_sizes))[col("list")]).cast(
            "int"
        )
        schema = f"list int, shard int, ids array<bigint>, vectors {vector_type}, column_blocks array<float>"
        shards = (
            assigned.withColumn("shard", shard)
            .groupBy("list", "shard")
            .applyInArrow(pack_shard, schema)
        )
        return VectorIndex(store(shards), router, list_sizes, length)


def nearest_neighbours(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query, with schema ``RESULT_SCHEMA``.

    Scores are exact, in double precision, and ties go to the smaller ``vec_id``. A query never matches the row with its
    own id, and gets fewer than ``k`` results only if the index has too few rows. ``sample_recall`` is the recall
    measured on the calibration queries. Queries are filtered by ``filter_valid_vectors``, and extra columns are
    ignored. The result is empty if there is no index or no query matches its dimension.
    """
    spark = queries.sparkSession
    queries, length = filter_valid_vectors(queries)
    if index is None or length != index.length:
        return create_local_df(spark, [], RESULT_SCHEMA)
    with temporary_tables(spark) as materialize:
        queries = materialize(queries)
        sample = sample_vectors(queries, CALIBRATION_QUERIES, seed=1)
        ground_truth = _exact_neighbours(index, sample, k)
        num_probes = _calibrated_probes(index, sample, ground_truth, target_recall)
        initial_probes = math.ceil(math.sqrt(num_probes))

        unbounded = queries.withColumn("reach", lit(math.inf))
        first_pass = materialize(
            _top_k_per_query(
                _scan_lists(
                    index,
                    materialize(_plan_probes(index, unbounded, k, 0, initial_probes)),
                    k,
                ),
                k,
            )
        )
        distance_bound = when(count("*") == k, F.max("distance")).alias("reach")
        bounded = queries.join(
            first_pass.groupBy(col("query_id").alias("id")).agg(distance_bound),
            "id",
            "left",
        )
        second_pass = _scan_lists(
            index,
            materialize(_plan_probes(index, bounded, k, initial_probes, num_probes)),
            k,
        )
        results = checkpoint(
            _top_k_per_query(first_pass.drop("rank").union(second_pass), k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )

    true_pairs = spark.createDataFrame(ground_truth.select(["query_id", "vec_id"]))
    hits = results.join(F.broadcast(true_pairs), ["query_id", "vec_id"], "semi").count()
    return results.withColumn(
        "sample_recall", lit(hits / len(ground_truth) if len(ground_truth) else 1.0)
    )


def assign_probe_batches(
    index: VectorIndex, visits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the shards and the queries whose ``lists`` probe them, both keyed by ``list``, ``shard`` and ``batch``.

    Each list gets only as many batches as its own queries need, so a shard is shuffled only as often as it is scanned.
    """
    probes = visits.withColumn("list", explode("lists")).drop("lists")
    num_batches = lit(
        (-(-_rows_per_list(probes, index.router) // BATCH_QUERIES)).tolist()
    )[col("list")]
    shard_id = explode(
        sequence(lit(0), lit(_shard_counts(index.list_sizes))[col("list")] - 1)
    )
    return (
        index.shards.where(num_batches > 0).withColumn(
            "batch", explode(sequence(lit(0), num_batches - 1))
        ),
        probes.withColumn("shard", shard_id).withColumn(
            "batch", pmod(xxhash64("id"), num_batches).cast("int")
        ),
    )


def _rows_per_list(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("list").count().collect())
    return np.array(
        [counts.get(list_id, 0) for list_id in range(len(router.centroids))]
    )


def _fit_router(rows: DataFrame, length: int, seed: int) -> Router:
    """Fit spherical k-means on a bounded sample. The rotation is scaled using the maximum norm over all rows."""
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    row_count, max_norm = rows.agg(count("*"), sqrt(F.max(squared_norm))).first()
    rotation = Rotation.draw(length, max_norm, seed)
    num_lists = min(MAX_LISTS, math.ceil(math.sqrt(row_count) / 4))
    sample = sample_vectors(
        rows, min(num_lists * SAMPLE_PER_LIST, math.ceil(SAMPLE_VALUES / length)), seed
    )
    points = rotation.of_rows(as_matrix(sample["vector"]))
    router = Router(rotation, points[:num_lists].copy())
    for _ in range(FITTING_PASSES):
        sums = np.zeros_like(router.centroids)
        np.add.at(sums, router.nearest_list(points), points)
        non_empty = sums.any(axis=1)
        router.centroids[non_empty] = normalize_rows(sums[non_empty])
    return router


def _exact_neighbours(index: VectorIndex, sample: pa.Table, k: int) -> pa.Table:
    """Find the exact neighbours of a small query sample by brute force, along with each neighbour's list id."""
    broadcast = WorkerBroadcast(
        index.shards.sparkSession, (to_numpy(sample["id"]), as_matrix(sample["vector"]))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        query_ids, queries = broadcast.get()
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            ids, vectors = _unpack_shard(shard)
            scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            yield {
                "query_id": np.repeat(query_ids, top_indices.shape[1]),
                "vec_id": ids[top_indices].ravel(),
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                "list": np.repeat(to_numpy(shard["list"]), top_indices.size),
            }

    schema = "query_id bigint, vec_id bigint, score double, list int"
    candidates = index.shards.select("list", "ids", "vectors").mapInArrow(
        lambda batches: coalesce_batches(search(batches)), schema
    )
    return _top_k_per_query(candidates.where("query_id != vec_id"), k).toArrow()


def _calibrated_probes(
    index: VectorIndex, sample: pa.Table, ground_truth: pa.Table, target_recall: float
) -> int:
    """Return the minimum number of lists to probe per query to reach the target recall on the sample."""
    if not len(ground_truth):
        return 1
    list_ranks = np.argsort(
        index.router.probe_order(as_matrix(sample["vector"])), axis=1
    )
    row_by_id = {query_id: i for i, query_id in enumerate(sample["id"].to_pylist())}
    ranks = list_ranks[
        [row_by_id[query_id] for query_id in ground_truth["query_id"].to_pylist()],
        to_numpy(ground_truth["list"]),
    ]
    return 1 + int(np.quantile(ranks, target_recall, method="higher"))


def _plan_probes(
    index: VectorIndex, queries: DataFrame, k: int, start: int, stop: int
) -> DataFrame:
    """Add a ``lists`` column holding positions ``start`` to ``stop`` of each query's probe order.

    The pass starting at 0 is extended until its lists hold ``k`` rows besides the query. Later passes skip those lists.
    """
    broadcast = WorkerBroadcast(queries.sparkSession, (index.router, index.list_sizes))

    def select_lists(vectors: pa.Array) -> pa.Array:
        router, list_sizes = broadcast.get()
        probe_lists = []
        for chunk in _row_slices(len(vectors), len(list_sizes)):
            for order in router.probe_order(as_matrix(vectors[chunk])):
                min_probes = 1 + np.searchsorted(np.cumsum(list_sizes[order]), k + 1)
                probe_lists.append(
                    order[
                        start and max(start, min_probes) : max(stop, min_probes)
                    ].copy()
                )
        return pa.array(probe_lists, pa.list_(pa.int32()))

    return queries.withColumn("lists", arrow_udf(select_lists, "array<int>")("vector"))


def _scan_lists(index: VectorIndex, visits: DataFrame, k: int) -> DataFrame:
    """Scan each shard once per batch of queries probing it, keeping the top ``k`` per query and shard."""
    broadcast = WorkerBroadcast(visits.sparkSession, index.router.rotation)

    def search(shard: pa.Table, probes: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            coalesce_batches(_search_shard(broadcast.get(), shard, probes, k))
        )

    shards, probes = assign_probe_batches(index, visits)
    keys = ("list", "shard", "batch")
    return (
        shards.groupBy(*keys)
        .cogroup(probes.groupBy(*keys))
        .applyInArrow(search, _FOUND_SCHEMA)
    )


def _search_shard(
    rotation: Rotation, shard: pa.Table, probes: pa.Table, k: int
) -> Iterator[dict[str, np.ndarray]]:
    empty_ids = np.zeros(0, np.int64)
    yield {
        "query_id": empty_ids,
        "vec_id": empty_ids,
        "score": np.zeros(0),
        "distance": np.zeros(0, np.float32),
    }
    if not (len(shard) and len(probes)):
        return
    ids, vectors = _unpack_shard(shard)
    columns = to_numpy(shard["column_blocks"]).reshape(rotation.blocks, len(ids), -1)
    for chunk in _row_slices(len(probes), len(ids)):
        query_ids, queries = to_numpy(probes["id"][chunk]), as_matrix(
            probes["vector"][chunk]
        )
        points = rotation.in_column_blocks(rotation.of_queries(queries))
        bounds = to_numpy(probes["reach"][chunk].fill_null(math.inf))
        query, row, distance = scan_nearest(
            points,
            columns,
            query_ids[:, None] != ids,
            bounds,
            k,
            rotation.critical_shares,
        )
        pair_slices = _row_slices(len(row), vectors.shape[1])
        score = np.concatenate(
            [
                (queries[query[part]] * vectors[row[part]]).sum(axis=1)
                for part in pair_slices
            ]
        )
        is_top_k = rank_within_groups(query, -score, row) < k
        candidates = {
            "query_id": query_ids[query],
            "vec_id": ids[row],
            "score": score,
            "distance": distance,
        }
        yield {name: values[is_top_k] for name, values in candidates.items()}


def _unpack_shard(shard: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's ids, in ascending order, and its original vectors."""
    ids = to_numpy(shard["ids"])[0]
    return ids, as_matrix(shard["vectors"]).reshape(len(ids), -1)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, [desc("score"), "vec_id"], k, by=["query_id"])


def _shard_counts(list_sizes: np.ndarray) -> list[int]:
    return np.maximum(-(-list_sizes // SHARD_ROWS), 1).tolist()


def _row_slices(rows: int, columns: int) -> list[slice]:
    """Split a matrix into row slices of about ``_CELLS_AT_ONCE`` elements to bound memory use."""
    return slice_by_size(np.full(rows, columns), _CELLS_AT_ONCE)
