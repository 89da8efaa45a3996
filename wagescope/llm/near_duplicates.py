"""Near-duplicate clustering using fast similarity sketches, LSH banding and exact verification on full shingle sets.

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents them in later steps.
2. Documents whose sketches match in a band share a bucket. Each is verified against the bucket's pivot (its lowest id),
   which resolves a group of duplicates of any size in linear time.
3. In buckets that still span several components, sketches are compared in tiles. Candidate matches are grouped into
   neighbourhoods, which are tiled and verified on the full shingle sets. This covers every pair that shares a bucket.

Tasks emit only enough edges to connect the components they find, never all pairs in a group.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from wagescope.clustering.components import EDGE_SCHEMA, connected_components, to_stars
from wagescope.llm.sketching import (
    SKETCH_SIZE,
    band_width,
    fast_sketches,
    min_matching_coordinates,
    shingle_sets,
)
from wagescope.llm.tasks import (
    as_binaries,
    as_lists,
    from_binaries,
    from_lists,
    coalesce_batches,
    text_slices,
)
from wagescope.llm.tiles import (
    Tile,
    map_tiles,
    assign_cross_component_tiles,
    with_component_ids,
)
from wagescope.operators.joins import join_large_lookup
from wagescope.runtime.storage import Store, checkpoint, temporary_tables

THRESHOLD = 0.8
SHINGLE_WORDS = 5

# Approximate size of a tile block, in sketches or in shingles. Shingle blocks hold at most BLOCK_SKETCHES documents.
BLOCK_SKETCHES = 512
BLOCK_SHINGLES = 2**17


def near_duplicate_classes(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept`` for each row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``threshold``. Shingles are
    compared by 64-bit hash. The false negative rate is at most about 1 in 100,000 for a pair exactly at the threshold,
    and far lower for more similar pairs.

    Text that is null or has no words has no shingles or edges. Rows with the same id are treated as one document with
    the edges of all their texts. A row with a null id has no edges or component and is kept. Other columns are ignored,
    and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    with temporary_tables(docs.sparkSession) as keep:
        sketches = keep(_compute_sketches(texts, shingle_words))
        unique_docs, duplicate_edges = _deduplicate_shingle_sets(sketches, keep)
        members = _bucket_members(unique_docs, band_width(threshold), keep)
        sets = keep(
            _compute_shingles(
                texts.join(members.select("id").distinct(), "id", "semi").distinct(),
                shingle_words,
            )
        )

        components = connected_components(
            duplicate_edges.union(_links_to_pivots(members, sets, min_jaccard))
        )
        candidates = _candidate_neighbourhoods(
            with_component_ids(members, components), unique_docs, threshold, keep
        )
        edges = _links_in_neighbourhoods(
            with_component_ids(candidates, components), sets, min_jaccard, keep
        )
        clusters = with_component_ids(
            sketches.select("id", "n_shingles"),
            connected_components(components.union(edges)),
        )
        result = clusters.selectExpr(
            "id AS doc_id", "n_shingles", "side AS component_id", "id <=> side AS kept"
        )
        return checkpoint(result)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, with all its columns. All rows with a null id are kept.

    Rows with the same id are deduplicated, keeping the one whose text sorts first.
    """
    clusters = near_duplicate_classes(docs, threshold, shingle_words)
    rows = docs.select("doc_id", struct("*").alias("row"))
    retained = rows.where("doc_id IS NOT NULL").join(
        clusters.where("NOT kept").select("doc_id"), "doc_id", "anti"
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    return (
        retained.withColumn("copy", row_num)
        .where("copy = 1")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each shingle set's size, 128-bit digest and sketch (one byte per coordinate)."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, strings in text_slices(batches, "text"):
            offsets, shingles = shingle_sets(strings, shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            coordinates = fast_sketches(offsets, shingles).astype(np.uint8)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "sketch": as_binaries(
                        np.arange(len(batch) + 1) * SKETCH_SIZE, coordinates.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition, "id bigint, n_shingles bigint, digest binary, sketch binary"
    )


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, strings in text_slices(batches, "text"):
            offsets, shingles = shingle_sets(strings, shingle_words)
            sets = as_lists(offsets, shingles.view(np.int64))
            yield pa.record_batch(
                {"id": batch["id"], "n_shingles": np.diff(offsets), "shingles": sets}
            )

    return texts.mapInArrow(
        shingle_partition, "id bigint, n_shingles bigint, shingles array<bigint>"
    )


def _deduplicate_shingle_sets(
    sketches: DataFrame, keep: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest id and the sketch of each distinct shingle set, and edges from its duplicates to that id."""
    valid = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    unique_docs = keep(
        valid.groupBy("digest", "sketch").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    duplicated = unique_docs.where("copies > 1").selectExpr(
        "digest", "id AS original", "copies"
    )
    edges = join_large_lookup(
        valid.select("id", "digest"),
        duplicated,
        ["digest"],
        duplicated.select("digest", "copies"),
    )
    return unique_docs.select("id", "sketch"), edges.where("id != original").select(
        "id", "original"
    )


def _bucket_members(unique_docs: DataFrame, width: int, keep: Store) -> DataFrame:
    """Return the members of each LSH bucket (``group``) with multiple documents, with its ``size`` and ``pivot``."""
    band = explode(sequence(lit(0), lit(SKETCH_SIZE // width - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("sketch", col("band") * width + 1, lit(width))
    ).alias("group")
    entries = unique_docs.select("id", "sketch", band).select(bucket, "id")
    bucket_stats = entries.groupBy("group").agg(
        count("*").alias("size"), F.min("id").alias("pivot")
    )
    buckets = keep(bucket_stats.where("size > 1"))
    return keep(
        join_large_lookup(
            entries, buckets, ["group"], buckets.select("group", "size")
        ).where("size > 1")
    )


def _links_to_pivots(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = (
        members.where("id != pivot").select("id", "pivot").distinct().join(sets, "id")
    )
    pivot_sets = sets.toDF("pivot", "pivot_size", "pivot_shingles")
    joined = join_large_lookup(
        pairs, pivot_sets, ["pivot"], members.groupBy("pivot").agg(F.max("size"))
    )
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("bigint")
    return joined.where(
        _meets_jaccard_threshold(
            overlap, col("n_shingles") + col("pivot_size"), threshold
        )
    ).select("id", "pivot")


def _candidate_neighbourhoods(
    members: DataFrame, unique_docs: DataFrame, threshold: float, keep: Store
) -> DataFrame:
    """Group documents that share a bucket and have similar sketches but belong to different components."""
    min_matches = min_matching_coordinates(threshold)

    def find_candidate_pairs(tiles: Iterator[Tile]) -> Iterator[dict[str, np.ndarray]]:
        for left, right in tiles:
            left_sketches, right_sketches = (
                from_binaries(block["sketch"])[1].reshape(-1, SKETCH_SIZE)
                for block in (left, right)
            )
            for row, node, right_ids, cross_component in _cross_side_candidates(
                left, right
            ):
                match_counts = np.bitwise_count(
                    (right_sketches == left_sketches[row]).view(np.uint64)
                ).sum(axis=1)
                yield _make_edges(
                    node, right_ids[cross_component & (match_counts >= min_matches)]
                )

    # Skip buckets of two: their only pair was already checked in the pivot comparison.
    tiled = assign_cross_component_tiles(
        members.where("size > 2").withColumn("weight", lit(1)), BLOCK_SKETCHES, keep
    )
    edges = _spanning_edges(tiled.join(unique_docs, "id"), find_candidate_pairs, keep)
    components = connected_components(edges).toDF("id", "group")
    return components.union(components.select("group", "group").distinct())


def _links_in_neighbourhoods(
    members: DataFrame, sets: DataFrame, threshold: Fraction, keep: Store
) -> DataFrame:
    def find_similar_pairs(tiles: Iterator[Tile]) -> Iterator[dict[str, np.ndarray]]:
        for left, right in tiles:
            (left_offsets, left_hashes), (right_offsets, right_hashes) = from_lists(
                left["shingles"]
            ), from_lists(right["shingles"])
            vocabulary, codes = np.unique(
                np.concatenate([left_hashes, right_hashes]), return_inverse=True
            )
            for row, node, right_ids, cross_component in _cross_side_candidates(
                left, right
            ):
                row_codes = codes[left_offsets[row] : left_offsets[row + 1]]
                in_row = np.zeros(len(vocabulary), bool)
                in_row[row_codes] = True
                overlap = np.add.reduceat(
                    in_row[codes[len(left_hashes) :]],
                    right_offsets[:-1],
                    dtype=np.int64,
                )
                yield _make_edges(
                    node,
                    right_ids[
                        cross_component
                        & _meets_jaccard_threshold(
                            overlap, len(row_codes) + np.diff(right_offsets), threshold
                        )
                    ],
                )

    weights = sets.select(
        "id",
        greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_SKETCHES)).alias("weight"),
    )
    tiled = assign_cross_component_tiles(
        keep(members.join(weights, "id")), BLOCK_SHINGLES, keep
    )
    return _spanning_edges(tiled.join(sets, "id"), find_similar_pairs, keep)


def _spanning_edges(
    tiled: DataFrame,
    find_pairs: Callable[[Iterator[Tile]], Iterator[dict]],
    keep: Store,
) -> DataFrame:
    # Materialize the edges, or the next Python step is pipelined into this stage and each core runs a second worker.
    return keep(
        map_tiles(
            tiled,
            lambda tiles: to_stars(coalesce_batches(find_pairs(tiles))),
            EDGE_SCHEMA,
        )
    )


def _cross_side_candidates(
    left: pa.RecordBatch, right: pa.RecordBatch
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (row index, id, right block ids, cross-component mask) for each left block row to compare."""
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    left_components = left["side"].to_numpy()
    right_components = right["side"].to_numpy()
    # When comparing a block with itself, skip any majority component: rows of the other components cover its pairs.
    skipped_component = (
        np.sort(left_components)[len(left_components) // 2] if left is right else None
    )
    for row in np.flatnonzero(left_components != skipped_component).tolist():
        yield row, left_ids[row], right_ids, right_components != left_components[row]


def _make_edges(node: int, neighbours: np.ndarray) -> dict[str, np.ndarray]:
    return {"node": np.full_like(neighbours, node), "other": neighbours}


def _meets_jaccard_threshold[T](overlap: T, sizes: T, threshold: Fraction) -> T:
    """Check the Jaccard threshold in exact integer arithmetic. ``sizes`` is the sum of the two set sizes."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= sizes * threshold.numerator
    )
