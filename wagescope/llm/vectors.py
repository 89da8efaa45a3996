"""Embedding preprocessing for vector search and deduplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, lit, size, struct, xxhash64

from wagescope.runtime.arrays import to_numpy


def filter_valid_vectors(
    df: DataFrame, extra_cols: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return the valid rows as ``id``, ``vector`` and ``extra_cols``, along with the vector dimension.

    A row is dropped if its ``vec_id`` or an extra column is null, or if its ``embedding`` is null, is all zeros, has a
    null or non-finite component, or is not of the most common dimension. Duplicate ids keep the vector sorting first.
    """
    vector = col("vector")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    renamed_df = df.select(
        col("vec_id").cast("bigint").alias("id"),
        col("embedding").alias("vector"),
        *extra_cols
    )
    valid_df = renamed_df.dropna().where(
        is_finite & exists(vector, lambda value: value != 0)
    )
    dim_counts = valid_df.groupBy(size(vector).alias("length")).count()
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    dim = most_common.length if most_common else 0
    deduped_df = (
        valid_df.where(size(vector) == dim)
        .groupBy("id")
        .agg(F.min(struct(vector, *extra_cols)).alias("first"))
    )
    return deduped_df.select("id", "first.*"), dim


def sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Return a deterministic uniform sample of at most ``sample_size`` rows."""
    return vectors.orderBy(xxhash64("id", lit(seed)), "id").limit(sample_size).toArrow()


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of vectors to a float64 matrix."""
    return to_numpy(vectors).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
