"""Partition sizing and repartitioning helpers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

MIN_PARTITION_ROWS = 8_000
MAX_PARTITION_ROWS = 500_000

# Maximum rows per task in a pass over binned data.
MAX_PASS_ROWS = 2**23

MAX_SUMMARY_PARTITIONS = 10_000


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for CPU-bound work on narrow rows, using all cores unless partitions get too small."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_PARTITION_ROWS)
    )
    return max(1, usable_cores, math.ceil(row_count / MAX_PARTITION_ROWS))


def is_large(spark: SparkSession, row_count: int) -> bool:
    """Check whether a table is large enough for its input splits to keep all cores busy without repartitioning."""
    return row_count > 4 * MAX_PARTITION_ROWS * spark.sparkContext.defaultParallelism


def repartition_evenly(
    df: DataFrame, row_count: int, key: str, *, whole_rounds: bool = False
) -> DataFrame:
    """Hash-partition rows evenly, in a pseudorandom order that depends only on their unique ``key``.

    With ``whole_rounds``, a partition count above the core count is rounded up to a multiple of the core count.
    """
    num_partitions = partitions_for(df.sparkSession, row_count)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if whole_rounds and num_partitions > cores:
        num_partitions = cores * math.ceil(num_partitions / cores)
    return df.repartition(num_partitions, key).sortWithinPartitions(xxhash64(key))


def partition_for_iteration(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to one partition per core, or more if they would be too large, as task startup dominates a cheap pass."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(cores * max(1, math.ceil(row_count / (cores * MAX_PASS_ROWS))))


def limit_summary_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count for jobs in which every task sends a sketch or a large top-k list to a single reducer.

    This does not shuffle; each task just reads several splits. Tables of up to about a terabyte are not affected.
    """
    return df.coalesce(MAX_SUMMARY_PARTITIONS)
