"""Ranks, top-k lists and running totals that never sort a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wagescope.operators.joins import join_lookup
from wagescope.runtime.bounded import materialize_if_small
from wagescope.runtime.storage import checkpoint, store

Order = Sequence[str | Column]


def top_k(df: DataFrame, order_by: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. Each task shuffles only its local top ``k``."""
    candidates = df if by else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def running_totals(
    df: DataFrame, order_by: Order, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<measure>`` and the group total ``total_<measure>``.

    ``order_by`` must be unique within each group. Rows are split into balanced range partitions, summed by a window
    within each partition, and offset by the totals of the preceding partitions. Spark samples the range boundaries,
    so the checkpoint is needed to keep partition assignments stable.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    partition_totals = partitioned.groupBy(*by, "_slice").agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        *by,
        "_slice",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in measures),
    )

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        join_lookup(partitioned, offsets, [*by, "_slice"])
        .withColumns(sums)
        .drop("_slice")
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a table of any size. ``order_by`` must uniquely identify each row."""
    id_columns = {
        "_piece": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    return to_global_row_numbers(
        df.orderBy(*order_by).withColumns(id_columns), ["_piece"], output_col
    )


def to_global_row_numbers(
    df: DataFrame, partition_cols: Sequence[str], number_col: str
) -> DataFrame:
    """Convert consecutive per-partition row numbers to a global 1-based sequence without shuffling the rows.

    Partitions are ordered by ``partition_cols``, which are dropped. Rows are materialized to keep the numbers stable.
    """
    rows = store(df)
    partition_stats = rows.groupBy(*partition_cols).agg(
        count("*").alias("rows"), F.max(number_col).alias("last")
    )
    offsets = running_totals(partition_stats, partition_cols, ["rows"]).selectExpr(
        *partition_cols, "running_rows - last AS _shift"
    )
    return (
        join_lookup(rows, offsets, partition_cols)
        .withColumn(number_col, col(number_col) + col("_shift"))
        .drop(*partition_cols, "_shift")
    )


def rank_rows(df: DataFrame, order_by: Order, output_col: str = "rank") -> DataFrame:
    """Add a 1-based rank to a summary, using a single window if it is small and ``number_rows`` otherwise."""
    df, is_small = materialize_if_small(df)
    if not is_small:
        return number_rows(df, order_by, output_col).withColumn(
            output_col, col(output_col).cast("int")
        )
    return df.coalesce(1).withColumn(
        output_col, row_number().over(Window.orderBy(*order_by))
    )
