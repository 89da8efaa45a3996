"""Single-pass approximations with known error bounds, for tables where exact statistics are too expensive."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from wagescope.functions.numeric import finite
from wagescope.operators.columns import (
    aggregate_columns,
    column,
    map_columns,
    unpivot_columns,
)
from wagescope.operators.outliers import with_fences
from wagescope.operators.quantiles import QUARTILES
from wagescope.runtime.partitioning import limit_summary_partitions

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
LOG2_REGISTERS = 14


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarize finite values per group and ``column_name``: exact count and range, estimated quartiles and fences."""
    unpivoted = unpivot_columns(
        map_columns(limit_summary_partitions(df), columns, finite), columns, by
    )
    stats = unpivoted.groupBy(*by, "column_name").agg(
        count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        percentile_approx("value", QUARTILES, QUANTILE_ACCURACY).alias("quartiles"),
    )
    quartile_cols = {
        name: get("quartiles", index)
        for index, name in enumerate(("p25", "p50", "p75"))
    }
    return with_fences(stats.withColumns(quartile_cols).drop("quartiles"), "p25", "p75")


def approx_distinct(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Count non-null and approximate distinct values per ``column_name``, by group and overall (``is_total``).

    ``value_count`` is exact and ``distinct_estimate`` never exceeds it. The total merges the per-group sketches.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        value = column(name)
        # Hash values first, because the sketch ignores empty strings.
        digest = when(value.isNotNull(), xxhash64(value))
        return {
            "value_count": count(value),
            "sketch": hll_sketch_agg(digest, LOG2_REGISTERS),
        }

    sketches = aggregate_columns(
        limit_summary_partitions(df), columns, build_aggregates, [group_col]
    )
    # Ungrouped placeholder rows ensure that totals are returned even when the table is empty.
    placeholders = aggregate_columns(df.limit(0), columns, build_aggregates).withColumn(
        "_blank", lit(True)
    )
    value_count = F.sum("value_count")
    stats = (
        sketches.unionByName(placeholders, allowMissingColumns=True)
        .groupingSets(
            [["column_name", group_col, "_blank"], ["column_name"]],
            "column_name",
            group_col,
            "_blank",
        )
        .agg(
            (grouping(group_col) == 1).alias("is_total"),
            value_count.alias("value_count"),
            least(hll_sketch_estimate(hll_union_agg("sketch")), value_count).alias(
                "distinct_estimate"
            ),
        )
    )
    return stats.where("_blank IS NULL").drop("_blank")


def frequent_values(
    df: DataFrame, item_sets: Mapping[str, Column], *, share: float, error: float
) -> DataFrame:
    """Find values occurring in at least ``share`` of the rows. Return column_name, value, count_estimate and row_count.

    ``item_sets`` maps each name to an array of a row's distinct values. Uses lossy counting (Manku and Motwani,
    2002): each batch emits only the values found in more than ``error`` of its rows, so the long tail is never
    shuffled. Estimates undercount by at most ``error * row_count`` and never overcount. No value at or above
    ``share`` is missed, and none below ``share - error`` is reported.
    """

    def count_batch_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.schema.names:
                counts = pc.value_counts(batch[name].flatten().drop_null())
                values, counts = counts.filter(
                    pc.greater(counts.field("counts"), error * batch.num_rows)
                ).flatten()
                yield pa.record_batch(
                    {
                        "column_name": pa.repeat(name, len(values)),
                        "value": values,
                        "count": counts,
                    }
                )

    item_sets_df = df.select(*(items.alias(name) for name, items in item_sets.items()))
    return (
        item_sets_df.mapInArrow(
            count_batch_values, "column_name string, value string, count bigint"
        )
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("count_estimate"))
        .withColumn("row_count", lit(df.count()).cast("bigint"))
        .where(col("count_estimate") >= col("row_count") * (share - error))
    )
